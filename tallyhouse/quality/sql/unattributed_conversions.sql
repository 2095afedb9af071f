SELECT
    conversion_id,
    sale.campaign_id,
    sale.timestamp::DATE AS date,
    revenue,
    CASE
        WHEN sale.campaign_id IS NULL THEN 'no_campaign'
        WHEN date IS NULL THEN 'no_timestamp'
        WHEN count(event_id) = 0 THEN 'campaign_without_events'
        ELSE 'no_event_that_day'
    END AS reason,
    max(seen.timestamp::DATE) FILTER (seen.timestamp::DATE < sale.timestamp::DATE)
        AS last_event_date
FROM stg_conversions AS sale
LEFT JOIN stg_ad_events AS seen USING (campaign_id)
GROUP BY conversion_id, sale.campaign_id, date, revenue
HAVING count(*) FILTER (seen.timestamp::DATE = sale.timestamp::DATE) = 0
