SELECT
    campaign_id, channel, start_date, end_date,
    count(*) AS events,
    count(*) FILTER (kind = 'early') AS early_events,
    count(*) FILTER (kind = 'late') AS late_events,
    count(kind) / count(*) AS outside_share,
    min(date) AS first_event_date,
    max(date) AS last_event_date
FROM (
    SELECT
        campaign_id, channel, start_date, end_date,
        timestamp::DATE AS date,
        CASE WHEN date < start_date THEN 'early' WHEN date > end_date THEN 'late' END AS kind
    FROM stg_ad_events
    JOIN stg_campaigns USING (campaign_id)
    WHERE timestamp IS NOT NULL
)
GROUP BY ALL
HAVING count(kind) > 0
