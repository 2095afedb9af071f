-- (2a + b) // 2b is a / b rounded to a whole number, halves up.
SELECT
    campaign_id,
    name AS campaign_name,
    channel, date, impressions, clicks, conversions, revenue,
    (20000 * clicks + impressions) // nullif(2 * impressions, 0) / 100 AS ctr,
    (20000 * conversions + clicks) // nullif(2 * clicks, 0) / 100 AS conversion_rate,
    sign(cents) * ((2 * abs(cents) + conversions) // nullif(2 * conversions, 0)) / 100
        AS revenue_per_conversion,
    sign(cents) * ((2 * abs(cents) + impressions) // nullif(2 * impressions, 0)) / 100
        AS revenue_per_impression,
    days._loaded_at
FROM (SELECT *, round(revenue * 100)::BIGINT AS cents FROM int_campaign_performance) AS days
LEFT JOIN stg_campaigns USING (campaign_id)
