SELECT
    dimension,
    value,
    count(*) AS exact_rows,
    (sum(count(*)) OVER (PARTITION BY dimension))::BIGINT AS total_rows
FROM (
    SELECT 'campaign_id' AS dimension, campaign_id AS value FROM raw_ad_events
    UNION ALL
    SELECT 'user_id', user_id FROM raw_ad_events
    UNION ALL
    SELECT 'product_id', product_id FROM raw_conversions
)
WHERE value IS NOT NULL
GROUP BY dimension, value
