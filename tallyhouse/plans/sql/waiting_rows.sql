-- The rows of all waiting batches, with the key of their file.
SELECT *, dataset || strftime(batch_at, '/%Y%m%d_%H%M%S.parquet') AS object_key
FROM (
    SELECT 'users' AS dataset, user_id AS id, * FROM landing_users
    UNION ALL BY NAME
    SELECT 'products' AS dataset, product_id AS id, * FROM landing_products
    UNION ALL BY NAME
    SELECT 'campaigns' AS dataset, campaign_id AS id, * FROM landing_campaigns
    UNION ALL BY NAME
    SELECT 'ad_events' AS dataset, event_id AS id, * FROM landing_ad_events
    UNION ALL BY NAME
    SELECT 'conversions' AS dataset, conversion_id AS id, * FROM landing_conversions
)
