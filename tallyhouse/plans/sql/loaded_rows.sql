-- The rows of all five raw logs.
SELECT 'users' AS dataset, user_id AS id, * FROM raw_users
UNION ALL BY NAME
SELECT 'products' AS dataset, product_id AS id, * FROM raw_products
UNION ALL BY NAME
SELECT 'campaigns' AS dataset, campaign_id AS id, * FROM raw_campaigns
UNION ALL BY NAME
SELECT 'ad_events' AS dataset, event_id AS id, * FROM raw_ad_events
UNION ALL BY NAME
SELECT 'conversions' AS dataset, conversion_id AS id, * FROM raw_conversions
