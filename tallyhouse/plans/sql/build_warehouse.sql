SELECT 'stg_users' AS model, count(*) AS row_count, max(_loaded_at) AS newest_loaded_at
FROM stg_users
UNION ALL SELECT 'stg_products', count(*), max(_loaded_at) FROM stg_products
UNION ALL SELECT 'stg_campaigns', count(*), max(_loaded_at) FROM stg_campaigns
UNION ALL SELECT 'stg_ad_events', count(*), max(_loaded_at) FROM stg_ad_events
UNION ALL SELECT 'stg_conversions', count(*), max(_loaded_at) FROM stg_conversions
UNION ALL SELECT 'int_campaign_performance', count(*), max(_loaded_at) FROM int_campaign_performance
UNION ALL SELECT 'int_channel_performance', count(*), max(_loaded_at) FROM int_channel_performance
UNION ALL SELECT 'int_daily_metrics', count(*), max(_loaded_at) FROM int_daily_metrics
UNION ALL SELECT 'int_platform_performance', count(*), max(_loaded_at) FROM int_platform_performance
UNION ALL SELECT 'int_product_performance', count(*), max(_loaded_at) FROM int_product_performance
UNION ALL SELECT 'fct_campaign', count(*), max(_loaded_at) FROM fct_campaign
UNION ALL SELECT 'fct_channel_metrics', count(*), max(_loaded_at) FROM fct_channel_metrics
UNION ALL SELECT 'fct_platform', count(*), max(_loaded_at) FROM fct_platform
UNION ALL SELECT 'fct_conversion_funnel', count(*), max(_loaded_at) FROM fct_conversion_funnel
UNION ALL SELECT 'fct_time_series', count(*), max(_loaded_at) FROM fct_time_series
UNION ALL SELECT 'mart_campaign_insights', count(*), max(_loaded_at) FROM mart_campaign_insights
UNION ALL SELECT 'fct_product_sales', count(*), max(_loaded_at) FROM fct_product_sales
UNION ALL SELECT 'fct_category_performance', count(*), max(_loaded_at) FROM fct_category_performance
