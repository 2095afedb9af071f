SELECT
    dim_campaign.*,
    COLUMNS('^(impressions|clicks|conversions|revenue)$') AS 'total_\1',
    ctr,
    conversion_rate,
    aov AS average_order_value,
    rpc AS revenue_per_click,
    rpm,
    _loaded_at
FROM dim_campaign
LEFT JOIN campaign_rollups USING (campaign_id)
