SELECT
    platform, impressions, clicks, conversions, revenue,
    ctr AS click_through_rate,
    conversion_rate,
    aov AS average_order_value,
    rpc AS revenue_per_click,
    _loaded_at
FROM campaign_rollups
WHERE grain = 'platform'
