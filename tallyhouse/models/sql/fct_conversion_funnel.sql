SELECT
    CASE grain
        WHEN 'channel' THEN 'Channel: ' || channel
        WHEN 'platform' THEN 'Platform: ' || platform
        ELSE 'All Campaigns'
    END AS segment,
    impressions, clicks, conversions, revenue,
    ctr AS impression_to_click_rate,
    conversion_rate AS click_to_conversion_rate,
    conversions / nullif(impressions, 0) AS impression_to_conversion_rate,
    _loaded_at
FROM campaign_rollups
WHERE grain IN ('', 'channel', 'platform')
