SELECT
    platform,
    row_number() OVER (PARTITION BY platform ORDER BY channel)::INTEGER AS position,
    channel, impressions, clicks, conversions, revenue, ctr, conversion_rate,
    rpc AS revenue_per_click,
    _loaded_at
FROM campaign_rollups
WHERE grain = 'platform channel'
