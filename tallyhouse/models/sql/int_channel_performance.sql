SELECT channel, impressions, clicks, conversions, revenue, conversion_rate, _loaded_at
FROM campaign_rollups
WHERE grain = 'channel'
