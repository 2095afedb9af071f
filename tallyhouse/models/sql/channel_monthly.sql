SELECT
    channel,
    row_number() OVER (PARTITION BY channel ORDER BY month)::INTEGER AS position,
    month,
    COLUMNS('^(impressions|clicks|conversions|revenue)$') AS 'monthly_\1',
    COLUMNS('^(ctr|conversion_rate|aov|rpc)$') AS 'monthly_\1',
    _loaded_at
FROM campaign_rollups
WHERE grain = 'channel month'
