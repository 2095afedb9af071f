SELECT
    platform,
    row_number() OVER (PARTITION BY platform ORDER BY month)::INTEGER AS position,
    month,
    COLUMNS('^(impressions|clicks|conversions|revenue)$') AS 'monthly_\1',
    COLUMNS('^(ctr|conversion_rate|rpc)$') AS 'monthly_\1',
    _loaded_at
FROM campaign_rollups
WHERE grain = 'platform month'
