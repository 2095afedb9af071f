SELECT
    date,
    COLUMNS('^(impressions|clicks|conversions|revenue|conversion_rate)$') AS 'daily_\1',
    _loaded_at
FROM campaign_rollups
WHERE grain = 'date'
