SELECT
    week,
    COLUMNS('^(impressions|clicks|conversions|revenue|ctr)$') AS 'weekly_\1',
    conversion_rate AS weekly_cvr,
    rpc AS weekly_rpc,
    _loaded_at
FROM campaign_rollups
WHERE grain = 'week'
