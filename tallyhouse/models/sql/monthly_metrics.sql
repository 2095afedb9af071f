SELECT
    month,
    COLUMNS('^(impressions|clicks|conversions|revenue|ctr)$') AS 'monthly_\1',
    conversion_rate AS monthly_cvr,
    rpc AS monthly_rpc,
    _loaded_at
FROM campaign_rollups
WHERE grain = 'month'
