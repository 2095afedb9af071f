SELECT
    platform,
    COLUMNS('^(impressions|clicks|conversions|revenue)$') AS 'total_\1',
    COLUMNS('^(ctr|conversion_rate)$') AS 'overall_\1',
    rpc AS overall_revenue_per_click,
    rpm AS overall_rpm,
    (
        SELECT list(
            struct_pack(*COLUMNS(* EXCLUDE (platform, position, _loaded_at))) ORDER BY position
        )
        FROM (SELECT whole.platform) LEFT JOIN platform_by_channel USING (platform)
    ) AS channel_metrics,
    (
        SELECT list(
            struct_pack(*COLUMNS(* EXCLUDE (platform, position, _loaded_at))) ORDER BY position
        )
        FROM (SELECT whole.platform) LEFT JOIN platform_monthly USING (platform)
    ) AS monthly_metrics,
    _loaded_at
FROM campaign_rollups AS whole
WHERE grain = 'platform'
