WITH judged AS (
    SELECT
        *,
        timestamp::DATE AS date,
        (
            SELECT max(earlier.timestamp) - INTERVAL 24 HOUR
            FROM landing_ad_events AS earlier
            WHERE earlier.batch_at < own.batch_at
        ) AS horizon
    FROM landing_ad_events AS own
)
SELECT
    campaign_id,
    date,
    count(*) FILTER (NOT is_late AND event_type = 'impression') AS impressions,
    count(*) FILTER (NOT is_late AND event_type = 'click') AS clicks,
    count(*) FILTER (NOT is_late) AS on_time_rows,
    count(*) FILTER (is_late) AS late_rows
FROM (SELECT *, coalesce(date + 1 <= horizon, date IS NULL) AS is_late FROM judged)
GROUP BY ALL
