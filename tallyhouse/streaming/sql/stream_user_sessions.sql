WITH marked AS (
    SELECT
        *,
        timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
            + INTERVAL 30 MINUTE AS follows_gap
    FROM (SELECT DISTINCT event_id, user_id, event_type, timestamp FROM raw_ad_events)
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit
    FROM marked
)
SELECT
    user_id,
    min(timestamp) AS session_start,
    max(timestamp) AS session_end,
    count(*) AS events,
    count(*) FILTER (event_type = 'click') AS clicks
FROM numbered
GROUP BY user_id, visit
