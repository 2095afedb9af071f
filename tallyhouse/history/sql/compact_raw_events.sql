SELECT
    date_trunc('month', timestamp)::DATE AS month,
    count(*) AS rows_before,
    count(DISTINCT (event_id, user_id, campaign_id, event_type, timestamp, platform)) AS rows_after,
    count(DISTINCT event_id) AS distinct_events,
    max(_loaded_at) AS newest_loaded_at
FROM raw_ad_events
GROUP BY ALL
