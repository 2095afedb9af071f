SELECT
    batch_at,
    count(*) AS raw_rows,
    count(*) FILTER (place = 1) AS staged_rows,
    count(*) FILTER (place = 1 AND event_type = 'click') AS staged_clicks
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY batch_at DESC, user_id DESC, campaign_id DESC, event_type DESC
    ) AS place
    FROM landing_ad_events
)
GROUP BY ALL
