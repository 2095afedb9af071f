WITH touches AS (
    SELECT DISTINCT
        event_id,
        campaign_id,
        event_type,
        timestamp,
        time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM raw_ad_events
    WHERE event_type IN ('impression', 'click') AND timestamp IS NOT NULL
)
SELECT
    window_start,
    channel,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    clicks / nullif(impressions, 0) AS ctr
FROM touches
LEFT JOIN stg_campaigns USING (campaign_id)
GROUP BY window_start, channel
