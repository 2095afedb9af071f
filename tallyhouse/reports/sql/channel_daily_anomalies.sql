WITH seen AS (
    SELECT channel, timestamp::DATE AS date, count(*) AS n
    FROM stg_ad_events
    JOIN stg_campaigns USING (campaign_id)
    WHERE event_type = 'impression' AND timestamp IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        channel,
        unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM seen))::DATE
            AS date
    FROM (SELECT DISTINCT channel FROM seen)
),
series AS (
    SELECT
        channel,
        date,
        coalesce(n, 0) AS impressions,
        list(coalesce(n, 0))
            OVER (PARTITION BY channel ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
            AS baseline
    FROM calendar
    LEFT JOIN seen USING (channel, date)
)
SELECT
    * EXCLUDE (baseline),
    list_avg(baseline) AS baseline_mean,
    list_stddev_samp(baseline) AS baseline_stddev,
    (impressions - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
    coalesce(round(abs(z_score), 12) > 3, impressions <> baseline_mean) AS is_anomaly
FROM series
WHERE len(baseline) = 28
