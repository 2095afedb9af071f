WITH lags AS (
    SELECT channel, max(date_diff('microsecond', touched_at, converted_at)) / 1e6 AS seconds
    FROM journey_steps
    WHERE campaign_id = recorded_campaign_id
    GROUP BY conversion_id, channel
)
SELECT
    channel,
    count(*) AS conversions,
    avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM lags
GROUP BY channel
