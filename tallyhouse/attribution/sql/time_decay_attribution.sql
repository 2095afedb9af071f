WITH weights AS (
    SELECT
        conversion_id,
        campaign_id,
        revenue,
        count(*) AS touches,
        sum(pow(0.5, date_diff('microsecond', touched_at, converted_at) / 7 / 86400e6)) AS weight
    FROM journey_steps
    WHERE event_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    conversion_id,
    campaign_id,
    touches,
    weight / sum(weight) OVER (PARTITION BY conversion_id) AS credit,
    credit * revenue AS credited_revenue
FROM weights
