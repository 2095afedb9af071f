WITH labelled AS (
    SELECT
        *,
        coalesce(channel, 'unknown') AS label,
        lag(label) OVER (PARTITION BY conversion_id ORDER BY step) AS previous
    FROM journey_steps
),
spelled AS (
    SELECT
        conversion_id,
        revenue,
        count(event_id) AS touches,
        string_agg(label, ' > ' ORDER BY step) FILTER (label IS DISTINCT FROM previous) AS labels
    FROM labelled
    GROUP BY ALL
)
SELECT
    if(touches = 0, 'direct', labels) AS path,
    count(*) AS conversions,
    coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
    avg(touches) AS avg_touches
FROM spelled
GROUP BY 1
