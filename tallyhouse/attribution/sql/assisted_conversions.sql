WITH roles AS (
    SELECT
        conversion_id,
        coalesce(channel, 'unknown') AS channel,
        coalesce(revenue, 0)::DECIMAL(18, 2) AS amount,
        bool_or(step = steps) AS closes,
        bool_or(bool_or(event_type = 'click')) OVER (PARTITION BY conversion_id) AS has_click
    FROM journey_steps
    WHERE event_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    channel,
    count(*) FILTER (closes) AS closed_conversions,
    sum(if(closes, amount, 0))::DOUBLE AS closed_revenue,
    count(*) FILTER (closes AND NOT has_click) AS view_through_conversions,
    count(*) FILTER (NOT closes) AS assisted_conversions,
    sum(if(closes, 0, amount))::DOUBLE AS assisted_revenue,
    assisted_conversions / nullif(closed_conversions, 0) AS assist_ratio
FROM roles
GROUP BY channel
