SELECT
    campaign_id,
    sum(if(step = 1, amount, 0)) AS first_touch_revenue,
    sum(if(step = steps, amount, 0)) AS last_touch_revenue,
    sum(amount / steps) AS linear_revenue,
    sum(
        CASE
            WHEN steps <= 2 THEN amount / steps
            WHEN step IN (1, steps) THEN amount * 0.4
            ELSE amount * 0.2 / (steps - 2)
        END
    ) AS position_revenue,
    sum(1 / steps) AS linear_conversions
FROM (SELECT *, coalesce(revenue, 0) AS amount FROM journey_steps)
GROUP BY campaign_id
