-- The forecast to beat: each channel's mean of the last four weeks, repeated.
WITH sales AS (
    SELECT channel, timestamp::DATE AS sold_on, revenue::DECIMAL(18, 2) AS revenue
    FROM stg_conversions
    JOIN stg_campaigns USING (campaign_id)
),
calendar AS (
    SELECT DISTINCT channel, DATE '2024-04-01' + unnest(range(28))::INT AS date
    FROM sales
    WHERE sold_on < DATE '2024-04-01'
)
SELECT
    channel,
    date,
    coalesce(sum(revenue) FILTER (sold_on = date), 0)::DOUBLE AS actual_revenue,
    coalesce(sum(revenue) FILTER (sold_on BETWEEN '2024-03-04' AND '2024-03-31'), 0)::DOUBLE / 28
        AS flat_forecast
FROM calendar
JOIN sales USING (channel)
GROUP BY channel, date
