WITH buyers AS (
    SELECT
        user_id,
        (DATE '2024-05-01' - max(timestamp)::DATE)::INT AS recency_days,
        count(*) AS frequency,
        coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS monetary
    FROM stg_conversions
    WHERE user_id IS NOT NULL AND timestamp < DATE '2024-05-01'
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
