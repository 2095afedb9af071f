SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY month)::INTEGER AS position,
    * EXCLUDE (category)
FROM (
    SELECT
        category,
        date_trunc('month', timestamp)::DATE AS month,
        count(*) AS monthly_conversions,
        sum(revenue::DECIMAL(18, 2))::DOUBLE AS monthly_revenue,
        max(stg_conversions._loaded_at) AS _loaded_at
    FROM stg_conversions
    JOIN stg_products USING (product_id)
    GROUP BY ALL
)
