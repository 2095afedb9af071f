SELECT
    category,
    date_trunc('month', timestamp)::DATE AS month,
    list(revenue ORDER BY revenue) AS revenues
FROM stg_conversions
LEFT JOIN stg_products USING (product_id)
WHERE revenue IS NOT NULL
GROUP BY ALL
