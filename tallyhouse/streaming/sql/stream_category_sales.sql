SELECT
    category,
    timestamp::DATE AS date,
    count(*) AS conversions,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM stg_conversions
LEFT JOIN stg_products USING (product_id)
GROUP BY ALL
