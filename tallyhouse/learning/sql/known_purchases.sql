SELECT DISTINCT user_id, product_id, timestamp >= DATE '2024-04-01' AS is_later
FROM stg_conversions
JOIN stg_products USING (product_id)
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
