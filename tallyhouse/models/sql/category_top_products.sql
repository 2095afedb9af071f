SELECT
    category,
    row_number() OVER best_first::INTEGER AS position,
    product_id,
    name AS product_name,
    conversions,
    revenue,
    _loaded_at
FROM int_product_performance
WINDOW best_first AS (PARTITION BY category ORDER BY revenue DESC, product_id)
QUALIFY position <= 5
