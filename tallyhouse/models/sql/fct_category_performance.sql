SELECT
    category,
    count(*) AS product_count,
    sum(conversions)::BIGINT AS total_conversions,
    sum(revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    total_revenue / nullif(count(revenue), 0) AS avg_revenue_per_product,
    total_revenue / nullif(total_conversions, 0) AS avg_price,
    (
        SELECT list(
            struct_pack(*COLUMNS(* EXCLUDE (category, position, _loaded_at))) ORDER BY position
        )
        FROM (SELECT whole.category) LEFT JOIN category_top_products USING (category)
    ) AS top_products,
    (
        SELECT list(
            struct_pack(*COLUMNS(* EXCLUDE (category, position, _loaded_at))) ORDER BY position
        )
        FROM (SELECT whole.category) LEFT JOIN category_monthly USING (category)
    ) AS monthly_performance,
    (
        SELECT list(
            struct_pack(*COLUMNS(* EXCLUDE (category, position, _loaded_at))) ORDER BY position
        )
        FROM (SELECT whole.category) LEFT JOIN category_channel USING (category)
    ) AS channel_performance,
    max(_loaded_at) AS _loaded_at
FROM int_product_performance AS whole
WHERE category IS NOT NULL
GROUP BY category
