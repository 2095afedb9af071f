SELECT
    product_id,
    name AS product_name,
    category,
    conversions AS total_conversions,
    revenue AS total_revenue,
    (
        SELECT list(
            struct_pack(*COLUMNS(* EXCLUDE (product_id, position, _loaded_at))) ORDER BY position
        )
        FROM (SELECT whole.product_id) LEFT JOIN product_monthly USING (product_id)
    ) AS monthly_sales,
    (
        SELECT list(
            struct_pack(*COLUMNS(* EXCLUDE (product_id, position, _loaded_at))) ORDER BY position
        )
        FROM (SELECT whole.product_id) LEFT JOIN product_by_channel USING (product_id)
    ) AS sales_by_channel,
    (
        SELECT list(
            struct_pack(*COLUMNS(* EXCLUDE (product_id, position, _loaded_at))) ORDER BY position
        )
        FROM (SELECT whole.product_id) LEFT JOIN product_by_platform USING (product_id)
    ) AS sales_by_platform,
    _loaded_at
FROM int_product_performance AS whole
