SELECT product_id, name, category, sold.*
FROM stg_products AS product, LATERAL (
    SELECT
        count(*) AS conversions,
        sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
        max(sale._loaded_at) AS _loaded_at
    FROM stg_conversions AS sale
    WHERE sale.product_id = product.product_id
) AS sold
