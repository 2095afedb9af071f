SELECT DISTINCT ON (conversion_id)
    conversion_id,
    sale.product_id,
    revenue,
    price AS list_price,
    category,
    product._loaded_at AS price_loaded_at,
    revenue / nullif(price, 0) AS paid_ratio
FROM stg_conversions AS sale
LEFT JOIN raw_products AS product
    ON product.product_id = sale.product_id AND product._loaded_at <= timestamp
ORDER BY product._loaded_at DESC, name DESC, category DESC, price DESC
