-- Nulls sort last in either direction, so a descending order ranks them lowest.
SELECT DISTINCT ON (product_id) *
FROM raw_products
ORDER BY
    _loaded_at DESC,
    name DESC, category DESC, price DESC
