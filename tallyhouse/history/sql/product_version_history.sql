WITH changes AS (
    SELECT *
    FROM (
        SELECT DISTINCT ON (product_id, _loaded_at) *
        FROM raw_products
        ORDER BY name DESC, category DESC, price DESC
    )
    WINDOW by_load AS (PARTITION BY product_id ORDER BY _loaded_at)
    QUALIFY row_number() OVER by_load = 1
        OR name IS DISTINCT FROM lag(name) OVER by_load
        OR category IS DISTINCT FROM lag(category) OVER by_load
        OR price IS DISTINCT FROM lag(price) OVER by_load
)
SELECT
    product_id,
    row_number() OVER by_load::INTEGER AS version,
    name, category, price,
    _loaded_at AS valid_from,
    lead(_loaded_at) OVER by_load AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW by_load AS (PARTITION BY product_id ORDER BY _loaded_at)
