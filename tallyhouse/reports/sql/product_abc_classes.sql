WITH earners AS (
    SELECT
        product_id,
        category,
        revenue,
        row_number() OVER best_first AS revenue_rank,
        sum(revenue::DECIMAL(18, 2)) OVER best_first AS so_far,
        sum(revenue::DECIMAL(18, 2)) OVER () AS total
    FROM int_product_performance
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT
    * EXCLUDE (so_far, total),
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN so_far - revenue::DECIMAL(18, 2) < 0.8 * total THEN 'A'
        WHEN so_far - revenue::DECIMAL(18, 2) < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM earners
