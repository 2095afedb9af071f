-- Only products and conversions have an amount, so only their columns need to break ties.
WITH versions AS (
    SELECT *, false AS in_batch FROM loaded_rows
    UNION ALL BY NAME
    SELECT *, batch_at AS _loaded_at, true AS in_batch
    FROM waiting_rows
    QUALIFY batch_at = max(batch_at) OVER (PARTITION BY dataset)
)
SELECT DISTINCT ON (dataset, id)
    dataset,
    id,
    CASE
        WHEN NOT in_batch THEN 'kept'
        WHEN bool_and(in_batch) OVER (PARTITION BY dataset, id) THEN 'inserted'
        ELSE 'updated'
    END AS action,
    coalesce(price, revenue) AS amount,
    _loaded_at
FROM versions
ORDER BY
    in_batch DESC, _loaded_at DESC,
    name DESC, category DESC, price DESC,
    user_id DESC, product_id DESC, campaign_id DESC, timestamp DESC, revenue DESC
