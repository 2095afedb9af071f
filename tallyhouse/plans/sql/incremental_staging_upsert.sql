SELECT DISTINCT ON (conversion_id) *
FROM (
    SELECT * FROM raw_conversions
    UNION ALL
    SELECT * FROM landing_conversions
    WHERE batch_at > (SELECT coalesce(max(_loaded_at), '-infinity') FROM raw_conversions)
)
ORDER BY
    _loaded_at DESC, user_id DESC, product_id DESC, campaign_id DESC, timestamp DESC, revenue DESC
