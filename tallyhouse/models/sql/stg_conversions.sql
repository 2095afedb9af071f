-- Nulls sort last in either direction, so a descending order ranks them lowest.
SELECT DISTINCT ON (conversion_id) *
FROM raw_conversions
ORDER BY
    _loaded_at DESC,
    user_id DESC, product_id DESC, campaign_id DESC, timestamp DESC, revenue DESC
