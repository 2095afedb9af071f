SELECT
    product_id,
    date_trunc('month', timestamp)::DATE AS month,
    count(*) AS conversions,
    sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (
    SELECT DISTINCT ON (conversion_id) *
    FROM (SELECT * FROM raw_conversions UNION ALL SELECT * FROM landing_conversions)
    ORDER BY
        _loaded_at DESC,
        user_id DESC, product_id DESC, campaign_id DESC, timestamp DESC, revenue DESC
)
GROUP BY ALL
