SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY channel)::INTEGER AS position,
    * EXCLUDE (category)
FROM (
    SELECT
        category,
        channel,
        count(*) AS channel_conversions,
        sum(revenue::DECIMAL(18, 2))::DOUBLE AS channel_revenue,
        max(stg_conversions._loaded_at) AS _loaded_at
    FROM stg_conversions
    JOIN stg_products USING (product_id)
    JOIN dim_campaign USING (campaign_id)
    GROUP BY ALL
)
