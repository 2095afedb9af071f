SELECT
    product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY platform)::INTEGER AS position,
    * EXCLUDE (product_id)
FROM (
    SELECT
        product_id,
        platform,
        count(*) AS platform_conversions,
        sum(revenue::DECIMAL(18, 2))::DOUBLE AS platform_revenue,
        max(stg_conversions._loaded_at) AS _loaded_at
    FROM stg_conversions
    JOIN stg_products USING (product_id)
    JOIN dim_campaign USING (campaign_id)
    GROUP BY ALL
)
