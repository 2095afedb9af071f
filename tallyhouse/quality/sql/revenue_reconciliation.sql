WITH sales AS (
    SELECT
        date_trunc('month', timestamp)::DATE AS month,
        coalesce(revenue, 0)::DECIMAL(18, 2) AS amount,
        coalesce(product_id IN (SELECT product_id FROM raw_products), false) AS has_product,
        coalesce(campaign_id IN (SELECT campaign_id FROM raw_campaigns), false) AS has_campaign,
        conversion_id NOT IN (SELECT conversion_id FROM unattributed_conversions) AS attributed
    FROM stg_conversions
)
SELECT
    month,
    count(*) AS conversions,
    sum(amount)::DOUBLE AS total_revenue,
    sum(if(has_product, amount, 0))::DOUBLE AS product_mart_revenue,
    sum(if(has_product, 0, amount))::DOUBLE AS unknown_product_revenue,
    sum(if(attributed AND has_campaign, amount, 0))::DOUBLE AS campaign_mart_revenue,
    sum(if(attributed AND NOT has_campaign, amount, 0))::DOUBLE AS unknown_campaign_revenue,
    sum(if(attributed, 0, amount))::DOUBLE AS unattributed_revenue
FROM sales
GROUP BY month
