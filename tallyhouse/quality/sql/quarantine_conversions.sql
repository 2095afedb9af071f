WITH judged AS (
    SELECT
        *,
        list_filter([
            if(timestamp IS NULL, 'missing_timestamp', NULL),
            if(revenue IS NULL, 'missing_revenue', NULL),
            if(revenue < 0, 'negative_revenue', NULL),
            if(product_id IN (SELECT product_id FROM raw_products), NULL, 'unknown_product'),
            if(user_id IS NULL OR user_id IN (SELECT user_id FROM raw_users), NULL, 'unknown_user'),
            if(
                campaign_id IS NULL OR campaign_id IN (SELECT campaign_id FROM raw_campaigns),
                NULL,
                'unknown_campaign'
            )
        ], lambda reason: reason IS NOT NULL) AS reasons
    FROM stg_conversions
)
SELECT * FROM judged WHERE len(reasons) > 0
