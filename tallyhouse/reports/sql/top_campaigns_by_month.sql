WITH months AS (
    SELECT
        channel,
        date_trunc('month', date)::DATE AS month,
        campaign_id,
        name AS campaign_name,
        sum(conversions)::BIGINT AS conversions,
        sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM int_campaign_performance
    JOIN stg_campaigns USING (campaign_id)
    WHERE date IS NOT NULL
    GROUP BY ALL
),
ranks AS (
    SELECT
        channel,
        month,
        (row_number() OVER (PARTITION BY channel, month ORDER BY revenue DESC, campaign_id))::INT
            AS revenue_rank,
        * EXCLUDE (channel, month)
    FROM months
)
SELECT ranks.*, earlier.revenue AS previous_revenue, earlier.revenue_rank AS previous_rank
FROM ranks
LEFT JOIN ranks AS earlier
    ON earlier.campaign_id = ranks.campaign_id AND earlier.month = ranks.month - INTERVAL 1 MONTH
WHERE ranks.revenue_rank <= 10
