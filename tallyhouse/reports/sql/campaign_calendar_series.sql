WITH calendar AS (
    SELECT campaign_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM int_campaign_performance
    WHERE campaign_id IS NOT NULL
    GROUP BY campaign_id
),
series AS (
    SELECT
        campaign_id,
        date,
        impressions IS NULL AS is_filled,
        coalesce(impressions, 0) AS impressions,
        coalesce(clicks, 0) AS clicks,
        coalesce(conversions, 0) AS conversions,
        coalesce(revenue, 0) AS revenue
    FROM calendar
    LEFT JOIN int_campaign_performance USING (campaign_id, date)
)
SELECT
    *,
    (sum(clicks) OVER (by_date ROWS 6 PRECEDING))::BIGINT AS clicks_7d,
    (sum(clicks) OVER (by_date ROWS 29 PRECEDING))::BIGINT AS clicks_30d,
    (sum(revenue::DECIMAL(18, 2)) OVER (by_date ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(revenue::DECIMAL(18, 2)) OVER (by_date ROWS 29 PRECEDING))::DOUBLE AS revenue_30d,
    (sum(revenue::DECIMAL(18, 2)) OVER by_date)::DOUBLE AS revenue_to_date
FROM series
WINDOW by_date AS (PARTITION BY campaign_id ORDER BY date)
