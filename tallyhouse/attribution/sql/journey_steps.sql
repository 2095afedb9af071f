-- Every conversion with each touch of its journey, or with one row of nulls if it has none.
SELECT
    conversion_id,
    sale.campaign_id AS recorded_campaign_id,
    revenue,
    timestamp AS converted_at,
    touch.*,
    row_number() OVER (PARTITION BY conversion_id ORDER BY touched_at, event_id) AS step,
    count(*) OVER (PARTITION BY conversion_id) AS steps
FROM stg_conversions AS sale
LEFT JOIN ad_touches AS touch
    ON touch.user_id = sale.user_id AND touched_at BETWEEN timestamp - INTERVAL 30 DAY AND timestamp
