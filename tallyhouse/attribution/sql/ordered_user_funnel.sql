WITH viewed AS (
    SELECT campaign_id, user_id, min(touched_at) AS viewed_at
    FROM ad_touches
    WHERE event_type = 'impression'
    GROUP BY ALL
),
clicked AS (
    SELECT campaign_id, user_id, min(touched_at) AS clicked_at
    FROM ad_touches
    JOIN viewed USING (campaign_id, user_id)
    WHERE event_type = 'click' AND touched_at >= viewed_at
    GROUP BY ALL
),
converted AS (
    SELECT campaign_id, user_id, min(timestamp) AS converted_at
    FROM stg_conversions
    JOIN clicked USING (campaign_id, user_id)
    WHERE timestamp >= clicked_at
    GROUP BY ALL
)
SELECT
    campaign_id,
    count(*) AS viewed_users,
    count(clicked_at) AS clicked_users,
    count(converted_at) AS converted_users,
    clicked_users / viewed_users AS click_rate,
    converted_users / nullif(clicked_users, 0) AS conversion_rate
FROM viewed
LEFT JOIN clicked USING (campaign_id, user_id)
LEFT JOIN converted USING (campaign_id, user_id)
GROUP BY campaign_id
