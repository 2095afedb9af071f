WITH viewers AS (
    SELECT campaign_id, user_id, count(*) AS seen
    FROM stg_ad_events
    WHERE event_type = 'impression' AND user_id IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL
),
buyers AS (SELECT DISTINCT campaign_id, user_id, true AS bought FROM stg_conversions)
SELECT
    campaign_id,
    least(seen, 10)::INT AS frequency,
    count(*) AS users,
    sum(seen)::BIGINT AS impressions,
    count(bought) AS converted_users,
    (sum(count(*)) OVER (PARTITION BY campaign_id))::BIGINT AS campaign_reach
FROM viewers
LEFT JOIN buyers USING (campaign_id, user_id)
GROUP BY 1, 2
