WITH audiences AS (
    SELECT campaign_id, user_id, count(*) OVER (PARTITION BY campaign_id) AS users
    FROM stg_ad_events
    WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY campaign_id, user_id
    QUALIFY users >= 10
)
SELECT
    a.campaign_id AS campaign_a,
    b.campaign_id AS campaign_b,
    a.users AS users_a,
    b.users AS users_b,
    count(*) AS shared_users,
    count(*) / (a.users + b.users - count(*)) AS similarity
FROM audiences AS a
JOIN audiences AS b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
GROUP BY 1, 2, 3, 4
HAVING similarity >= 0.2
