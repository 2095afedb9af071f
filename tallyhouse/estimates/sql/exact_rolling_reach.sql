WITH visits AS (
    SELECT platform, timestamp::DATE AS date, user_id
    FROM stg_ad_events
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
days AS (SELECT platform, date, count(*) AS events FROM visits GROUP BY ALL)
SELECT
    days.*,
    count(DISTINCT user_id) FILTER (visits.date = days.date) AS users_1d,
    count(DISTINCT user_id) FILTER (visits.date > days.date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM days
JOIN visits
    ON visits.platform IS NOT DISTINCT FROM days.platform
    AND visits.date BETWEEN days.date - 29 AND days.date
GROUP BY ALL
