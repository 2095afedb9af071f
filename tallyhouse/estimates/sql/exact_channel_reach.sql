SELECT channel, month, count(*) AS impressions, count(DISTINCT user_id) AS reach
FROM (SELECT *, date_trunc('month', timestamp)::DATE AS month FROM stg_ad_events)
LEFT JOIN stg_campaigns USING (campaign_id)
WHERE event_type = 'impression' AND user_id IS NOT NULL AND month IS NOT NULL
GROUP BY GROUPING SETS ((channel, month), (channel))
