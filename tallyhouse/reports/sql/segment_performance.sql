SELECT
    segment,
    channel,
    count(DISTINCT user_id) FILTER (event_id IS NOT NULL) AS reached_users,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(DISTINCT user_id) FILTER (conversion_id IS NOT NULL) AS buyers,
    count(conversion_id) AS conversions,
    coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
    clicks / nullif(impressions, 0) AS ctr,
    conversions / nullif(clicks, 0) AS conversion_rate
FROM (FROM stg_ad_events UNION ALL BY NAME FROM stg_conversions)
LEFT JOIN stg_users USING (user_id)
LEFT JOIN stg_campaigns USING (campaign_id)
GROUP BY segment, channel
