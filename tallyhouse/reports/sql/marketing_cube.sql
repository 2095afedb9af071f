SELECT
    grouping(channel, platform, month)::INT AS rollup_level,
    channel,
    platform,
    month,
    count(DISTINCT campaign_id) AS campaigns,
    sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks,
    sum(conversions)::BIGINT AS conversions,
    sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
    sum(clicks) / nullif(sum(impressions), 0) AS ctr
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM int_campaign_performance)
LEFT JOIN dim_campaign USING (campaign_id)
GROUP BY CUBE (channel, platform, month)
HAVING count(*) > 0
