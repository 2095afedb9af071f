-- Campaign-days summed to every grain that a marketing model needs, with all rates.
WITH days AS (
    SELECT
        *,
        campaign.campaign_id IS NOT NULL AS known,
        date_trunc('week', date)::DATE AS week,
        date_trunc('month', date)::DATE AS month
    FROM int_campaign_performance
    LEFT JOIN dim_campaign AS campaign USING (campaign_id)
),
sums AS (
    SELECT
        concat_ws(
            ' ',
            if(grouping(campaign_id) = 0, 'campaign', NULL),
            if(grouping(platform) = 0, 'platform', NULL),
            if(grouping(channel) = 0, 'channel', NULL),
            if(grouping(month) = 0, 'month', NULL),
            if(grouping(week) = 0, 'week', NULL),
            if(grouping(date) = 0, 'date', NULL)
        ) AS grain,
        known, campaign_id, platform, channel, month, week, date,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(conversions)::BIGINT AS conversions,
        sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
        max(_loaded_at) AS _loaded_at
    FROM days
    GROUP BY GROUPING SETS (
        (), (campaign_id), (date), (week), (month),
        (known, channel), (known, channel, month),
        (known, platform), (known, platform, month), (known, platform, channel)
    )
)
SELECT
    *,
    clicks / nullif(impressions, 0) AS ctr,
    conversions / nullif(clicks, 0) AS conversion_rate,
    revenue / nullif(conversions, 0) AS aov,
    revenue / nullif(clicks, 0) AS rpc,
    1000 * revenue / nullif(impressions, 0) AS rpm
FROM sums
WHERE known IS NOT FALSE
