WITH marks AS (
    SELECT dataset, max(_loaded_at) AS mark FROM loaded_rows GROUP BY dataset
),
activity AS (
    SELECT DISTINCT ON (dataset, id) *
    FROM (
        SELECT * FROM loaded_rows
        UNION ALL BY NAME
        SELECT *, batch_at AS _loaded_at
        FROM waiting_rows
        SEMI JOIN batch_manifest USING (object_key)
        LEFT JOIN marks USING (dataset)
        WHERE mark IS NULL OR batch_at > mark
    )
    ORDER BY
        _loaded_at DESC, user_id DESC, product_id DESC, campaign_id DESC, event_type DESC,
        timestamp DESC, platform DESC, revenue DESC, name DESC, channel DESC
),
fresh_days AS (
    SELECT
        campaign_id,
        timestamp::DATE AS date,
        count(*) FILTER (event_type = 'impression') AS impressions,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(conversion_id) AS conversions,
        coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
        max(_loaded_at) AS _loaded_at
    FROM activity
    WHERE event_id IS NOT NULL OR (campaign_id IS NOT NULL AND timestamp IS NOT NULL)
    GROUP BY ALL
    HAVING count(event_id) > 0
),
newest AS (
    SELECT max(date) AS newest_date FROM int_campaign_performance
),
days AS (
    SELECT * FROM int_campaign_performance, newest WHERE newest_date IS NOT NULL
    UNION ALL
    SELECT * FROM fresh_days, newest WHERE newest_date IS NULL OR date > newest_date
)
SELECT
    campaign_id,
    name AS campaign_name,
    channel,
    sum(impressions)::BIGINT AS total_impressions,
    sum(clicks)::BIGINT AS total_clicks,
    sum(conversions)::BIGINT AS total_conversions,
    sum(days.revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    max(days._loaded_at) AS _loaded_at
FROM activity
LEFT JOIN days USING (campaign_id)
WHERE dataset = 'campaigns'
GROUP BY ALL
