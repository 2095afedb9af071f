WITH activity AS (
    SELECT DISTINCT ON (dataset, id) *
    FROM (FROM loaded_rows UNION ALL BY NAME SELECT *, batch_at AS _loaded_at FROM waiting_rows)
    ORDER BY
        _loaded_at DESC, user_id DESC, product_id DESC, campaign_id DESC, event_type DESC,
        timestamp DESC, platform DESC, revenue DESC
)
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
