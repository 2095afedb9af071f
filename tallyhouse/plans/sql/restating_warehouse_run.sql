WITH activity AS (
    SELECT DISTINCT ON (dataset, id) *
    FROM (
        SELECT * FROM loaded_rows
        UNION ALL BY NAME
        SELECT *, batch_at AS _loaded_at
        FROM waiting_rows
        SEMI JOIN batch_manifest USING (object_key)
    )
    ORDER BY
        _loaded_at DESC, user_id DESC, product_id DESC, campaign_id DESC, event_type DESC,
        timestamp DESC, platform DESC, revenue DESC, name DESC, channel DESC
),
counted AS (
    SELECT *
    FROM activity
    WHERE event_id IS NOT NULL OR (conversion_id IS NOT NULL AND timestamp IS NOT NULL)
    QUALIFY count(event_id) OVER (PARTITION BY campaign_id, timestamp::DATE) > 0
),
totals AS (
    SELECT
        campaign_id,
        count(*) FILTER (event_type = 'impression') AS total_impressions,
        count(*) FILTER (event_type = 'click') AS total_clicks,
        count(conversion_id) AS total_conversions,
        coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue,
        max(_loaded_at) AS _loaded_at
    FROM counted
    GROUP BY campaign_id
)
SELECT campaign_id, name AS campaign_name, channel, totals.* EXCLUDE (campaign_id)
FROM activity
LEFT JOIN totals USING (campaign_id)
WHERE dataset = 'campaigns'
