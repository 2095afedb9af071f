-- Before a run, the newest stored date is the newest that any earlier run saw.
WITH activity AS (
    SELECT DISTINCT ON (run, dataset, id) *
    FROM (
        SELECT DISTINCT date_trunc('month', _loaded_at) AS run
        FROM loaded_rows
        WHERE dataset IN ('ad_events', 'conversions')
    )
    JOIN loaded_rows ON _loaded_at < run + INTERVAL 1 MONTH
    ORDER BY
        _loaded_at DESC, user_id DESC, product_id DESC, campaign_id DESC, event_type DESC,
        timestamp DESC, platform DESC, revenue DESC
),
days AS (
    SELECT
        run,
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
)
SELECT * EXCLUDE (run)
FROM days
WHERE date > (SELECT max(date) FROM days AS earlier WHERE earlier.run < days.run)
    OR run = (SELECT coalesce(min(run) FILTER (date IS NOT NULL), max(run)) FROM days)
