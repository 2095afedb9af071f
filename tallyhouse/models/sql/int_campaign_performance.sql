WITH seen AS (
    SELECT
        campaign_id,
        timestamp::DATE AS date,
        count(*) FILTER (event_type = 'impression') AS impressions,
        count(*) FILTER (event_type = 'click') AS clicks,
        max(_loaded_at) AS newest_event
    FROM stg_ad_events
    GROUP BY ALL
)
SELECT
    seen.campaign_id,
    date,
    impressions,
    clicks,
    count(conversion_id) AS conversions,
    coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
    max(greatest(newest_event, _loaded_at)) AS _loaded_at
FROM seen
LEFT JOIN stg_conversions AS bought
    ON bought.campaign_id = seen.campaign_id AND timestamp::DATE = date
GROUP BY ALL
