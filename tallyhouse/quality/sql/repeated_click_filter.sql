SELECT
    campaign_id,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'click' AND user_id IS NOT NULL AND is_close) AS repeat_clicks,
    clicks - repeat_clicks AS valid_clicks,
    valid_clicks / nullif(impressions, 0) AS valid_ctr
FROM (
    SELECT *, timestamp <= lag(timestamp) OVER same_kind + INTERVAL 30 SECOND AS is_close
    FROM stg_ad_events
    WHERE campaign_id IS NOT NULL
    WINDOW same_kind AS (PARTITION BY user_id, campaign_id, event_type ORDER BY timestamp)
)
GROUP BY campaign_id
HAVING clicks > 0
