SELECT event_id, EXISTS (
    FROM stg_ad_events AS click
    WHERE click.event_type = 'click'
        AND click.user_id = shown.user_id AND click.campaign_id = shown.campaign_id
        AND click.timestamp BETWEEN touched_at AND touched_at + INTERVAL 2 MINUTE
) AS clicked
FROM ad_touches AS shown
WHERE event_type = 'impression' AND touched_at >= DATE '2024-04-01'
