SELECT
    conversion_id,
    recorded_campaign_id,
    revenue,
    arg_max(event_id, step) FILTER (event_type = 'click') AS click_event_id,
    arg_max(campaign_id, step) FILTER (event_type = 'click') AS click_campaign_id,
    max(touched_at) FILTER (event_type = 'click') AS clicked_at
FROM journey_steps
GROUP BY ALL
