SELECT DISTINCT ON (event_id) *
FROM raw_ad_events
ORDER BY _loaded_at, user_id DESC, campaign_id DESC, event_type DESC, timestamp DESC, platform DESC
