SELECT DISTINCT ON (event_id) *
FROM (FROM raw_ad_events UNION ALL FROM landing_ad_events)
ORDER BY
    _loaded_at DESC,
    user_id DESC, campaign_id DESC, event_type DESC, timestamp DESC, platform DESC
