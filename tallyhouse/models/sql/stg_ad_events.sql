-- Nulls sort last in either direction, so a descending order ranks them lowest.
SELECT DISTINCT ON (event_id) *
FROM raw_ad_events
ORDER BY
    _loaded_at DESC,
    user_id DESC, campaign_id DESC, event_type DESC, timestamp DESC, platform DESC
