-- Nulls sort last in either direction, so a descending order ranks them lowest.
SELECT DISTINCT ON (campaign_id) *
FROM raw_campaigns
ORDER BY
    _loaded_at DESC,
    name DESC, channel DESC, start_date DESC, end_date DESC
