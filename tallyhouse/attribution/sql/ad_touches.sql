-- Impressions and clicks with a user, a campaign and a time, and the campaign's channel.
SELECT event_id, user_id, campaign_id, event_type, timestamp AS touched_at, channel
FROM stg_ad_events
LEFT JOIN stg_campaigns USING (campaign_id)
WHERE event_type IN ('impression', 'click')
    AND user_id IS NOT NULL AND campaign_id IS NOT NULL AND timestamp IS NOT NULL
