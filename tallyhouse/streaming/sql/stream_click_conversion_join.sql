SELECT DISTINCT
    conversion_id,
    event_id,
    campaign_id,
    click.timestamp AS clicked_at,
    sale.timestamp AS converted_at
FROM raw_conversions AS sale
JOIN raw_ad_events AS click USING (user_id, campaign_id)
WHERE event_type = 'click' AND clicked_at BETWEEN converted_at - INTERVAL 24 HOUR AND converted_at
