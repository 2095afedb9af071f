SELECT
    campaign_id,
    name AS campaign_name,
    channel,
    (
        SELECT platform
        FROM stg_ad_events AS seen
        WHERE seen.campaign_id = campaign.campaign_id AND platform IS NOT NULL
        GROUP BY platform
        ORDER BY count(*) DESC, platform DESC
        LIMIT 1
    ) AS platform,
    start_date,
    end_date
FROM stg_campaigns AS campaign
