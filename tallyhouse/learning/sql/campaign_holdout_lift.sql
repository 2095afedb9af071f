WITH entries AS MATERIALIZED (
    SELECT DISTINCT ON (campaign_id, user_id) *
    FROM campaign_holdouts
    WHERE user_id IS NOT NULL AND held_out IS NOT NULL AND entered_at IS NOT NULL
    ORDER BY entered_at, held_out DESC
),
outcomes AS (
    SELECT entries.campaign_id, entries.user_id, held_out, count(conversion_id) AS n
    FROM entries
    LEFT JOIN stg_conversions AS bought
        ON bought.user_id = entries.user_id
        AND timestamp >= entered_at
        AND timestamp < entered_at + INTERVAL 14 DAY
    GROUP BY ALL
)
SELECT
    campaign_id,
    count(*) FILTER (NOT held_out) AS shown_users,
    count(*) FILTER (held_out) AS held_out_users,
    coalesce(sum(n) FILTER (NOT held_out), 0)::BIGINT AS shown_conversions,
    coalesce(sum(n) FILTER (held_out), 0)::BIGINT AS held_out_conversions,
    sum(n) FILTER (NOT held_out) - shown_users * avg(n) FILTER (held_out)
        AS incremental_conversions,
    shown_users * sqrt(
        var_samp(n) FILTER (NOT held_out) / shown_users
        + var_samp(n) FILTER (held_out) / held_out_users
    ) AS standard_error,
    incremental_conversions / nullif(shown_users * avg(n) FILTER (held_out), 0) AS lift
FROM outcomes
GROUP BY campaign_id
