SELECT
    dataset,
    (_loaded_at::DATE - timestamp::DATE)::INTEGER AS days_late,
    count(*) AS arrivals,
    sum(arrivals) OVER (PARTITION BY dataset ORDER BY days_late)
        / sum(arrivals) OVER (PARTITION BY dataset) AS cumulative_share
FROM (
    SELECT DISTINCT ON (dataset, id) *
    FROM loaded_rows
    ORDER BY
        _loaded_at,
        user_id DESC, product_id DESC, campaign_id DESC, event_type DESC, timestamp DESC
)
WHERE timestamp IS NOT NULL
GROUP BY dataset, days_late
