WITH runs AS (
    SELECT
        dataset,
        batch_at,
        lag(batch_at) OVER (PARTITION BY dataset ORDER BY batch_at) AS last_timestamp
    FROM waiting_rows
    WHERE dataset IN ('ad_events', 'conversions')
    GROUP BY dataset, batch_at
)
SELECT *, sum(appended_rows) OVER (PARTITION BY dataset ORDER BY batch_at)::BIGINT AS total_rows
FROM (
    SELECT
        runs.*,
        count(*) AS offered_rows,
        count(*) FILTER (last_timestamp IS NULL OR timestamp > last_timestamp) AS appended_rows
    FROM runs
    JOIN waiting_rows USING (dataset, batch_at)
    GROUP BY ALL
)
