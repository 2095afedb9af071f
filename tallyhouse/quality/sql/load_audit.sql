WITH numbered AS (
    SELECT
        dataset,
        _loaded_at,
        row_number() OVER (PARTITION BY dataset, id ORDER BY _loaded_at) AS of_id,
        row_number() OVER (
            PARTITION BY struct_pack(*COLUMNS(* EXCLUDE (_loaded_at))) ORDER BY _loaded_at
        ) AS of_version,
        lag(_loaded_at) OVER (PARTITION BY dataset ORDER BY _loaded_at) AS previous
    FROM loaded_rows
)
SELECT
    dataset,
    _loaded_at::DATE AS load_date,
    count(DISTINCT _loaded_at) AS loads,
    count(*) AS row_count,
    count(*) FILTER (of_id = 1) AS new_ids,
    count(*) FILTER (of_version = 1) - new_ids AS corrections,
    row_count - new_ids - corrections AS redeliveries,
    max(nullif(epoch_us(_loaded_at) - epoch_us(previous), 0)) // 1000000 AS longest_gap_seconds
FROM numbered
GROUP BY dataset, load_date
