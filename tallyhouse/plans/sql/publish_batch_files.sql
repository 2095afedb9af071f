SELECT object_key, dataset, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM waiting_rows
GROUP BY ALL
