SELECT dataset, _loaded_at, count(*) AS row_count, count(*) FILTER (is_new) AS appended_rows
FROM (
    SELECT dataset, _loaded_at, false AS is_new FROM loaded_rows
    UNION ALL
    SELECT dataset, batch_at, true FROM waiting_rows SEMI JOIN batch_manifest USING (object_key)
)
GROUP BY ALL
