-- Groups of near copies by comparing every two documents that share a four-word shingle.
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        doc_id,
        unnest([
            array_to_string(words[first:first + 3], ' ')
            FOR first IN generate_series(1, greatest(len(words) - 3, 1))
        ]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reachable AS (
    SELECT one, other FROM links
    UNION
    SELECT reachable.one, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT
    doc_id,
    coalesce(n_shingles, 0) AS n_shingles,
    coalesce(least_id, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT one AS doc_id, min(other) AS least_id FROM reachable GROUP BY one) USING (doc_id)
