WITH pairs AS (
    SELECT
        user_id,
        list_filter([
            if(new.name IS DISTINCT FROM old.name, 'name', NULL),
            if(new.email IS DISTINCT FROM old.email, 'email', NULL),
            if(new.segment IS DISTINCT FROM old.segment, 'segment', NULL),
            if(new.signup_date IS DISTINCT FROM old.signup_date, 'signup_date', NULL)
        ], lambda label: label IS NOT NULL) AS differences,
        CASE
            WHEN _loaded_at IS NULL THEN 'insert'
            WHEN batch_at <= _loaded_at THEN 'stale'
            WHEN len(differences) = 0 THEN 'unchanged'
            ELSE 'update'
        END AS change_type,
        old.segment AS old_segment,
        new.segment AS new_segment,
        batch_at
    FROM (
        SELECT DISTINCT ON (user_id) *
        FROM landing_users
        ORDER BY batch_at DESC, name DESC, email DESC, segment DESC, signup_date DESC
    ) AS new
    LEFT JOIN stg_users AS old USING (user_id)
)
SELECT
    user_id,
    change_type,
    if(change_type = 'update', differences, []) AS changed_columns,
    old_segment,
    new_segment,
    batch_at
FROM pairs
