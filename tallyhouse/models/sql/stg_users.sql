-- Nulls sort last in either direction, so a descending order ranks them lowest.
SELECT DISTINCT ON (user_id) *
FROM raw_users
ORDER BY
    _loaded_at DESC,
    name DESC, email DESC, segment DESC, signup_date DESC
