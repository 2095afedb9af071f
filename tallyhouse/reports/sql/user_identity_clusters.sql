WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, lower(trim(email, ' ')) AS address
    FROM raw_users
    WHERE address NOT IN ('', 'guest@checkout.example')
),
reached (user_id, other_id) AS (
    SELECT user_id, user_id FROM raw_users
    UNION
    SELECT reached.user_id, theirs.user_id
    FROM reached
    JOIN uses AS mine ON mine.user_id = other_id
    JOIN uses AS theirs ON theirs.address = mine.address
)
SELECT user_id, min(other_id) AS person_id, count(*) AS accounts
FROM reached
GROUP BY user_id
