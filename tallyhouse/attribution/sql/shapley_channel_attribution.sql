WITH players (channel, flag) AS (
    VALUES ('Display', 1), ('Newsletter', 2), ('Paid Listings', 4), ('Affiliate', 8),
        ('Video', 16), ('Podcast', 32)
),
units AS (
    SELECT user_id, min(touched_at) AS first_touch, bit_or(flag) AS mix
    FROM ad_touches
    JOIN players USING (channel)
    GROUP BY user_id, date_trunc('month', touched_at)
),
outcomes AS (
    SELECT mix, EXISTS (
        FROM stg_conversions AS sale
        WHERE sale.user_id = units.user_id AND timestamp >= first_touch
            AND date_trunc('month', timestamp) = date_trunc('month', first_touch)
    ) AS converts
    FROM units
),
mixes AS (
    SELECT
        mix,
        bit_count(mix) AS size,
        count(converts) AS n,
        coalesce(avg(converts::INT), 0) AS worth
    FROM range(64) AS every (mix)
    LEFT JOIN outcomes USING (mix)
    GROUP BY mix
)
SELECT
    channel,
    sum(joined.n)::BIGINT AS exposed_units,
    sum((joined.worth - rest.worth) * factorial(rest.size) * factorial(5 - rest.size)) / 720
        AS shapley_value
FROM players
JOIN mixes AS rest ON rest.mix & flag = 0
JOIN mixes AS joined ON joined.mix = rest.mix | flag
GROUP BY channel
