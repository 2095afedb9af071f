WITH members AS (
    SELECT
        user_id,
        date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_users
    FROM stg_users
),
ages AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, timestamp)::INT AS months_since,
        cohort_users,
        count(DISTINCT user_id) AS buyers,
        coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
    FROM members
    JOIN stg_conversions USING (user_id)
    WHERE timestamp >= cohort_month
    GROUP BY ALL
)
SELECT
    *,
    buyers / cohort_users AS buyer_share,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_users
        AS cumulative_revenue_per_user
FROM ages
