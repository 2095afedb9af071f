SELECT user_id, EXISTS (
    FROM stg_conversions AS sale
    WHERE sale.user_id = account.user_id AND date_trunc('month', timestamp) = DATE '2024-04-01'
) AS bought
FROM stg_users AS account
WHERE signup_date < DATE '2024-04-01'
