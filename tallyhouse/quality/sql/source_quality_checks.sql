-- One column per check, named '<column> <check>' and true where the row fails.
WITH users AS (
    SELECT
        user_id IN (SELECT user_id FROM raw_users GROUP BY ALL HAVING count(*) > 1)
            AS "user_id repeated",
        COLUMNS(* EXCLUDE (user_id, _loaded_at)) IS NULL AS '\0 not_null'
    FROM stg_users
),
products AS (
    SELECT
        product_id IN (SELECT product_id FROM raw_products GROUP BY ALL HAVING count(*) > 1)
            AS "product_id repeated",
        COLUMNS(* EXCLUDE (product_id, _loaded_at)) IS NULL AS '\0 not_null',
        price <= 0 AS "price positive"
    FROM stg_products
),
campaigns AS (
    SELECT
        campaign_id IN (SELECT campaign_id FROM raw_campaigns GROUP BY ALL HAVING count(*) > 1)
            AS "campaign_id repeated",
        COLUMNS(* EXCLUDE (campaign_id, _loaded_at)) IS NULL AS '\0 not_null',
        end_date < start_date AS "end_date date_order"
    FROM stg_campaigns
),
ad_events AS (
    SELECT
        event_id IN (SELECT event_id FROM raw_ad_events GROUP BY ALL HAVING count(*) > 1)
            AS "event_id repeated",
        COLUMNS(* EXCLUDE (event_id, _loaded_at)) IS NULL AS '\0 not_null',
        event_type NOT IN ('impression', 'click') AS "event_type accepted_values",
        user_id NOT IN (SELECT user_id FROM raw_users) AND user_id IS NOT NULL
            AS "user_id relationship",
        campaign_id NOT IN (SELECT campaign_id FROM raw_campaigns) AND campaign_id IS NOT NULL
            AS "campaign_id relationship"
    FROM stg_ad_events
),
conversions AS (
    SELECT
        conversion_id IN (SELECT conversion_id FROM raw_conversions GROUP BY 1 HAVING count(*) > 1)
            AS "conversion_id repeated",
        COLUMNS(* EXCLUDE (conversion_id, _loaded_at)) IS NULL AS '\0 not_null',
        revenue <= 0 AS "revenue positive",
        user_id NOT IN (SELECT user_id FROM raw_users) AND user_id IS NOT NULL
            AS "user_id relationship",
        product_id NOT IN (SELECT product_id FROM raw_products) AND product_id IS NOT NULL
            AS "product_id relationship",
        campaign_id NOT IN (SELECT campaign_id FROM raw_campaigns) AND campaign_id IS NOT NULL
            AS "campaign_id relationship"
    FROM stg_conversions
)
SELECT
    dataset,
    split_part(name, ' ', 1) AS column_name,
    split_part(name, ' ', 2) AS check_name,
    checked_rows,
    value AS failing_rows
FROM (
    SELECT 'users' AS dataset, * FROM (
        UNPIVOT (SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM users)
        ON COLUMNS(* EXCLUDE checked_rows)
    )
    UNION ALL
    SELECT 'products' AS dataset, * FROM (
        UNPIVOT (SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM products)
        ON COLUMNS(* EXCLUDE checked_rows)
    )
    UNION ALL
    SELECT 'campaigns' AS dataset, * FROM (
        UNPIVOT (SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM campaigns)
        ON COLUMNS(* EXCLUDE checked_rows)
    )
    UNION ALL
    SELECT 'ad_events' AS dataset, * FROM (
        UNPIVOT (SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM ad_events)
        ON COLUMNS(* EXCLUDE checked_rows)
    )
    UNION ALL
    SELECT 'conversions' AS dataset, * FROM (
        UNPIVOT (SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM conversions)
        ON COLUMNS(* EXCLUDE checked_rows)
    )
)
