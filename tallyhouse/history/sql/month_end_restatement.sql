WITH months AS (
    SELECT report_month, row_number() OVER (ORDER BY report_month) AS report
    FROM (
        SELECT DISTINCT date_trunc('month', _loaded_at)::DATE AS report_month FROM raw_conversions
    )
),
reports AS (
    SELECT
        report,
        report_month,
        date_trunc('month', timestamp)::DATE AS sales_month,
        count(*) AS conversions,
        coalesce(sum(revenue::DECIMAL(18, 2)), 0) AS revenue
    FROM (
        SELECT DISTINCT ON (report, conversion_id) *
        FROM months
        JOIN raw_conversions ON _loaded_at < report_month + INTERVAL 1 MONTH
        ORDER BY
            _loaded_at DESC,
            user_id DESC, product_id DESC, campaign_id DESC, timestamp DESC, revenue DESC
    )
    GROUP BY ALL
)
SELECT
    this.report_month,
    this.sales_month,
    this.conversions,
    this.revenue::DOUBLE AS revenue,
    this.conversions - coalesce(previous.conversions, 0) AS conversions_change,
    (this.revenue - coalesce(previous.revenue, 0))::DOUBLE AS revenue_change
FROM reports AS this
LEFT JOIN reports AS previous
    ON previous.report = this.report - 1
    AND previous.sales_month IS NOT DISTINCT FROM this.sales_month
