"""Campaign performance reports: rollups, rankings, time series and anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count,
    desc,
    grouping,
    grouping_id,
    lag,
    lit,
    sqrt,
    when,
)

from tallyhouse.functions.columns import named, coalesce_zero, all_not_null
from tallyhouse.functions.events import is_impression
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.functions.times import month_of
from tallyhouse.models.intermediate import (
    aggregate_campaign_months,
    sum_daily_by_channel,
)
from tallyhouse.models.measures import MEASURES, click_through_rate, totals
from tallyhouse.operators.calendar import fill_missing_dates
from tallyhouse.operators.running import with_row_number
from tallyhouse.sources.workspace import materialize

TOP_CAMPAIGNS = 10
TRAILING_DAYS = (7, 30)
BASELINE_DAYS = 28
ANOMALY_Z_THRESHOLD = 3


def build_performance_cube(
    campaign_dim: DataFrame, daily_metrics: DataFrame
) -> DataFrame:
    """Aggregate performance by channel, platform and month, with all subtotals and a grand total.

    `rollup_level` is a bitmask of the rolled-up dimensions: channel (4), platform (2), month (1).
    Months are rolled up per campaign first, so each campaign has one row per group and a plain
    count gives the number of distinct campaigns.
    """
    campaign_totals = (
        daily_metrics.withColumn("month", month_of("date"))
        .groupingSets(
            [["campaign_id", "month"], ["campaign_id"]], "campaign_id", "month"
        )
        .agg(grouping("month").alias("all_months"), *named(totals()))
    )
    rollup_level = (2 * col("left_out") + col("all_months")).cast("int")
    period_columns = ["all_months", "month"]
    dimension_subsets = [["channel", "platform"], ["channel"], ["platform"], []]
    return (
        campaign_totals.join(campaign_dim, "campaign_id", "left")
        .groupingSets(
            [period_columns + subset for subset in dimension_subsets],
            *period_columns,
            "channel",
            "platform",
        )
        .agg(
            grouping_id().alias("left_out"),
            count("campaign_id").alias("campaigns"),
            *named(totals()),
        )
        .select(
            rollup_level.alias("rollup_level"),
            "channel",
            "platform",
            "month",
            "campaigns",
            *MEASURES,
            click_through_rate().alias("ctr"),
        )
    )


def get_monthly_top_campaigns(
    campaigns: DataFrame, daily_metrics: DataFrame, top_n: int = TOP_CAMPAIGNS
) -> DataFrame:
    """Return the top campaigns by revenue per channel and month, with prior-month revenue and rank.

    The prior-month rank may fall outside `top_n`, so a distributed ranking covers all campaigns.
    """
    campaign_attributes = campaigns.selectExpr(
        "campaign_id", "name AS campaign_name", "channel"
    )
    monthly_metrics = materialize(
        aggregate_campaign_months(daily_metrics.filter(all_not_null("date"))).join(
            campaign_attributes, "campaign_id"
        )
    )
    ranked_campaigns = with_row_number(
        monthly_metrics,
        ["channel", "month"],
        order_by=[desc("revenue"), asc("campaign_id")],
        rank="revenue_rank",
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("month")
    has_previous_month = lag("month").over(campaign_window) == add_months("month", -1)

    def get_previous_month_value(column: str) -> Column:
        return when(has_previous_month, lag(column).over(campaign_window))

    return (
        ranked_campaigns.withColumns(
            {
                "previous_revenue": get_previous_month_value("revenue"),
                "previous_rank": get_previous_month_value("revenue_rank"),
            }
        )
        .filter(col("revenue_rank") <= top_n)
        .selectExpr(
            "channel",
            "month",
            "int(revenue_rank) AS revenue_rank",
            "campaign_id",
            "campaign_name",
            "conversions",
            "revenue",
            "previous_revenue",
            "int(previous_rank) AS previous_rank",
        )
    )


def build_calendar_series(daily_metrics: DataFrame) -> DataFrame:
    """Fill missing dates between each campaign's first and last active day, and add trailing sums.

    Each trailing sum is the difference of two cumulative sums, regardless of the window length.
    """
    dated_metrics = daily_metrics.filter(all_not_null("campaign_id", "date"))
    campaign_window = Window.partitionBy("campaign_id").orderBy("date")
    cumulative_window = campaign_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    series = fill_missing_dates(dated_metrics, ["campaign_id"], MEASURES).withColumns(
        {
            "clicks_so_far": F.sum("clicks").over(cumulative_window),
            "cents_so_far": F.sum(to_cents("revenue")).over(cumulative_window),
        }
    )

    def compute_trailing_sum(cumulative_column: str, days: int) -> Column:
        return col(cumulative_column) - coalesce_zero(
            lag(cumulative_column, days).over(campaign_window)
        )

    return series.select(
        "campaign_id",
        "date",
        "is_filled",
        *MEASURES,
        *(
            compute_trailing_sum("clicks_so_far", n).alias(f"clicks_{n}d")
            for n in TRAILING_DAYS
        ),
        *(
            from_cents(compute_trailing_sum("cents_so_far", n)).alias(f"revenue_{n}d")
            for n in TRAILING_DAYS
        ),
        from_cents("cents_so_far").alias("revenue_to_date"),
    )


def detect_channel_anomalies(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Flag anomalies in each channel's daily impressions by z-score against a trailing baseline.

    Missing days count as 0 so that outages are detected. The anomaly flag uses integer arithmetic
    to avoid rounding errors at the threshold.
    """
    daily_impressions = sum_daily_by_channel(
        events.filter(is_impression()), campaigns, lit(1), "impressions"
    )
    global_window = Window.partitionBy()
    series = fill_missing_dates(
        daily_impressions,
        ["channel"],
        ["impressions"],
        first=F.min("date").over(global_window),
        last=F.max("date").over(global_window),
    )
    n = BASELINE_DAYS
    impressions = col("impressions").cast("decimal(16,0)")
    baseline_window = Window.partitionBy("channel").orderBy("date").rowsBetween(-n, -1)
    with_baseline = series.withColumns(
        {
            "days": count("*").over(baseline_window),
            "total": F.sum(impressions).over(baseline_window),
            "squares": F.sum(impressions * impressions).over(baseline_window),
        }
    ).filter(col("days") == n)

    # The deviation from the mean is scaled by n, and the sample variance by n(n - 1).
    scaled_deviation = n * impressions - col("total")
    scaled_variance = n * col("squares") - col("total") * col("total")
    stddev = sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    return with_baseline.select(
        "channel",
        "date",
        "impressions",
        (col("total").cast("double") / n).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        safe_divide(scaled_deviation.cast("double") / n, stddev).alias("z_score"),
        (
            (n - 1) * scaled_deviation * scaled_deviation
            > ANOMALY_Z_THRESHOLD**2 * n * scaled_variance
        ).alias("is_anomaly"),
    )
