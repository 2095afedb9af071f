"""Marketing marts. Every rate is a ratio of sums and is null when its denominator is zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, concat, greatest, lit, when

from tallyhouse.datasets import LOADED_AT
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.functions.ratios import divide_round_half_up, safe_divide
from tallyhouse.functions.times import month_of, week_of
from tallyhouse.models import measures
from tallyhouse.models.intermediate import (
    aggregate_campaign_months,
    aggregate_campaign_totals,
)
from tallyhouse.models.measures import MEASURES, prefixed_measures, roll_up, totals
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.nested import Breakdown, fill_empty_arrays, with_breakdowns
from tallyhouse.sources.workspace import create_small_dataframe

ALL_CAMPAIGNS = "All Campaigns"
MOVING_AVERAGE_ROWS = (7, 30)


def campaign_scorecard(dimension: DataFrame, days: DataFrame) -> DataFrame:
    """Compute lifetime totals and rates per campaign (all null for campaigns with no ad events)."""
    return dimension.join(
        aggregate_campaign_totals(days), "campaign_id", "left"
    ).select(
        *dimension.columns,
        *prefixed_measures("total"),
        measures.click_through_rate().alias("ctr"),
        measures.conversion_rate().alias("conversion_rate"),
        measures.average_order_value().alias("average_order_value"),
        measures.revenue_per_click().alias("revenue_per_click"),
        measures.revenue_per_mille().alias("rpm"),
        LOADED_AT,
    )


def channel_metrics(campaigns: DataFrame, days: DataFrame) -> DataFrame:
    """Compute totals and rates per channel, with a nested breakdown by month."""
    matched = aggregate_campaign_months(days).join(
        campaigns.select("campaign_id", "channel"), "campaign_id"
    )
    return _build_overview_mart(
        matched, "channel", monthly_metrics=month_breakdown(with_order_value=True)
    )


def platform_metrics(dimension: DataFrame, days: DataFrame) -> DataFrame:
    """Compute totals and rates per platform, with nested breakdowns by channel and by month."""
    matched = aggregate_campaign_months(days).join(dimension, "campaign_id")
    return _build_overview_mart(
        matched,
        "platform",
        channel_metrics=channel_breakdown(),
        monthly_metrics=month_breakdown(),
    )


def month_breakdown(*, with_order_value: bool = False) -> Breakdown:
    fields = [
        *prefixed_measures("monthly"),
        measures.click_through_rate().alias("monthly_ctr"),
        measures.conversion_rate().alias("monthly_conversion_rate"),
        *(
            [measures.average_order_value().alias("monthly_aov")]
            if with_order_value
            else []
        ),
        measures.revenue_per_click().alias("monthly_rpc"),
    ]
    return Breakdown("month", fields)


def channel_breakdown() -> Breakdown:
    fields = [
        *map(col, MEASURES),
        measures.click_through_rate().alias("ctr"),
        measures.conversion_rate().alias("conversion_rate"),
        measures.revenue_per_click().alias("revenue_per_click"),
    ]
    return Breakdown("channel", fields)


def _build_overview_mart(
    performance: DataFrame, key: str, **breakdowns: Breakdown
) -> DataFrame:
    """Build the layout shared by the channel and platform marts. Null keys get no breakdowns."""
    nested = with_breakdowns(performance, key, totals(), breakdowns)
    return fill_empty_arrays(
        nested, *breakdowns, keep_where=col(key).isNotNull()
    ).select(
        key,
        *prefixed_measures("total"),
        measures.click_through_rate().alias("overall_ctr"),
        measures.conversion_rate().alias("overall_conversion_rate"),
        measures.revenue_per_click().alias("overall_revenue_per_click"),
        measures.revenue_per_mille().alias("overall_rpm"),
        *breakdowns,
        LOADED_AT,
    )


def conversion_funnel(dimension: DataFrame, days: DataFrame) -> DataFrame:
    """Compute the impression-click-conversion funnel overall, per channel and per platform.

    Only the overall row includes unknown campaigns, and it is present even for empty input. A null
    channel and a null platform each produce a row with a null segment.
    """
    known_campaigns = dimension.withColumn("known", lit(True))
    stack_expr = (
        f"stack(3, '{ALL_CAMPAIGNS}', '', 'Channel: ', channel, 'Platform: ', platform)"
    )
    segment_rows = (
        aggregate_campaign_totals(days)
        .join(known_campaigns, "campaign_id", "left")
        .selectExpr("*", f"{stack_expr} AS (kind, value)")
        .filter(col("known") | (col("kind") == ALL_CAMPAIGNS))
    )
    overall_placeholder = create_small_dataframe(
        days.sparkSession, [(ALL_CAMPAIGNS, "")], "kind string, value string"
    )
    return roll_up(
        union_by_name([segment_rows, overall_placeholder]), "kind", "value"
    ).select(
        concat("kind", "value").alias("segment"),
        *MEASURES,
        measures.click_through_rate().alias("impression_to_click_rate"),
        measures.conversion_rate().alias("click_to_conversion_rate"),
        safe_divide("conversions", "impressions").alias(
            "impression_to_conversion_rate"
        ),
        LOADED_AT,
    )


def time_series(days: DataFrame) -> DataFrame:
    """Compute daily totals and moving averages, along with weekly and monthly totals and rates.

    Moving averages use row-based frames, and dates without ad events are not gap-filled. All
    windows run over one row per date, so their size is bounded by the date range, not data volume.
    """
    daily = roll_up(days, "date").withColumns(
        {"week": week_of("date"), "month": month_of("date")}
    )
    integer_measures = {name: col(name) for name in MEASURES} | {
        "revenue": to_cents("revenue")
    }

    def restore_units(name: str, value: Column) -> Column:
        return from_cents(value) if name == "revenue" else value

    def build_moving_averages(window_size: int) -> list[Column]:
        window = Window.orderBy(asc_nulls_last("date")).rowsBetween(
            1 - window_size, Window.currentRow
        )
        return [
            restore_units(name, avg(value).over(window)).alias(
                f"{name}_{window_size}d_avg"
            )
            for name, value in integer_measures.items()
        ]

    def build_period_columns(period: str) -> list[Column]:
        has_period = col(period).isNotNull()
        sums = {
            name: when(
                has_period,
                restore_units(name, F.sum(value).over(Window.partitionBy(period))),
            )
            for name, value in integer_measures.items()
        }
        rates = {
            "ctr": safe_divide(sums["clicks"], sums["impressions"]),
            "cvr": safe_divide(sums["conversions"], sums["clicks"]),
            "rpc": safe_divide(sums["revenue"], sums["clicks"]),
        }
        metric_cols = (
            value.alias(f"{period}ly_{name}") for name, value in (sums | rates).items()
        )
        return [col(period), *metric_cols]

    latest_load_times = [
        F.max(LOADED_AT).over(Window.partitionBy(period))
        for period in ("week", "month")
    ]
    return daily.select(
        "date",
        *prefixed_measures("daily"),
        *(
            average
            for window_size in MOVING_AVERAGE_ROWS
            for average in build_moving_averages(window_size)
        ),
        *build_period_columns("week"),
        *build_period_columns("month"),
        greatest(*latest_load_times).alias(LOADED_AT),
    )


def compute_period_metrics(days: DataFrame, period: str) -> DataFrame:
    """Return one row per `week` or `month` with the metrics that `time_series` repeats daily."""
    truncate_date = {"week": week_of, "month": month_of}[period]
    return roll_up(days, truncate_date("date").alias(period)).select(
        period,
        *prefixed_measures(f"{period}ly"),
        measures.click_through_rate().alias(f"{period}ly_ctr"),
        measures.conversion_rate().alias(f"{period}ly_cvr"),
        measures.revenue_per_click().alias(f"{period}ly_rpc"),
        LOADED_AT,
    )


def campaign_insights(campaigns: DataFrame, days: DataFrame) -> DataFrame:
    """Return each campaign-day with percentage rates and per-unit revenue, rounded to two decimals.

    Each campaign has at most one row per date, so even the largest is not a hot key in the join.
    """
    campaign_lookup = campaigns.selectExpr(
        "campaign_id", "name AS campaign_name", "channel"
    )

    def percent(numerator: str, denominator: str) -> Column:
        return divide_round_half_up(col(numerator) * 10_000, denominator) / 100

    def revenue_per(unit: str) -> Column:
        return from_cents(divide_round_half_up(to_cents("revenue"), unit))

    return days.join(campaign_lookup, "campaign_id", "left").select(
        *campaign_lookup.columns,
        "date",
        *MEASURES,
        percent("clicks", "impressions").alias("ctr"),
        percent("conversions", "clicks").alias("conversion_rate"),
        revenue_per("conversions").alias("revenue_per_conversion"),
        revenue_per("impressions").alias("revenue_per_impression"),
        LOADED_AT,
    )
