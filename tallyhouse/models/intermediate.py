"""Intermediate models that all marts are built on.

A *campaign-day* is a (campaign, date) pair with at least one ad event. Conversions are attributed
to it by campaign and date. Conversions with no matching campaign-day are excluded from the
campaign marts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.types import StructType

from tallyhouse.datasets import LOADED_AT
from tallyhouse.functions.columns import ColumnOrName, coalesce_zero, all_not_null
from tallyhouse.functions.events import count_touches
from tallyhouse.functions.ids import with_packed_ids, with_unpacked_ids
from tallyhouse.functions.money import from_cents, sum_amounts, sum_cents
from tallyhouse.functions.times import as_date, month_of
from tallyhouse.models import measures
from tallyhouse.models.measures import MEASURES, prefixed_measures, roll_up
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.skew import fits_broadcast

CAMPAIGN_DAY_KEYS = ("campaign_id", "date")


def campaign_day_schema() -> StructType:
    return StructType.fromDDL(
        "campaign_id string, date date, impressions bigint, clicks bigint, conversions bigint, "
        f"revenue double, {LOADED_AT} timestamp_ntz"
    )


def campaign_days(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate impressions, clicks, conversions and revenue per campaign-day.

    Events and conversions are unioned and aggregated in a single shuffle instead of being joined.
    """
    common_cols = ["campaign_id", as_date("timestamp").alias("date"), LOADED_AT]
    event_rows = events.select(*common_cols, "event_type", lit(True).alias("is_event"))
    conversion_rows = conversions.filter(
        all_not_null("campaign_id", "timestamp")
    ).select(*common_cols, "revenue", lit(False).alias("is_event"))
    days = _aggregate_by_campaign_and_key(
        "date",
        union_by_name([event_rows, conversion_rows]),
        *count_touches(),
        count_if(~col("is_event")).alias("conversions"),
        from_cents(sum_cents("revenue")).alias("revenue"),
        F.max(LOADED_AT).alias(LOADED_AT),
        F.max("is_event").alias("has_event"),
    )
    return days.filter("has_event").drop("has_event")


def _aggregate_by_campaign_and_key(
    key: str, activity: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate by `campaign_id` and `key`, packing the ids of large inputs to shrink the shuffle.

    In a large table each task sees few rows per group, so partial aggregation helps little and
    most rows are shuffled.
    """
    if fits_broadcast(activity):
        return activity.groupBy("campaign_id", key).agg(*aggregates)
    grouped = with_packed_ids(activity, "campaign_id").groupBy("campaign_id", key)
    return with_unpacked_ids(grouped.agg(*aggregates), "campaign_id")


def campaign_dimension(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Return campaigns with their most frequent ad event platform (greatest value on ties)."""
    return with_most_frequent_platform(campaigns, platform_votes(events))


def platform_votes(events: DataFrame, weight: ColumnOrName | None = None) -> DataFrame:
    """Count ad events, or sum `weight` if given, per campaign and platform as `count`."""
    valid_events = events.filter(all_not_null("campaign_id", "platform"))
    event_count = count("*") if weight is None else F.sum(weight)
    return _aggregate_by_campaign_and_key(
        "platform", valid_events, event_count.alias("count")
    )


def with_most_frequent_platform(
    campaigns: DataFrame, platform_counts: DataFrame
) -> DataFrame:
    platforms = platform_counts.groupBy("campaign_id").agg(
        F.max(struct("count", "platform"))["platform"].alias("platform")
    )
    return campaigns.join(platforms, "campaign_id", "left").selectExpr(
        "campaign_id",
        "name AS campaign_name",
        "channel",
        "platform",
        "start_date",
        "end_date",
    )


def with_channel(activity: DataFrame, campaigns: DataFrame, row_id: str) -> DataFrame:
    """Add the campaign's channel to ad events or conversions (null for unknown campaigns)."""
    channels = campaigns.select("campaign_id", "channel")
    return skew_join(activity, channels, "campaign_id", spread_by=row_id)


def with_category(conversions: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's category to conversions (null for unknown products)."""
    categories = products.select("product_id", "category")
    return skew_join(conversions, categories, "product_id", spread_by="conversion_id")


def sum_daily_by_channel(
    activity: DataFrame, campaigns: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Sum `value` by channel and date, excluding rows where either is null.

    Pre-aggregating by campaign avoids hot keys in the join.
    """
    channels = campaigns.filter(all_not_null("channel")).select(
        "campaign_id", "channel"
    )
    return (
        activity.filter(all_not_null("timestamp"))
        .groupBy("campaign_id", as_date("timestamp").alias("date"))
        .agg(F.sum(value).alias(output_col))
        .join(channels, "campaign_id")
        .groupBy("channel", "date")
        .agg(coalesce_zero(F.sum(output_col)).alias(output_col))
    )


def aggregate_campaign_totals(days: DataFrame) -> DataFrame:
    """Aggregate to one row per campaign id, which avoids hot keys when joining to campaigns."""
    return roll_up(days, "campaign_id")


def aggregate_campaign_months(days: DataFrame) -> DataFrame:
    return roll_up(days, "campaign_id", month_of("date").alias("month"))


def channel_performance(campaigns: DataFrame, days: DataFrame) -> DataFrame:
    """Aggregate the campaign-days of known campaigns by channel."""
    matched = aggregate_campaign_totals(days).join(
        campaigns.select("campaign_id", "channel"), "campaign_id"
    )
    return roll_up(matched, "channel").select(
        "channel",
        *MEASURES,
        measures.conversion_rate().alias("conversion_rate"),
        LOADED_AT,
    )


def platform_performance(dimension: DataFrame, days: DataFrame) -> DataFrame:
    """Aggregate the campaign-days of known campaigns by the campaign's platform."""
    matched = aggregate_campaign_totals(days).join(dimension, "campaign_id")
    return roll_up(matched, "platform").select(
        "platform",
        *MEASURES,
        measures.click_through_rate().alias("click_through_rate"),
        measures.conversion_rate().alias("conversion_rate"),
        measures.average_order_value().alias("average_order_value"),
        measures.revenue_per_click().alias("revenue_per_click"),
        LOADED_AT,
    )


def daily_metrics(days: DataFrame) -> DataFrame:
    """Aggregate all campaign-days by date."""
    return roll_up(days, "date").select(
        "date",
        *prefixed_measures("daily"),
        measures.conversion_rate().alias("daily_conversion_rate"),
        LOADED_AT,
    )


def sales(conversions: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate conversion count, revenue and latest load timestamp by `keys`.

    Revenue is null if it is null for every conversion in the group.
    """
    return conversions.groupBy(*keys).agg(
        count("*").alias("conversions"),
        sum_amounts("revenue").alias("revenue"),
        F.max(LOADED_AT).alias(LOADED_AT),
    )


def product_performance(products: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return sales for every product. Unsold products have 0 conversions and null revenue."""
    return (
        products.select("product_id", "name", "category")
        .join(sales(conversions, "product_id"), "product_id", "left")
        .withColumn("conversions", coalesce_zero("conversions"))
    )
