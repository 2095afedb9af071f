"""Entry points that run the approximate queries on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import AD_EVENTS, CAMPAIGNS, CONVERSIONS, PRODUCTS
from tallyhouse.estimates import reach
from tallyhouse.estimates.audiences import find_similar_audiences
from tallyhouse.estimates.heavy_hitters import find_heavy_hitters
from tallyhouse.estimates.order_values import estimate_revenue_percentiles
from tallyhouse.functions.events import is_impression
from tallyhouse.models.intermediate import with_channel
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.snapshot import Snapshot, current
from tallyhouse.sources.tables import overwrite_table
from tallyhouse.sources.workspace import output_folder

_HEAVY_HITTER_COLUMNS = (
    (AD_EVENTS, "campaign_id"),
    (AD_EVENTS, "user_id"),
    (CONVERSIONS, "product_id"),
)


def approx_channel_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and overall reach per channel from daily sketches written to `out_dir`."""
    events, campaigns = current(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    impressions = with_channel(events.filter(is_impression()), campaigns, "event_id")
    table_dir = output_folder(spark, out_dir, "reach") / "daily_channel_sketches"
    sketches = overwrite_table(
        reach.build_daily_sketches(impressions, "channel"), table_dir
    )
    return reach.monthly_reach(sketches, "channel").withColumnRenamed(
        "events", "impressions"
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per platform over the trailing 1, 7 and 30 days."""
    sketches = reach.build_daily_sketches(
        *current(spark, data_dir, AD_EVENTS), "platform"
    )
    return reach.rolling_reach(sketches, "platform")


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of conversion revenue per category and month."""
    return estimate_revenue_percentiles(
        *current(spark, data_dir, CONVERSIONS, PRODUCTS)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent campaigns, users (such as crawlers) and products in the raw logs."""
    snapshot = Snapshot(spark, data_dir)
    return union_by_name(
        find_heavy_hitters(snapshot.raw(dataset), column)
        for dataset, column in _HEAVY_HITTER_COLUMNS
    )


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign pairs whose audience overlap makes them candidates for merging."""
    return find_similar_audiences(*current(spark, data_dir, AD_EVENTS))
