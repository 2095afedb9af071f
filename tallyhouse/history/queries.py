"""Entry points that run the history jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import (
    AD_EVENTS,
    BATCH_AT,
    CONVERSIONS,
    LOADED_AT,
    PRODUCTS,
    USERS,
)
from tallyhouse.history.changes import build_change_feed, build_version_history
from tallyhouse.history.compaction import compact, build_compaction_report
from tallyhouse.history.point_in_time import (
    build_month_end_reports,
    join_prices_as_of_purchase,
)
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.workspace import output_folder


def user_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for users in pending batches, with their old and new segments."""
    snapshot = Snapshot(spark, data_dir)
    return build_change_feed(
        snapshot.raw(USERS), snapshot.arrivals(USERS), USERS
    ).selectExpr(
        "user_id",
        "change_type",
        "changed_columns",
        "old.segment AS old_segment",
        "new.segment AS new_segment",
        f"new.{LOADED_AT} AS {BATCH_AT}",
    )


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product with its validity interval."""
    return build_version_history(Snapshot(spark, data_dir).raw(PRODUCTS), PRODUCTS)


def price_at_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversion with its product's list price and category as of purchase time."""
    snapshot = Snapshot(spark, data_dir)
    return join_prices_as_of_purchase(
        snapshot.current(CONVERSIONS), snapshot.raw(PRODUCTS)
    )


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales as of each month end, with deltas from late data and corrections."""
    return build_month_end_reports(Snapshot(spark, data_dir).raw(CONVERSIONS))


def compact_raw_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated ad event log under `out_dir` and return monthly compaction stats."""
    log = Snapshot(spark, data_dir).raw(AD_EVENTS)
    target = output_folder(spark, out_dir, "compaction") / "compacted_ad_events"
    return build_compaction_report(log, compact(log, AD_EVENTS, target), AD_EVENTS)
