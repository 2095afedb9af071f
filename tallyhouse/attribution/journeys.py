"""Conversion journeys: the touches that lead up to each conversion.

A *touch* is an impression or click with a non-null user, campaign and timestamp. A conversion's
*lookback window* is the `LOOKBACK` period ending at its timestamp, inclusive at both ends. Its
*journey* is the user's touches in that window, ordered by timestamp and then event ID.

Conversions are never joined directly to touches, since that would produce a Cartesian product for
users with many of both. Each function computes a property of journeys without enumerating them.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, create_map, explode, lit, posexplode, when

from tallyhouse.functions.columns import coalesce_zero, all_not_null
from tallyhouse.functions.events import is_touch
from tallyhouse.functions.times import time_bucket_index
from tallyhouse.models.intermediate import with_channel
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.joins import grid_join, skew_join, union_by_name
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.operators.skew import fits_broadcast
from tallyhouse.sources.workspace import materialize

LOOKBACK = timedelta(days=30)
UNKNOWN_CHANNEL = "unknown"

_CONVERSION_COLUMNS = ("user_id", "timestamp", "conversion_id", "revenue")

# Tie-break order for rows with equal timestamps, which makes both window bounds inclusive.
_OPENS, _TOUCH, _CLOSES = range(3)


class Journeys(NamedTuple):
    touches: DataFrame
    conversions: DataFrame


def window_start() -> Column:
    return col("timestamp") - lit(LOOKBACK)


def block() -> Column:
    """Return the index of the row's `LOOKBACK`-sized time block; a window spans two such blocks."""
    return time_bucket_index("timestamp", LOOKBACK)


def select_touches(events: DataFrame) -> DataFrame:
    return events.filter(
        is_touch() & all_not_null("user_id", "campaign_id", "timestamp")
    ).select("user_id", "timestamp", "event_id", "campaign_id", "event_type")


def filter_attributable_conversions(conversions: DataFrame) -> DataFrame:
    """Keep conversions with a non-null user and timestamp, which a journey requires."""
    return conversions.filter(all_not_null("user_id", "timestamp")).select(
        *_CONVERSION_COLUMNS
    )


def find_journeys(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame | None = None
) -> Journeys:
    """Return all conversions and the touches in any journey, materialized for reuse.

    If `campaigns` is given, add each touch's `channel`, defaulting to `UNKNOWN_CHANNEL`.
    """
    journey_conversions = materialize(conversions.select(*_CONVERSION_COLUMNS))
    touches = _filter_touches_in_lookback(events, journey_conversions)
    if campaigns is not None:
        touches = with_channel(touches, campaigns, "event_id").fillna(
            {"channel": UNKNOWN_CHANNEL}
        )
    return Journeys(materialize(touches), journey_conversions)


def _filter_touches_in_lookback(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the touches that fall in any lookback window, without duplicating them.

    A touch qualifies if a conversion follows in the same block, or within `LOOKBACK` in the next.
    Touches with no conversion in either block are not shuffled, except for Bloom filter false
    positives.
    """
    blocks = posexplode(array(block(), block() - 1)).alias("blocks_ahead", "block")
    is_same_block = col("blocks_ahead") == 0
    block_bounds = (
        filter_attributable_conversions(conversions)
        .select("user_id", "timestamp", blocks)
        .groupBy("user_id", "block")
        .agg(
            F.max(when(is_same_block, col("timestamp"))).alias("until"),
            F.min(when(~is_same_block, window_start())).alias("since"),
        )
    )
    touches = select_touches(events)
    candidate_touches = touches.withColumn("block", block())
    if not fits_broadcast(block_bounds):
        block_bounds = materialize(block_bounds)
        join_keys = "user_id, block"
        candidate_touches = BloomFilter.of(block_bounds, join_keys).passing(
            candidate_touches, join_keys
        )
    return (
        skew_join(
            candidate_touches,
            block_bounds,
            ["user_id", "block"],
            spread_by="event_id",
            how="inner",
        )
        .filter("timestamp <= until OR timestamp >= since")
        .select(*touches.columns)
    )


def join_distinct_touch_values(
    touches: DataFrame, conversions: DataFrame, column: str
) -> DataFrame:
    """Return one row per conversion and distinct value of `column` in its journey."""
    blocks = posexplode(array(block(), block() + 1)).alias("blocks_back", "block")
    is_same_block = col("blocks_back") == 0
    touch_bounds = materialize(
        touches.select("user_id", column, "timestamp", blocks)
        .groupBy("user_id", "block", column)
        .agg(
            F.min(when(is_same_block, col("timestamp"))).alias("first_in_block"),
            F.max(when(~is_same_block, col("timestamp"))).alias("last_before_block"),
        )
    )
    attributable_conversions = filter_attributable_conversions(conversions)
    joined = grid_join(
        attributable_conversions.withColumn("block", block()),
        touch_bounds,
        ["user_id", "block"],
        spread_by=("conversion_id", column),
    )
    in_window = (col("first_in_block") <= col("timestamp")) | (
        col("last_before_block") >= window_start()
    )
    return joined.filter(in_window).select(*attributable_conversions.columns, column)


def index_journeys(
    touches: DataFrame,
    conversions: DataFrame,
    counters: Mapping[str, Column] | None = None,
) -> Journeys:
    """Represent each journey as a range of touch positions.

    Each user's touches get a 1-based `position`. Each conversion gets `position_before` and
    `position_last`, the running touch count at the start and end of its window; the two are equal
    for an empty journey. Additional `counters` count only the touches that match their condition
    and produce columns in the same way.
    """
    is_touch_row = col("kind") == _TOUCH
    all_counters = {"position": lit(True), **(counters or {})}
    bounds_by_kind = create_map(lit(_OPENS), window_start(), lit(_CLOSES), "timestamp")
    window_bounds = filter_attributable_conversions(conversions).select(
        "user_id",
        "conversion_id",
        "revenue",
        explode(bounds_by_kind).alias("kind", "timestamp"),
    )
    timeline = with_running_aggregates(
        union_by_name([touches.withColumn("kind", lit(_TOUCH)), window_bounds]),
        ["user_id"],
        order_by=["timestamp", "kind", "event_id", "conversion_id"],
        measures={
            name: (F.sum, when(is_touch_row & condition, 1))
            for name, condition in all_counters.items()
        },
    )
    timeline = materialize(timeline.drop("timestamp", "event_id"))
    unattributable = conversions.filter(~all_not_null("user_id", "timestamp"))
    ranges = (
        union_by_name(
            [
                timeline.filter(~is_touch_row),
                unattributable.select("conversion_id", "revenue"),
            ]
        )
        .groupBy("conversion_id", "user_id", "revenue")
        .agg(
            *(
                F.min(coalesce_zero(name)).alias(f"{name}_before")
                for name in all_counters
            ),
            *(
                F.max(coalesce_zero(name)).alias(f"{name}_last")
                for name in all_counters
            ),
        )
    )
    indexed_touches = timeline.filter(is_touch_row).drop(
        "kind", "conversion_id", "revenue"
    )
    return Journeys(indexed_touches, materialize(ranges))
