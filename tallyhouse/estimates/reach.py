"""Approximate distinct user counts over any date range, from daily HyperLogLog sketches.

Distinct counts are not additive, so each range would need its own scan of the events. Sketches are
mergeable: a single scan builds a table of a few kilobytes per day that supports any range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.times import as_date, month_of

# 2 ** 14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14

ROLLING_DAYS = (1, 7, 30)


def build_daily_sketches(events: DataFrame, key: str) -> DataFrame:
    """Return an exact `events` count and an HLL sketch of `users` per `key` and date.

    Events with a null user id or timestamp are excluded.
    """
    return (
        events.filter(all_not_null("user_id", "timestamp"))
        .groupBy(key, as_date("timestamp").alias("date"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("users"),
        )
    )


def monthly_reach(sketches: DataFrame, key: str) -> DataFrame:
    """Return event counts and estimated reach per `key` and month; a null month is the total."""
    return (
        sketches.withColumn("month", month_of("date"))
        .groupingSets([[key, "month"], [key]], key, "month")
        .agg(F.sum("events").alias("events"), hll_union_agg("users").alias("users"))
        .select(key, "month", "events", _estimate_cardinality("users").alias("reach"))
    )


def rolling_reach(
    sketches: DataFrame, key: str, spans: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct users per `key` and date over trailing windows of `spans` calendar days."""
    window = Window.partitionBy(key).orderBy(unix_date("date"))
    rolling_sketches = {
        f"users_{days}d": hll_union_agg("users").over(window.rangeBetween(1 - days, 0))
        for days in spans
    }
    estimates = (_estimate_cardinality(name).alias(name) for name in rolling_sketches)
    return sketches.withColumns(rolling_sketches).select(
        key, "date", "events", *estimates
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate a sketch's cardinality independently of insertion order.

    A sketch also keeps an order-dependent running estimate, which a self-union discards.
    """
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
