"""Merge overlapping or nearby time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit


def merge_intervals(
    intervals_df: DataFrame,
    key: str,
    start: str,
    end: str,
    max_gap: timedelta,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Merge intervals per key that overlap or are at most `max_gap` apart, summing `sum_columns`.

    Each key's intervals are sorted in a single task. Pre-aggregate point events into time buckets
    of width `max_gap`, so that the time range bounds the number of intervals per key.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    merge_cutoff = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(max_gap)
    return (
        intervals_df.withColumn("_opens", col(start) > merge_cutoff)
        .withColumn("_group", count_if("_opens").over(window))
        .groupBy(key, "_group")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .drop("_group")
    )
