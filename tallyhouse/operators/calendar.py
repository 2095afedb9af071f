"""Date gap filling and distinct date collection, both bounded by the number of calendar days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    unix_date,
    when,
)

from tallyhouse.functions.times import as_date
from tallyhouse.operators.joins import union_by_name


def fill_missing_dates(
    daily_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Fill gaps in each key's `date` series. Added rows have `is_filled` true and zero measures.

    `daily_df` must have at most one row per key and date. Each series spans its own date range, or
    `first` to `last`, which must contain that range. Each row is exploded into the dates up to the
    next row, which avoids a join with a calendar table.
    """
    window = Window.partitionBy(*keys).orderBy("date")
    row_date = col("date")
    is_first = lag(row_date).over(window).isNull()
    start = row_date if first is None else when(is_first, first).otherwise(row_date)
    end = coalesce(
        date_sub(lead(row_date).over(window), 1), row_date if last is None else last
    )
    is_filled = col("_day") != row_date
    return (
        daily_df.withColumns({"_start": start, "_end": end})
        .withColumn("_day", explode(sequence(unix_date("_start"), unix_date("_end"))))
        .withColumn("_day", date_from_unix_date("_day"))
        .select(
            *keys,
            col("_day").alias("date"),
            is_filled.alias("is_filled"),
            *(when(is_filled, 0).otherwise(col(name)).alias(name) for name in measures),
        )
    )


def collect_distinct_dates(*dfs: DataFrame) -> set[date | None]:
    """Collect the distinct dates of `timestamp`, including null. The date range bounds the size."""
    dates_df = union_by_name(
        df.select(as_date("timestamp").alias("date")) for df in dfs
    )
    return {row.date for row in dates_df.distinct().collect()}
