"""Hot key detection and input size estimation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName

NUM_SPLITS_COLUMN = "_parts"

NUM_KEY_BUCKETS = 16_384

# Minimum number of rows per split of a hot key.
MIN_PART_ROWS_SETTING = "spark.tallyhouse.minPartRows"
DEFAULT_MIN_PART_ROWS = 1_000


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def largest_input_bytes(df: DataFrame) -> int:
    """Return the largest known size among the source tables of `df`; joins do not inflate it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return max((size for size in sizes if size != unknown_size), default=0)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimated_bytes(df) <= threshold


def key_bucket(keys: Sequence[ColumnOrName]) -> Column:
    return pmod(xxhash64(lit(0), *keys), lit(NUM_KEY_BUCKETS))


def find_hot_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed hash buckets of `keys` and the number of splits each needs.

    Counting buckets instead of keys keeps this pass cheap: each task's shuffle output and the
    result are both limited to `NUM_KEY_BUCKETS` rows. The counts are exact, so a recomputed stage
    finds the same buckets. A non-skewed key that shares a bucket with a hot key is treated as hot,
    which is harmless.
    """
    min_split_rows = int(
        df.sparkSession.conf.get(MIN_PART_ROWS_SETTING, str(DEFAULT_MIN_PART_ROWS))
    )
    counts_df = df.groupBy(key_bucket(keys).alias("_bucket")).count()
    with_total_df = counts_df.agg(
        collect_list(struct("_bucket", "count")).alias("sizes"),
        F.sum("count").alias("total"),
    ).select(inline("sizes"), "total")
    rows_per_split = greatest(col("total") / NUM_KEY_BUCKETS, lit(min_split_rows))
    num_splits = floor(col("count") / rows_per_split).cast("int")
    return with_total_df.select("_bucket", num_splits.alias(NUM_SPLITS_COLUMN)).filter(
        col(NUM_SPLITS_COLUMN) > 1
    )


def with_num_splits(
    df: DataFrame, keys: Sequence[str], hot_buckets_df: DataFrame
) -> DataFrame:
    """Add `NUM_SPLITS_COLUMN`: the number of splits for the row's key, or 1 if it is not hot."""
    return (
        df.withColumn("_bucket", key_bucket(keys))
        .join(broadcast(hot_buckets_df), "_bucket", "left")
        .drop("_bucket")
        .fillna({NUM_SPLITS_COLUMN: 1})
    )
