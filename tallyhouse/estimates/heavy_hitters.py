"""Heavy hitter detection with top-k sketches, avoiding a shuffle of a column's distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

# Minimum estimated share of rows for a value to be reported. The sketch error is below 0.05% of the
# rows, so values with a share of at least 0.2% are always reported and those below 0.1% never are.
MIN_REPORTED_SHARE = 0.0015
MAX_TRACKED_VALUES = 10_000

# Upper bound on the number of values that can reach MIN_REPORTED_SHARE.
_MAX_REPORTED_VALUES = 1_000

# Merge sketches in this many groups first, so no single task receives a sketch from every task.
_MERGE_GROUPS = 256


def find_heavy_hitters(df: DataFrame, column: str) -> DataFrame:
    """Return the column's most frequent values with `estimated_rows` and its exact `total_rows`."""
    sketches = (
        df.filter(col(column).isNotNull())
        .select(column, (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate({column}, {MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
    )
    return (
        sketches.groupBy(lit(column).alias("dimension"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})").alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {_MAX_REPORTED_VALUES}))"
        )
        .filter(col("count") >= MIN_REPORTED_SHARE * col("total_rows"))
        .selectExpr(
            "dimension", "item AS value", "count AS estimated_rows", "total_rows"
        )
    )
