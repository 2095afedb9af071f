"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, when

from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.running import with_row_number


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the `count`, `mean` and named `quantiles` of an integer column per key.

    Each quantile q gets a column holding the value at 1-based position ceil(q * count) in ascending
    order, without interpolation. Null values are ignored.
    """
    value = col(value_column)
    histogram_df = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value_column)
        .agg(count("*").alias("_copies"))
    )
    # Each key's total count goes in a null-valued row that sorts first and is forward-filled.
    group_sizes_df = histogram_df.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    cumulative_df = with_row_number(
        union_by_name([group_sizes_df, histogram_df]),
        keys,
        order_by=[asc_nulls_first(value_column)],
        rank="_rank",
        measures={"_position": (F.sum, col("_copies")), "_size": (F.max, col("_size"))},
    )

    def compute_quantile(q: Fraction) -> Column:
        reaches_quantile = (
            col("_position") * q.denominator >= col("_size") * q.numerator
        )
        return F.min(when(reaches_quantile, value))

    total = F.sum(value.cast("decimal(20,0)") * col("_copies")).cast("double")
    return cumulative_df.groupBy(*keys).agg(
        F.max("_size").alias("count"),
        (total / F.max("_size")).alias("mean"),
        *(compute_quantile(q).alias(name) for name, q in quantiles.items()),
    )
