"""Sum the amounts of all ranges that cover a row, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, create_map, explode, floor, lit

from tallyhouse.functions.columns import named, coalesce_zero
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources.workspace import materialize

# Amounts are split into two fixed-point integers, in units of 1e-6 and 1e-15. Integer arithmetic
# is exact, so a range leaves no rounding residue after it ends, and it is faster than decimals.
_COARSE, _FINE = 10**6, 10**9


def sum_covering_ranges(
    df: DataFrame,
    ranges_df: DataFrame,
    key: str,
    position_column: str,
    amount_columns: Sequence[str],
) -> DataFrame:
    """For each row, sum `amount_columns` over its key's ranges with `start` <= position <= `end`.

    Uses a sweep line: each range emits a positive delta at `start` and a negative one at `end` + 1,
    and a running sum gives the totals. The cost is linear regardless of range length or overlap.
    """
    boundaries = create_map(lit(1), "start", lit(-1), col("end") + 1)
    sign, delta_aggs = col("_sign"), {}
    for name in amount_columns:
        scaled = col(name) * _COARSE
        delta_aggs[f"_coarse_{name}"] = F.sum(sign * floor(scaled))
        delta_aggs[f"_fine_{name}"] = F.sum(
            sign * floor((scaled - floor(scaled)) * _FINE)
        )
    deltas_df = materialize(
        ranges_df.filter("start <= end")
        .select("*", explode(boundaries).alias("_sign", position_column))
        .groupBy(key, position_column)
        .agg(lit(True).alias("_is_switch"), *named(delta_aggs))
    )
    cumulative_df = with_running_aggregates(
        union_by_name([df, deltas_df]),
        [key],
        order_by=[position_column, asc_nulls_last("_is_switch")],
        measures={column: (F.sum, col(column)) for column in delta_aggs},
    )

    def decode_fixed_point(name: str) -> Column:
        return (
            coalesce_zero(f"_coarse_{name}") + coalesce_zero(f"_fine_{name}") / _FINE
        ) / _COARSE

    totals = (decode_fixed_point(name).alias(name) for name in amount_columns)
    return cumulative_df.filter(col("_is_switch").isNull()).select(*df.columns, *totals)
