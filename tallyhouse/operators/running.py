"""Skew-resistant running totals and ranks that never send an entire hot key to one task.

A hot key is split into ordered slices. Each slice is aggregated, the partial aggregates are
accumulated into a starting offset per slice, and each slice is then processed independently from
its offset. Slices are Spark range partitions, which are balanced for any value distribution as
long as `order_by` distinguishes the rows.

The input is read several times, so it should be materialized or cheap to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.skew import find_hot_buckets, key_bucket
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.workspace import materialize

# Output name -> (aggregate function, input). The function must be re-aggregable: sum, min or max.
Measures = Mapping[str, tuple[Callable[[str], Column], Column]]

# Slices are hash-partitioned, so balancing the load requires several slices per task.
_SLICES_PER_TASK = 4


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    order_by: Sequence[ColumnOrName],
    measures: Measures,
    include_current: bool = True,
) -> DataFrame:
    """Add a running aggregate column for each measure.

    Equivalent to a window partitioned by `keys`. Only hot keys are sliced.
    """
    splits_by_bucket = dict(find_hot_buckets(df, keys).collect())
    is_hot = key_bucket(keys).isin(list(splits_by_bucket))
    inputs = [
        _with_measure_inputs(df.filter(~is_hot), measures).withColumn("_slice", lit(0))
    ]
    if splits_by_bucket:
        max_slices = _SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
        num_slices = min(sum(splits_by_bucket.values()), max_slices)
        partitioned_df = df.filter(is_hot).repartitionByRange(
            num_slices, *keys, *order_by
        )
        inputs.append(_materialize_slices(partitioned_df, keys, measures))
    return _accumulate(union_by_name(inputs), keys, order_by, measures, include_current)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    *,
    order_by: Sequence[ColumnOrName],
    rank: str,
    measures: Measures | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, plus optional running `measures`.

    Every key is sliced, so this is intended for a few large keys or a global ordering.
    """
    all_measures = {rank: (F.sum, lit(1)), **(measures or {})}
    inputs_df = _materialize_slices(
        df.repartitionByRange(*keys, *order_by), keys, all_measures
    )
    return _accumulate(inputs_df, keys, order_by, all_measures, include_current=True)


def _materialize_slices(
    partitioned_df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Add the partition ID as `_slice`, plus an `_opening` offset row per key and slice.

    The slices are materialized because recomputing them would sample different range boundaries.
    """
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    inputs_df = _with_measure_inputs(sliced_df, measures)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        inputs_df.groupBy(*keys, "_slice")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
        .withColumns(
            {**_build_window_aggregates(offset_window, measures), "_opening": lit(True)}
        )
    )
    return union_by_name([inputs_df, offsets_df])


def _accumulate(
    inputs_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Measures,
    include_current: bool,
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(desc("_opening"), *order_by)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    totals_df = inputs_df.withColumns(
        _build_window_aggregates(running_window, measures)
    )
    return totals_df.filter(~col("_opening")).drop("_slice", "_opening")


def _with_measure_inputs(df: DataFrame, measures: Measures) -> DataFrame:
    values = {name: value for name, (_, value) in measures.items()}
    return df.withColumns({**values, "_opening": lit(False)})


def _build_window_aggregates(
    window: WindowSpec, measures: Measures
) -> dict[str, Column]:
    return {
        name: agg_func(name).over(window) for name, (agg_func, _) in measures.items()
    }
