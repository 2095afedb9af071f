"""Totals with nested breakdowns, such as a product's sales by month and by channel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    grouping,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, named


@dataclass(frozen=True)
class Breakdown:
    """Defines an array with one struct per `dimension` value, holding that value and `fields`.

    The fields are computed from the group's measures. `only_where` names a boolean column; rows
    where it is not true are included in the totals but excluded from this array.
    """

    dimension: str
    fields: Sequence[Column]
    only_where: str | None = None


def ordered_array(
    element: ColumnOrName, order_by: Sequence[ColumnOrName], where: Column | None = None
) -> Column:
    """Aggregate a group's elements into an array sorted ascending by `order_by`, then by value.

    Use only for groups of bounded size.
    """
    sort_keys = [as_column(key).alias(f"key_{i}") for i, key in enumerate(order_by)]
    sort_struct = struct(*sort_keys, as_column(element).alias("entry"))
    return sort_array(
        collect_list(sort_struct if where is None else when(where, sort_struct))
    )["entry"]


def with_breakdowns(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Column],
    breakdowns: Mapping[str, Breakdown],
) -> DataFrame:
    """Return one row per `key` with its aggregated `measures` and an array per breakdown.

    Each array has one element per dimension value, sorted ascending with nulls last. All levels are
    computed in a single pass with grouping sets, so `df` is read once and no joins are needed.
    """
    grouping_sets = {
        name: [
            key,
            breakdown.dimension,
            *([breakdown.only_where] if breakdown.only_where else []),
        ]
        for name, breakdown in breakdowns.items()
    }
    columns = list(
        dict.fromkeys(
            column for grouping_set in grouping_sets.values() for column in grouping_set
        )
    )
    level_name = coalesce(
        *(
            when(grouping(breakdown.dimension) == 0, name)
            for name, breakdown in breakdowns.items()
        )
    )
    aggregated_df = df.groupingSets([[key], *grouping_sets.values()], *columns).agg(
        level_name.alias("_level"), *named(measures)
    )

    def collect_breakdown(name: str, breakdown: Breakdown) -> Column:
        matches_level = col("_level") == name
        return ordered_array(
            struct(breakdown.dimension, *breakdown.fields),
            [col(breakdown.dimension).isNull()],
            (
                matches_level & col(breakdown.only_where)
                if breakdown.only_where
                else matches_level
            ),
        )

    is_total = col("_level").isNull()
    return aggregated_df.groupBy(key).agg(
        *(F.max(when(is_total, col(name))).alias(name) for name in measures),
        *(
            collect_breakdown(name, breakdown).alias(name)
            for name, breakdown in breakdowns.items()
        ),
    )


def fill_empty_arrays(
    df: DataFrame, *array_columns: str, keep_where: Column | None = None
) -> DataFrame:
    """Fill null and empty arrays with one all-null struct so that `explode` drops no rows.

    If `keep_where` is given, arrays in rows that do not satisfy it are replaced in the same way.
    """

    def fill_array(name: str) -> Column:
        should_keep = (
            size(name) > 0 if keep_where is None else (size(name) > 0) & keep_where
        )
        return when(should_keep, col(name)).otherwise(array(_null_struct(df, name)))

    return df.withColumns({name: fill_array(name) for name in array_columns})


def _null_struct(df: DataFrame, array_column: str) -> Column:
    element_type = df.schema[array_column].dataType.elementType
    null_fields = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in element_type
    )
    return expr(f"struct({', '.join(null_fields)})")
