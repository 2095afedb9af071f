"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where none of the columns is null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def coalesce_zero(column: ColumnOrName) -> Column:
    return coalesce(column, lit(0))


def coalesce_false(condition: ColumnOrName) -> Column:
    return coalesce(condition, lit(False))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
