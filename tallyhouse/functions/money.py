"""Column expressions for monetary amounts.

Amounts are stored as doubles with two decimals and summed as integer cents. Sums are therefore
exact, and do not depend on partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint

from tallyhouse.functions.columns import ColumnOrName, as_column, coalesce_zero


def to_cents(amount: ColumnOrName) -> Column:
    return rint(as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    return as_column(cents) / 100


def sum_cents(amount: ColumnOrName) -> Column:
    """Sum a group's amounts in cents, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(to_cents(amount)))


def sum_amounts(amount: ColumnOrName) -> Column:
    """Sum a group's amounts exactly, returning null if there are no non-null values."""
    return from_cents(F.sum(to_cents(amount)))
