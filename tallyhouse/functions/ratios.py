"""Division helpers that return null instead of raising an error on division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, try_divide, when

from tallyhouse.functions.columns import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    return try_divide(numerator, divisor)


def per_mille(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    return safe_divide(numerator, divisor) * 1000


def integer_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient, exact even for operands that exceed double precision."""
    return call_function(
        "div", as_column(numerator), nullif(as_column(divisor), lit(0))
    )


def divide_round_half_up(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide an integer by a count and round to the nearest integer, with ties away from zero.

    Rounding a floating-point quotient would mishandle ties such as 1.005.
    """
    numerator = as_column(numerator)
    divisor = as_column(divisor)
    magnitude = integer_divide(2 * F.abs(numerator) + divisor, 2 * divisor)
    return when(numerator < 0, -magnitude).otherwise(magnitude)
