"""Compact binary encoding of string ids, for shuffles and intermediate storage.

Ids account for most of the row size, and shuffle compression cannot shrink random strings. A
canonical lowercase UUID packs into 16 bytes instead of 36. Any other string keeps its bytes, plus a
padding byte if it is 16 bytes or longer. The encoding is therefore collision-free and reversible,
but it does not preserve sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    replace,
    substr,
    unhex,
    when,
)

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16


def pack_id(column: str) -> Column:
    raw_bytes = col(column).cast("binary")
    return (
        when(col(column).rlike(_UUID_PATTERN), unhex(replace(column, lit("-"))))
        .when(octet_length(column) < _UUID_BYTES, raw_bytes)
        .otherwise(concat(raw_bytes, lit(b"\0")))
    )


def unpack_id(column: str) -> Column:
    size = length(column)
    uuid = lower(F.hex(column)).cast("binary")
    for position in (9, 14, 19, 24):
        uuid = overlay(uuid, lit(b"-"), position, 0)
    return (
        when(size == _UUID_BYTES, uuid.cast("string"))
        .when(size < _UUID_BYTES, col(column).cast("string"))
        .otherwise(substr(column, lit(1), size - 1).cast("string"))
    )


def with_packed_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Pack the given id columns.

    The `explode` generator stops downstream filters from re-evaluating the packing expression.
    """
    for column in columns:
        df = df.withColumn(column, explode(array(pack_id(column))))
    return df


def with_unpacked_ids(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: unpack_id(column) for column in columns})
