"""As-of join: match each row to the nearest earlier or later row with the same key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources.workspace import materialize


def as_of_join(
    df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    candidate_time: str,
    name: str,
    forward: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Add a struct column `name` with the key's latest candidate at or before the timestamp `at`.

    With `forward`, match the earliest candidate at or after `at`. The struct holds the candidate's
    timestamp followed by its other non-key columns, which break ties: greatest for a backward join,
    least for a forward join. It is null if no candidate falls inside the `within` tolerance. Null
    keys and timestamps never match.

    Both sides are unioned and ordered by time, and a running aggregate propagates the nearest
    candidate, so the cost is linear regardless of how many rows and candidates share a key.
    """
    value_columns = [
        column
        for column in candidates_df.columns
        if column not in (*keys, candidate_time)
    ]
    right_df = candidates_df.filter(all_not_null(*keys, candidate_time)).select(
        *keys,
        col(candidate_time).alias("_at"),
        struct(candidate_time, *value_columns).alias(name),
        lit(False).alias("_asks"),
        F.hash(*candidates_df.columns).alias("_tie"),
    )
    left_df = df.withColumns(
        {"_at": at, "_asks": lit(True), "_tie": F.hash(*df.columns)}
    )
    time_order = desc_nulls_first("_at") if forward else asc_nulls_first("_at")
    joined_df = with_running_aggregates(
        materialize(union_by_name([right_df, left_df])),
        keys,
        order_by=[time_order, "_asks", "_tie"],
        measures={name: (F.min if forward else F.max, col(name))},
    ).filter("_asks")
    match = col(name)
    if within is not None:
        match = when(F.abs(col("_at") - match[candidate_time]) <= lit(within), match)
    return joined_df.select(*df.columns, match.alias(name))
