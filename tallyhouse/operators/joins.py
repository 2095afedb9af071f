"""Joins and unions for inputs with skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.skew import (
    NUM_SPLITS_COLUMN,
    fits_broadcast,
    find_hot_buckets,
    with_num_splits,
)


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str | Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `left_df` with `right_df` (left, inner, left_semi or left_anti).

    `right_df` is broadcast if it fits the session's broadcast threshold. Otherwise, hot keys (which
    can include null) are salted with a hash of `spread_by`, and only their right-side rows are
    replicated. `spread_by` should distinguish rows that share a key, e.g. a row id.

    Detecting hot keys requires a scan of `left_df`. Pass `census` to scan a cheaper DataFrame with
    the same keys instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right_df):
        return left_df.join(broadcast(right_df), keys, how)

    hot_buckets_df = find_hot_buckets(left_df if census is None else census, keys)
    salted_df = _add_salt(left_df, keys, hot_buckets_df, spread_by, "_salt")
    return salted_df.join(
        _replicate_for_salts(right_df, keys, hot_buckets_df, "_salt"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def grid_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: tuple[str, str],
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, using one `spread_by` column per side.

    Hot keys are salted on both sides, so each pair of salt values can be joined in its own task.
    """
    left_hot_df = find_hot_buckets(left_df, keys)
    right_hot_df = find_hot_buckets(right_df, keys)
    salted_left_df = _replicate_for_salts(
        _add_salt(left_df, keys, left_hot_df, spread_by[0], "_x"),
        keys,
        right_hot_df,
        "_y",
    )
    salted_right_df = _replicate_for_salts(
        _add_salt(right_df, keys, right_hot_df, spread_by[1], "_y"),
        keys,
        left_hot_df,
        "_x",
    )
    return salted_left_df.join(salted_right_df, [*keys, "_x", "_y"]).drop("_x", "_y")


def _add_salt(
    df: DataFrame,
    keys: Sequence[str],
    hot_buckets_df: DataFrame,
    spread_by: str | Sequence[str],
    salt_column: str,
) -> DataFrame:
    """Assign each row one of its key's salt values by hashing `spread_by`."""
    hash_columns = [spread_by] if isinstance(spread_by, str) else spread_by
    salt = pmod(xxhash64(*hash_columns), NUM_SPLITS_COLUMN)
    return (
        with_num_splits(df, keys, hot_buckets_df)
        .withColumn(salt_column, salt)
        .drop(NUM_SPLITS_COLUMN)
    )


def _replicate_for_salts(
    df: DataFrame, keys: Sequence[str], hot_buckets_df: DataFrame, salt_column: str
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    salts = sequence(lit(0).cast("long"), col(NUM_SPLITS_COLUMN) - 1)
    return (
        with_num_splits(df, keys, hot_buckets_df)
        .withColumn(salt_column, explode(salts))
        .drop(NUM_SPLITS_COLUMN)
    )


def semi_join_keys(
    df: DataFrame, keys_df: DataFrame, non_null_key: str | None = None
) -> DataFrame:
    """Return rows that match a row of `keys_df` on all its columns, using null-safe equality.

    `non_null_key` is compared with regular equality so that Spark can use bucketing on it.
    """
    return _filter_by_keys(df, keys_df, non_null_key, "left_semi")


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, non_null_key: str | None = None
) -> DataFrame:
    """Return rows with no match in `keys_df` (the complement of `semi_join_keys`)."""
    return _filter_by_keys(df, keys_df, non_null_key, "left_anti")


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, non_null_key: str | None, how: str
) -> DataFrame:
    right_df = keys_df.toDF(*(f"_other_{key}" for key in keys_df.columns))
    conditions = [
        expr(f"{key} {'=' if key == non_null_key else '<=>'} _other_{key}")
        for key in keys_df.columns
    ]
    return df.join(
        broadcast(right_df) if fits_broadcast(keys_df) else right_df.distinct(),
        conditions,
        how,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
