"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, expr

from tallyhouse.datasets import LOADED_AT, Dataset
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.ids import unpack_id, with_packed_ids, with_unpacked_ids
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.skew import fits_broadcast, find_hot_buckets, key_bucket
from tallyhouse.sources.buckets import bucket_count
from tallyhouse.sources.workspace import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[Column],
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in column `rank` if given.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles at most
    `limit` rows per task.
    """
    rank_column = rank or "_rank"
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)
    return top_df if rank else top_df.drop(rank_column)


def get_latest_records(
    log: DataFrame, dataset: Dataset, within: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the latest record per id by load time, breaking ties by the other columns descending.

    The entire record is kept, including nulls. Pass `within` to deduplicate per id and period.
    """
    order_by = [desc_nulls_last(column) for column in dataset.precedence]
    return top_n_per_key(log, [dataset.key, *within], order_by)


def current_rows_in_buckets(log: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the same rows as `get_latest_records`, partitioned to match a keyed table's buckets.

    A large log is shuffled unsorted and with packed ids. Only hot ids are deduplicated before the
    shuffle, so no task holds more than one bucket of data.
    """
    if fits_broadcast(log):
        return get_latest_records(log, dataset)
    num_buckets = bucket_count(log)
    if hot_buckets := dict(find_hot_buckets(log, [dataset.key]).collect()):
        is_hot = key_bucket([dataset.key]).isin(list(hot_buckets))
        log = log.filter(~is_hot).unionByName(
            get_latest_records(log.filter(is_hot), dataset)
        )
    repartitioned_df = with_packed_ids(log, *dataset.ids).repartition(
        num_buckets, unpack_id(dataset.key)
    )
    return get_latest_records(
        with_unpacked_ids(repartitioned_df, *dataset.ids), dataset
    )


def get_latest_records_without_repartition(
    log: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the same rows as `get_latest_records`, for callers that need no partitioning by id.

    Ids loaded only once need no deduplication. Ids are counted by hash, and only potential
    duplicates are shuffled. That shuffle runs once, regardless of how often the result is read.
    """
    id_hash = f"xxhash64({dataset.key})"
    duplicate_hashes_df = (
        log.groupBy(expr(id_hash).alias("id_hash")).count().filter("count > 1")
    )
    duplicate_filter = BloomFilter.of(duplicate_hashes_df, "id_hash").stored()
    deduplicated_df = materialize(
        get_latest_records(duplicate_filter.passing(log, id_hash), dataset)
    )
    return duplicate_filter.failing(log, id_hash).unionByName(deduplicated_df)


def get_latest_records_where(
    log: DataFrame, dataset: Dataset, condition: Column
) -> DataFrame:
    """Return the latest record per id, keeping only those that satisfy `condition`.

    Records loaded before the first match can neither match nor supersede a match, so a filter on
    recent dates only shuffles the tail of the log.
    """
    min_loaded_at = log.filter(condition).agg(F.min(LOADED_AT)).scalar()
    return get_latest_records(
        log.filter(col(LOADED_AT) >= min_loaded_at), dataset
    ).filter(condition)


def first_deliveries(log: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the first record per id by load time, breaking ties by other columns descending."""
    tiebreakers = [desc_nulls_last(column) for column in dataset.attributes]
    return top_n_per_key(log, [dataset.key], [asc(LOADED_AT), *tiebreakers])
