"""Shared helpers for corpus operators: document keys, tokenization and scratch tables.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Both are nullable, ids and
entire rows may be duplicated, and additional columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.session import defaults
from tallyhouse.sources.workspace import materialized

Materializer = Callable[[DataFrame], DataFrame]

WHITE_SPACE = r"\x20\x09-\x0D"
KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"

# Size of the broadcast Bloom filter in 64-bit words, one per row.
_BLOOM_FILTER_WORDS = 1 << 18

_SCRATCH_SETTINGS = {
    # Shuffle files are no longer needed once an intermediate result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_hash() -> Column:
    return xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("text_hash")


def document_key(precomputed_hash: Column | None = None) -> Column:
    """Build the composite document key. Rows with the same id and text are the same document.

    Keys sort by id (nulls last), then by text hash as a deterministic tie-breaker. The key is
    null-safe in joins: it matches itself even when the id is null.
    """
    hash_col = (
        text_hash() if precomputed_hash is None else precomputed_hash.alias("text_hash")
    )
    is_null_id = isnull("doc_id").alias("unnamed")
    return struct(is_null_id, doc_id(), hash_col).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), sanitized_text())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `key` and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITE_SPACE}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it per element."""
    return transform(array(value), body)[0]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared scratch storage and reads it back.

    Scratch tables survive executor loss, and adaptive query execution handles skewed keys in joins
    between them. They are deleted when the context exits, so use `materialize` for any result
    that is needed afterwards.
    """
    with defaults(spark, _SCRATCH_SETTINGS), ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(spark, df))


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Filter `df` to rows whose `on` value may occur in `keys_df`, without shuffling `df`.

    Use this before an exact join. The Bloom filter has a fixed size, so its false positive rate
    grows with the number of keys. There are no false negatives.
    """
    return BloomFilter.of(keys_df, on, _BLOOM_FILTER_WORDS).passing(df, on)


def materialize_bloom_filter(
    keys_df: DataFrame, on: str, write_scratch: Materializer
) -> BloomFilter:
    """Build the same filter as `bloom_prefilter` and materialize it for reuse."""
    bloom = BloomFilter.of(keys_df, on, _BLOOM_FILTER_WORDS)
    return bloom._replace(bits=write_scratch(bloom.bits))
