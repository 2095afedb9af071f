"""Bloom filters backed by small DataFrames, for prefiltering rows without a shuffle.

A filter has at most `words` rows of 64 bits, so it can always be broadcast. The false positive
rate grows with the number of values inserted; there are no false negatives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr, isnotnull

from tallyhouse.sources.workspace import materialize

# Keeps the false positive rate under 2% with five million values.
DEFAULT_NUM_WORDS = 1 << 20


class BloomFilter(NamedTuple):
    bits: DataFrame
    words: int

    @classmethod
    def of(
        cls, values_df: DataFrame, key_expr: str, num_words: int = DEFAULT_NUM_WORDS
    ) -> BloomFilter:
        by_word = values_df.groupBy(_word(key_expr, num_words).alias("_word"))
        return cls(by_word.agg(bit_or(_bit_mask(key_expr)).alias("_bits")), num_words)

    def stored(self) -> BloomFilter:
        """Return a materialized copy of the filter to avoid recomputing it on each use."""
        return self._replace(bits=materialize(self.bits))

    def passing(self, df: DataFrame, key_expr: str) -> DataFrame:
        """Return rows whose SQL expression `key_expr` is in the filter, plus false positives."""
        return df.join(broadcast(self.bits), self._passes(key_expr)).drop(
            "_word", "_bits"
        )

    def failing(self, df: DataFrame, key_expr: str) -> DataFrame:
        """Return rows that are definitely not in the filter (the complement of `passing`)."""
        return df.join(broadcast(self.bits), self._passes(key_expr), "left_anti")

    def marking(self, df: DataFrame, key_expr: str, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` indicating whether each row passes the filter."""
        probed_df = df.join(broadcast(self.bits), self._passes(key_expr), "left")
        return probed_df.withColumn(flag_column, isnotnull("_bits")).drop(
            "_word", "_bits"
        )

    def _passes(self, key_expr: str) -> Column:
        all_bits_set = bitwise_not("_bits").bitwiseAND(_bit_mask(key_expr)) == 0
        return (_word(key_expr, self.words) == col("_word")) & all_bits_set


def _word(key_expr: str, num_words: int) -> Column:
    return expr(f"pmod(xxhash64({key_expr}), {num_words})")


def _bit_mask(key_expr: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, xxhash64({key_expr}) >>> {shift} & 63)"
            for shift in (40, 48, 56)
        )
    )
