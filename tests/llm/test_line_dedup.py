"""Tests for line deduplication, checked against all-pairs comparison."""

from __future__ import annotations

import random
import time
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id
from xxhash import xxh64_intdigest

from tallyhouse.llm import candidates, queries
from tallyhouse.llm.corpus import scratch_tables
from tallyhouse.sources.workspace import materialize, create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, replace_word
from tests.support import collect_sorted_rows

BANNER = "Accept all cookies, please."
PASSAGE = generate_text(1, 90)
ROWS = [
    (1, f"{BANNER}\n{PASSAGE}\n\n---\n{BANNER}"),
    (2, f"  ACCEPT all cookies  please!\r\n{generate_text(2, 20)}\n\n---"),
    (3, PASSAGE),
    (4, " ".join(reversed(PASSAGE.split()))),
    (5, f"an {PASSAGE}\n{generate_text(5, 20)}"),
    *(
        (n, f"{generate_text(n, 12)}\n{replace_word(PASSAGE, n, 'typo')}\n{BANNER}")
        for n in range(10, 50)
    ),
    (None, BANNER),
    (60, f"{BANNER}\n{generate_text(60, 9)}"),
    (60, f"{BANNER}\n{generate_text(60, 9)}"),
    (9_999, replace_word(EDGE_CASE_ROWS[3][1], 29_000, "changed")),
    *EDGE_CASE_ROWS,
]


def split_normalized_words(line: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def simhash(words: tuple[str, ...]) -> int:
    encoded_words = [word.encode() for word in set(words)]
    weights = np.array([min(len(word), 15) for word in encoded_words], "<u8")
    features = (
        np.array([xxh64_intdigest(word, seed=42) for word in encoded_words], "<u8") << 4
        | weights
    )
    hashes = np.array(
        [xxh64_intdigest(feature.tobytes(), seed=42) for feature in features], "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    return int(
        np.packbits(2 * weights @ bits > weights.sum(), bitorder="little").view("<i8")[
            0
        ]
    )


def edit_distance(left: str, right: str) -> int:
    for _ in range(2):
        prefix_len = next((n for n, (a, b) in enumerate(zip(left, right)) if a != b), 0)
        left, right = left[prefix_len:][::-1], right[prefix_len:][::-1]
    right_chars = np.array(list(right))
    offsets = np.arange(len(right) + 1)
    row = offsets
    for char in left:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def trace_comparisons_and_components(
    spark, buckets: list[range], match_condition: str
) -> tuple[list[list], dict]:
    """Return the pairs compared at each step and the node-to-root mapping.

    A compared pair is linked when it satisfies the SQL predicate `match_condition`.
    """
    pairs_by_step = []

    def verify_pairs(tiles):
        probes = tiles.filter("probe").alias("one")
        others = tiles.filter("NOT probe").alias("other")
        pairs = probes.join(others, "tile").filter(candidates.should_compare(tiles))
        pairs_by_step.append(
            [
                tuple(sorted(row))
                for row in pairs.select("one.node", "other.node").collect()
            ]
        )
        return pairs.filter(match_condition).selectExpr(
            "one.group AS one", "other.group"
        )

    entries = [(bucket, node) for bucket, nodes in enumerate(buckets) for node in nodes]
    with scratch_tables(spark) as store:
        entries_df = create_small_dataframe(spark, entries, "bucket long, node long")
        return pairs_by_step, dict(
            candidates.find_connected_components(
                entries_df, verify_pairs, store
            ).collect()
        )


def test_unmatched_pairs_are_compared_once_across_shared_buckets(spark, monkeypatch):
    monkeypatch.setattr(candidates, "TILE_SIDE", 8)
    buckets = [range(start, start + 30) for start in range(12)]
    pairs_by_step, roots = trace_comparisons_and_components(spark, buckets, "false")
    assert sorted(pairs_by_step[-1]) == sorted(
        {pair for bucket in buckets for pair in combinations(bucket, 2)}
    )
    assert roots == {}


def test_comparisons_stay_linear_when_near_duplicates_do_not_match_hub(spark):
    """The hub is the node with the highest id. Node 0 matches only one node but is still linked."""
    low = "least(one.node, other.node)"
    high = "greatest(one.node, other.node)"
    match_condition = f"IF({low} = 0, {high} = 777, {high} < 1999)"
    pairs_by_step, roots = trace_comparisons_and_components(
        spark, [range(2_000)], match_condition
    )
    assert roots == dict.fromkeys(range(1, 1_999), 0)
    assert sum(map(len, pairs_by_step)) < 25 * 2_000


def test_deduplicates_identical_buckets_without_dropping_members(at_scale):
    singletons = [(n,) for n in range(500)]
    shared = [tuple(range(5_000)), *((n, n + 1) for n in range(500))]
    buckets = list(enumerate(singletons + shared * 3))
    entries = [(bucket, node) for bucket, nodes in buckets for node in nodes]
    entries_df = create_small_dataframe(at_scale, entries, "bucket long, node long")
    with scratch_tables(at_scale) as store:
        shards = [entries_df.filter(f"bucket % 2 = {n}") for n in range(2)]
        members = candidates.deduplicate_shared_buckets(shards, store)
        actual = members.groupBy("bucket", "size").agg(sort_array(collect_list("node")))
        assert sorted(collect_sorted_rows(actual.drop("bucket"))) == sorted(
            zip(map(len, shared), shared)
        )


def test_hot_bucket_is_distributed_across_all_partitions(at_scale):
    session = at_scale.newSession()
    partition_sizes = []
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def recording_store(df):
        if df.columns == ["bucket", "node"]:
            partition_sizes.extend(
                n for _, n in df.groupBy(spark_partition_id()).count().collect()
            )
        return materialize(df)

    entries_df = create_small_dataframe(
        session, [(7, n) for n in range(6_000)], "bucket long, node long"
    )
    candidates.deduplicate_shared_buckets([entries_df], recording_store)
    assert sum(partition_sizes) == 6_000
    assert max(partition_sizes) < 2_500


def reference_minhash(text: str, shingle_size: int) -> list[int]:
    circular_text = f"{text} {text[:10]}"
    shingles = {
        circular_text[i : i + shingle_size].encode("utf-32-be")
        for i in range(len(text) + 1)
    }
    hashes = np.array(
        [xxh64_intdigest(shingle, seed=42) >> 32 for shingle in shingles], np.uint32
    )
    multipliers = random.Random(0).sample(range(1, 2**31, 2), 64)
    return [
        int((hashes * np.uint32(multiplier)).min()) & 65535
        for multiplier in multipliers
    ]
