"""Tests for near-duplicate clustering, checked against all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tallyhouse.llm import candidates, minhash, queries
from tallyhouse.llm.corpus import scratch_tables
from tallyhouse.plain_sql import build_plain_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    reference_components,
    write_corpus_dir,
    split_lowercase_words,
    generate_text,
    replace_word,
)
from tests.support import assert_rows, assert_same_table


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [
        {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words}
        for words in (split_lowercase_words(row[1]) for row in rows)
    ]
    edges = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    )
    root_ids = [
        rows[root][0] for root in reference_components(range(len(rows)), edges).values()
    ]
    return [
        (row[0], len(shingles), root, row[0] == root)
        for row, shingles, root in zip(rows, shingle_sets, root_ids)
    ]


def test_clusters_match_brute_force_on_edge_case_and_near_threshold_rows(
    at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(candidates, "TILE_SIDE", 16)
    rng = random.Random(0)
    original = generate_text(1, 120)
    long_text_words = generate_text(2, 300).split()

    def replace_random_words(text: str, n_edits: int) -> str:
        for _ in range(n_edits):
            text = replace_word(
                text, rng.randrange(120), generate_text(rng.random(), 1)
            )
        return text

    texts = [replace_random_words(original, rng.choice([2, 2, 3])) for _ in range(80)]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 100, 10)
    ]
    texts += [
        generate_text(3, 43),
        generate_text(3, 53),
        generate_text(4, 42),
        generate_text(4, 53),
    ]
    texts += [
        "Two Words",
        "two\twords",
        "two words more",
        "É",
        "é",
        "a a a a a",
        "a a a a",
    ]
    texts += [generate_text(5, 60)] * 40 + [
        replace_word(EDGE_CASE_ROWS[3][1], 29_000, "changed"),
        EDGE_CASE_ROWS[9][1],
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = queries.near_duplicates(
        at_scale, write_corpus_dir(at_scale, tmp_path, rows)
    )
    assert_rows(actual, brute_force_near_dedup(rows))


def test_clusters_match_plain_sql(spark, shop_dirs):
    data_dir = shop_dirs / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(build_plain_sql("near_duplicates")).to_arrow_table()
    assert_same_table(queries.near_duplicates(spark, str(data_dir)), expected)


@pytest.mark.parametrize("size", [5, 50, 5_000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)

    def estimate_similarity() -> float:
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        hash_sets = union[size // 5 :], union[: -size // 5]
        return np.mean(
            np.equal(
                *(
                    minhash.compute_signature(np.sort(hashes), 160)
                    for hashes in hash_sets
                )
            )
        )

    assert np.mean([estimate_similarity() for _ in range(200)]) == pytest.approx(
        0.6, abs=0.02
    )


def test_hot_bucket_of_similar_items_scales_linearly_with_bounded_tile_size(spark):
    tile_sizes = []

    def accept_all_pairs(tiles):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        probes = tiles.filter("probe").selectExpr("tile", "group AS one")
        return probes.join(tiles.filter("NOT probe"), "tile").select("one", "group")

    with scratch_tables(spark) as store:
        entries_df = spark.range(20_000).selectExpr("0L AS bucket", "id AS node")
        components = candidates.find_connected_components(
            entries_df, accept_all_pairs, store
        )
        assert_rows(components.groupBy("root").count(), [(0, 19_999)])
    assert sum(tile_sizes) < 21_000 and max(tile_sizes) < 2 * candidates.TILE_SIDE


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows(
        queries.near_duplicates(spark, write_corpus_dir(spark, tmp_path, [])), []
    )
