"""Tests for quality metrics, checked against brute force, and thresholds per language and source."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import quality, queries
from tallyhouse.sources.workspace import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    write_corpus_dir,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        base_failed,
    )


def generate_text_with_symbols(seed: int) -> str:
    return generate_text(seed, 100).replace(" ", "| ", 40)


def test_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é🙂",
        "#",
        "<b>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)
    ]
    repeated_text = generate_text(1, 15)
    boundary_texts = [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_text(2, 49),
        generate_text(2, 50),
    ]
    boundary_texts += [
        f"{repeated_text} {generate_text(3, n_filler)} {repeated_text}"
        for n_filler in (29, 30)
    ]
    rows = [*enumerate([*random_texts, *boundary_texts]), *EDGE_CASE_ROWS]
    verdicts = queries.quality_verdicts(spark, write_corpus_dir(spark, tmp_path, rows))
    assert_rows(
        verdicts.drop("kept", "broken_rules"),
        [reference_quality_metrics(*row[:2]) for row in rows],
    )
    assert verdicts.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_thresholds_use_language_and_source_with_fallback_to_language(at_scale):
    rows = [(n, generate_text(n, 100), "en", "news") for n in range(200)]
    rows += [(n, generate_text_with_symbols(n), "en", None) for n in range(200, 240)]
    rows += [
        (n, generate_text_with_symbols(n), None, "tables") for n in range(240, 270)
    ]
    rows += [(n, generate_text(n, 100), "de", "news") for n in range(270, 330)]
    cases = [
        ("en", "news"),
        ("en", None),
        ("en", "rare"),
        (None, "rare"),
        ("xx", "rare"),
    ]
    rows += [
        (1_000 + n, generate_text_with_symbols(0), *group_key)
        for n, group_key in enumerate(cases)
    ]
    rejected = quality.evaluate_quality(corpus(at_scale, rows)).filter("NOT kept")
    expected = [(doc_id, ["symbols"]) for doc_id in (1_000, 1_002, 1_004)]
    assert_rows(rejected.select("key.doc_id", "broken_rules"), expected)


def test_merged_sketches_estimate_global_quartiles(spark):
    values = np.random.default_rng(0).lognormal(size=2_001)
    df = create_small_dataframe(
        spark, [(n % 7, x) for n, x in enumerate(values)], "peers int, x double"
    )
    sketches = quality.sketch(df, [quality.Rule("x", "x", 0)])
    actual = quality.estimate_quartiles(sketches, lit(True)).first()
    expected = np.quantile(values, [0.25, 0.75])
    assert [actual.lower, actual.upper] == pytest.approx(
        expected, rel=quality.RELATIVE_ERROR
    )


def test_verdicts_match_quality_labels(spark, shop_dirs):
    labels = pq.read_table(shop_dirs / "sf0.01/labels.parquet").to_pydict()
    is_clean = dict(zip(labels["doc_id"], labels["quality"]))
    verdicts = queries.quality_verdicts(spark, str(shop_dirs / "sf0.01")).filter(
        "n_words >= 50"
    )
    labelled = [row for row in verdicts.collect() if row.doc_id in is_clean]
    is_correct = [row.kept == is_clean[row.doc_id] for row in labelled]
    assert np.mean(is_correct) > 0.99


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows(
        queries.quality_verdicts(spark, write_corpus_dir(spark, tmp_path, [])), []
    )
