"""Tests for the hidden Markov model: brute-force sums over all state paths and held-out scores."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import hmm, queries
from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.lm_scoring import score_texts, train_markov_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    write_corpus_dir,
    split_lowercase_words,
    generate_text,
)
from tests.support import assert_rows

SEQUENCES = [[1, 3, 0], [2], [3, 3, 1, 2, 0], [0, 1, 2]]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    [len(seq) for seq in SEQUENCES]
)
ROWS = [*((n, generate_text(n, 80, "abC")) for n in range(40)), *EDGE_CASE_ROWS]


@pytest.fixture
def tables() -> hmm.Parameters:
    rng = np.random.default_rng(0)
    return hmm.Parameters(
        rng.random(3), rng.random((3, 3)), rng.random((4, 3))
    ).normalised(0)


def path_probabilities(
    params: hmm.Parameters, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: params.initial[path[0]]
        * np.prod(params.transitions[path[:-1], path[1:]])
        * np.prod(params.emissions[symbols, path])
        for path in product(range(3), repeat=len(symbols))
    }


def reference_tokens(text: str | None) -> list[str | None]:
    return [*split_lowercase_words(text), None]


def unigram_scores(train_rows: list[tuple], text: str | None) -> tuple:
    counts = Counter(token for row in train_rows for token in reference_tokens(row[1]))
    total = counts.total() + 0.5 * (len(counts) + 1)
    tokens = reference_tokens(text)
    score = math.fsum(math.log10((counts[token] + 0.5) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), counts.total(), score


def test_likelihoods_match_sum_over_all_paths(tables):
    expected = [
        math.log10(sum(path_probabilities(tables, seq).values())) for seq in SEQUENCES
    ]
    assert hmm.log10_likelihoods(tables, *FLATTENED_SEQUENCES) == pytest.approx(
        expected
    )


def test_expected_counts_match_weighted_sum_over_all_paths(tables):
    expected = hmm.Parameters(*map(np.zeros_like, tables))
    for symbols in SEQUENCES:
        paths = path_probabilities(tables, symbols)
        for path, probability in paths.items():
            weight = probability / sum(paths.values())
            expected.initial[path[0]] += weight
            np.add.at(expected.transitions, (path[:-1], path[1:]), weight)
            np.add.at(expected.emissions, (symbols, path), weight)
    assert np.allclose(
        hmm.compute_expected_counts(tables, *FLATTENED_SEQUENCES).stacked(),
        expected.stacked(),
    )


def test_em_iterations_never_decrease_likelihood(tables):
    log_likelihoods = []
    for _ in range(6):
        log_likelihoods.append(
            hmm.log10_likelihoods(tables, *FLATTENED_SEQUENCES).sum()
        )
        tables = hmm.compute_expected_counts(tables, *FLATTENED_SEQUENCES).normalised(0)
    assert log_likelihoods == sorted(log_likelihoods)


def test_base_scores_match_brute_force(spark, tmp_path):
    def is_held_out(row: tuple) -> bool:
        return row[0] is not None and zlib.crc32(b"%d" % row[0]) % 5 == 1

    train_rows = [row for row in ROWS if not is_held_out(row)]
    scores = queries.language_model_scores(
        spark, write_corpus_dir(spark, tmp_path, ROWS)
    )
    expected = [
        (row[0], is_held_out(row), *unigram_scores(train_rows, row[1])) for row in ROWS
    ]
    assert_rows(scores.drop("score"), expected)
    assert all(-math.inf < row.score < 0 for row in scores.collect())


def test_scores_with_vocabulary_join_match_reference_forward_algorithm(at_scale):
    train_rows, eval_rows = ROWS[:30], ROWS[25:43]
    model = train_markov_model(
        corpus(at_scale, train_rows), iterations=1, frequent_share=0.002
    )
    counts = Counter(
        word for row in train_rows for word in split_lowercase_words(row[1])
    )
    entries, _, _ = model.lexicon.entries(pa.array([" ".join(counts)]))
    token_symbol_pairs = zip([*counts, None], model.lexicon.symbols[entries])
    symbols = {token: symbol for token, symbol in token_symbol_pairs if symbol != 1}
    rare_total = 0.5 + sum(n + 0.5 for word, n in counts.items() if word not in symbols)
    assert len(symbols) > 10 and model.other_words.count() > 100

    def reference_score(text: str | None) -> float:
        log_likelihood = 0.0
        state_probs = model.tables.initial
        for token in reference_tokens(text):
            token_prob = 1 if token in symbols else (counts[token] + 0.5) / rare_total
            state_probs = (
                state_probs * model.tables.emissions[symbols.get(token, 1)] * token_prob
            )
            log_likelihood += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.tables.transitions
        return log_likelihood

    expected = [
        (row[0], *unigram_scores(train_rows, row[1]), reference_score(row[1]))
        for row in eval_rows
    ]
    assert_rows(
        score_texts(corpus(at_scale, eval_rows), model),
        [r[:3] + r[4:] for r in expected],
    )


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(spark, shop_dirs):
    scores = queries.language_model_scores(spark, str(shop_dirs / "sf0.01")).filter(
        "held_out"
    )
    gain_per_token = scores.agg(
        F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    ).first()[0]
    assert gain_per_token > 0.2


@pytest.mark.parametrize("rows", [[], [(3, "only held out")]])
def test_handles_empty_training_set(spark, tmp_path, rows):
    scores = queries.language_model_scores(
        spark, write_corpus_dir(spark, tmp_path, rows)
    )
    assert_rows(scores, [(3, True, 4, 0, 0, 0.0, 4 * math.log10(0.5))] * len(rows))
