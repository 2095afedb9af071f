"""Tests for language identification: GRU gradients and accuracy on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import gru, queries
from tallyhouse.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, write_corpus_dir, generate_text
from tests.support import assert_rows, collect_sorted_rows

ALPHABETS = {"aa": "abcdefghijklmnop", "zz": "klmnopqrstuvwxyzäö"}
LABELS = ["aa"] * 30 + ["zz"] * 3
LABELLED_ROWS = [
    (n, generate_text(n, 40, ALPHABETS[lang]), lang) for n, lang in enumerate(LABELS)
]


@pytest.fixture(scope="module")
def model(spark):
    unlabelled = [(row[0], row[1], None) for row in EDGE_CASE_ROWS]
    return train_language_model(
        corpus(spark, [*LABELLED_ROWS, *unlabelled, (5, None, "xx")]), steps=40
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(3.0 * param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(5, size=(7, 6))
    labels = rng.integers(3, size=6)
    windows[4:, 2] = gru.PAD

    def loss(perturbed: gru.Network) -> float:
        true_label_probs = gru.predict_position_probabilities(perturbed, windows)[
            labels, :, np.arange(6)
        ].T
        return -np.log(true_label_probs[windows != gru.PAD]).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        weights = getattr(network, name)
        plus, minus = (
            network._replace(**{name: weights + delta}) for delta in (step, -step)
        )
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(2, 8, np.random.default_rng(0))
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    unpadded = gru.predict_position_probabilities(network, windows)
    padded = gru.predict_position_probabilities(
        network, np.vstack([windows, np.full((5, 3), gru.PAD)])
    )
    assert len(set(unpadded[0, 1])) == 3
    assert np.allclose(padded[:, :3], unpadded) and not padded[:, 3:].any()


def test_identifies_language_of_held_out_documents(spark, shop_dirs):
    ground_truth = pq.read_table(shop_dirs / "sf0.01/documents.parquet").to_pydict()
    languages = dict(zip(ground_truth["doc_id"], ground_truth["lang"]))
    rows = queries.document_languages(spark, str(shop_dirs / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_prediction_uses_full_text(spark, model):
    mixed_text = (
        generate_text(1, 500, ALPHABETS["aa"])
        + " "
        + generate_text(2, 1_500, ALPHABETS["zz"])
    )
    [(_, language, score)] = collect_sorted_rows(
        identify_languages(corpus(spark, [(1, mixed_text, "aa")]), model)
    )
    assert language == "zz" and score == pytest.approx(0.75, abs=0.08)


def test_handles_edge_case_rows(spark, model):
    rows = collect_sorted_rows(
        identify_languages(corpus(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15!")]), model)
    )
    assert model.languages == ("aa", "zz") and len(rows) == len(EDGE_CASE_ROWS) + 1
    assert [row for row in rows if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (1, 9_001, 9_002, 9_003, None)
    ]
    assert all(0.5 <= score <= 1 for _, language, score in rows if language != "und")


def test_training_sample_is_balanced_and_independent_of_row_order(spark):
    original_model, reordered_model = (
        train_language_model(corpus(spark, rows), max_windows=12, steps=3)
        for rows in (LABELLED_ROWS, LABELLED_ROWS[::-1])
    )
    assert original_model.languages == ("aa", "zz")
    assert all(map(np.array_equal, original_model.network, reordered_model.network))


@pytest.mark.parametrize("rows", [[], [(1, "no label at all", None)]])
def test_language_is_undetermined_without_training_labels(spark, tmp_path, rows):
    actual = queries.document_languages(spark, write_corpus_dir(spark, tmp_path, rows))
    assert_rows(actual, [(1, False, "und", 0.0)] * len(rows))
