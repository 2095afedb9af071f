"""Tests for detecting benchmark items, verbatim or with substituted values, on synthetic questions."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tests.llm.corpora import EDGE_CASE_ROWS, write_corpus_dir, generate_text
from tests.support import assert_rows

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} every morning and {1} walks {3} {4} every evening. "
    "How many more {4} does {5} walk than {6} in total?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Maria", "Tom", 12, 7, "miles", "Maria", "Tom"
)
PASSAGE = generate_text(1, 60)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (2, PASSAGE),
    (3, "Name the largest moon of Saturn."),
    (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"),
    (5, None),
    (6, ""),
    (None, generate_text(7, 20)),
]


def embed_in_filler_text(text: str) -> str:
    return f"{generate_text(8, 30)}\n{text} {generate_text(9, 30)}"


# Each case is (text, expected item ids, expected matched token count, whether values were changed).
CASES = [
    (embed_in_filler_text(BENCHMARK_QUESTION), [1], 24, False),
    (BENCHMARK_QUESTION.upper().replace(" ", " ,\n"), [1], 24, False),
    (
        QUESTION_TEMPLATE.format(
            "Zoë", "Ahmed", "1,500.5", "three", "km", "Zoë", "Ahmed"
        ),
        [1],
        24,
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Tom", "Maria", 7, 12, "miles", "Tom", "Maria"),
        [1],
        24,
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Zoë", "Ahmed", 5, 3, "km", "Lena", "Igor"),
        None,
        0,
        False,
    ),
    (
        QUESTION_TEMPLATE.format("Zoë", "Ahmed", "Far", "Near", "km", "Zoë", "Ahmed")[
            :70
        ],
        None,
        0,
        False,
    ),
    (embed_in_filler_text(" ".join(PASSAGE.split()[20:33])), [2], 13, False),
    (embed_in_filler_text(" ".join(PASSAGE.split()[20:32])), None, 0, False),
    (
        PASSAGE.replace(" ", " inserted ", 1) + " " + BENCHMARK_QUESTION * 3,
        [1, 2],
        59 + 24,
        False,
    ),
    (f"{EDGE_CASE_ROWS[3][1]} {PASSAGE}", [2], 60, False),
    (embed_in_filler_text("Name the largest moon of Neptune!"), [3], 6, True),
    (embed_in_filler_text(" ".join(map(str, range(100)))), [4], 15, False),
    (embed_in_filler_text(" ".join(map(str, range(100, 200)))), None, 0, False),
    (generate_text(7, 20), [], 20, False),
]


def test_matches_items_by_template_with_consistent_slot_values(at_scale, tmp_path):
    rows = [(n, case[0]) for n, case in enumerate(CASES)] + [
        (0, CASES[0][0]),
        (None, BENCHMARK_QUESTION),
    ]
    expected = [
        (n, ids is not None, ids or [], *rest)
        for n, (_, ids, *rest) in enumerate(CASES)
    ]
    expected += [expected[0], (None, True, [1], 24, False)]
    expected += [(row[0], False, [], 0, False) for row in EDGE_CASE_ROWS]
    data_dir = write_corpus_dir(
        at_scale, tmp_path, [*rows, *EDGE_CASE_ROWS], BENCHMARK_ITEMS
    )
    assert_rows(queries.benchmark_overlaps(at_scale, data_dir), expected)


def test_detects_verbatim_copies_of_items_with_mostly_numbers_or_names(spark, tmp_path):
    median_question = (
        "Find the median of 12, 15, 18, 21, 24, 27, 30, 33, 36, 39, 42, 45"
    )
    items = [
        (1, median_question),
        (2, "Sort Oslo, Lima, Bern, Riga, Doha, Rome by size"),
        (3, "17 + 25?"),
    ]
    cases = [
        (median_question, [1], 16),
        (median_question.title(), [1], 16),
        (items[1][1], [2], 9),
        (items[2][1], [3], 2),
        ("Find the median of " + ", ".join(map(str, range(50, 62))), [], 0),
        ("Rank Anna, Ben, Carl, Dora, Emil, Finn by size", [], 0),
    ]
    rows = [(n, embed_in_filler_text(case[0])) for n, case in enumerate(cases)]
    expected = [
        (n, bool(ids), ids, n_matched, False)
        for n, (_, ids, n_matched) in enumerate(cases)
    ]
    data_dir = write_corpus_dir(spark, tmp_path, rows, items)
    assert_rows(queries.benchmark_overlaps(spark, data_dir), expected)


def test_flags_documents_sharing_a_13_gram_with_a_benchmark_item(spark, shop_dirs):
    def extract_ngrams(text: str) -> set[tuple]:
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        return set(zip(*(words[offset:] for offset in range(13))))

    data_dir = shop_dirs / "sf0.01"
    items = pq.read_table(data_dir / "benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], bool(extract_ngrams(doc["text"]) & benchmark_ngrams))
        for doc in docs
    ]
    actual = queries.benchmark_overlaps(spark, str(data_dir))
    assert_rows(actual.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, BENCHMARK_QUESTION)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, tmp_path, rows, items):
    actual = queries.benchmark_overlaps(
        spark, write_corpus_dir(spark, tmp_path, rows, items)
    )
    assert_rows(actual, [(1, False, [], 0, False)] * len(rows))
