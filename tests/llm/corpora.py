"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sources.workspace import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "key row node root line lines words word tokens template hash start peers removed kept score "
    "n_tokens n_words token_ids window data trigram rules origin range item_id"
).split() + ["a.b c"]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_word(text: str, position: int, word: str) -> str:
    words = text.split(" ")
    words[position] = word
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))


EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\x0b\x0c\n"),
    (9_004, generate_text(9_004, 30_000)),
    (9_005, "Ünï çödé 漢字 🙂🙂 İı ſ K non breaking space\x1cand\x85more \x00 nul"),
    (9_006, generate_text(9_006, 60)),
    (9_006, generate_text(9_006, 60)),
    (9_007, generate_text(9_007, 60)),
    (9_007, generate_text(9_008, 70)),
    (None, generate_text(9_009, 60)),
    (None, None, None, None),
    (9_010, generate_text(9_010, 60), None, None),
]


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (id, text[, lang[, source]]) rows, adding CLASHING_NAMES."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    docs = create_small_dataframe(spark, full_rows, SCHEMA).repartition(3)
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def write_corpus_dir(
    spark: SparkSession,
    path,
    rows: Iterable[Sequence],
    benchmark_items: Iterable[Sequence] = (),
) -> str:
    corpus(spark, rows).write.parquet(f"{path}/documents.parquet")
    benchmark = create_small_dataframe(
        spark, benchmark_items, "item_id long, text string"
    )
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
