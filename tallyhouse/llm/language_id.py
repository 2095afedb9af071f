"""Language identification with a byte-level bidirectional GRU.

Each text is split into non-overlapping byte windows, which are processed in batches. The network
predicts probabilities at each position from the left and right context within its window. These
are mean-pooled over all positions to give the document's probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tallyhouse.llm import gru
from tallyhouse.llm.batches import (
    Columns,
    lengths_to_offsets,
    flatten_bytes,
    map_batches,
    positions_in_segments,
    sum_segments,
)
from tallyhouse.llm.corpus import doc_id, scratch_tables, sanitized_text
from tallyhouse.operators.joins import skew_join

UNDETERMINED = "und"
WINDOW_BYTES = 64

# Sized to keep the network's working set in the CPU cache.
_WINDOWS_PER_BATCH = 1_024


@dataclass(frozen=True)
class LanguageModel:
    """A classifier and its languages in label order. `network` is None if none were learned."""

    languages: tuple[str, ...]
    network: gru.Network | None


def train_language_model(
    labeled_docs: DataFrame,
    *,
    max_windows: int = 20_000,
    hidden: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, skipping rows with a null `lang` or no text.

    Training uses at most `max_windows` distinct windows, sampled by hash from anywhere in the texts
    and balanced across languages. Row order, duplicate windows and other columns are ignored.
    The defaults suit up to about ten languages; increase `hidden` and `steps` for more.
    """
    sample = _sample_windows(labeled_docs, max_windows, seed)
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _ = _split_byte_windows(sample["window"].combine_chunks())
    network = gru.fit(windows, labels, hidden=hidden, steps=steps, seed=seed)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning `doc_id`, `lang_pred` and `score`.

    `score` is the predicted language's mean probability over the whole text. The result is `und`
    with score 0 if the text is null or has no letters, or if the model has no languages. Ties are
    broken alphabetically. Each input row produces one output row, including duplicates and rows
    with a null id. Only the `text` column affects predictions.
    """
    if model.network is None:
        default_columns = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        return docs.select(doc_id()).withColumns(default_columns)

    def predict(batch: pa.RecordBatch) -> Columns:
        probabilities = _pooled_probabilities(model.network, batch["text"])
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        labels = np.where(
            has_letter, probabilities.argmax(axis=1), len(model.languages)
        )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(labels),
            "score": probabilities.max(axis=1).round(5) * has_letter,
        }

    texts = docs.select(doc_id(), sanitized_text())
    flagged_texts = texts.withColumn("has_letter", col("text").rlike(r"\p{L}"))
    return map_batches(
        flagged_texts, predict, "doc_id long, lang_pred string, score double"
    )


def _sample_windows(labeled_docs: DataFrame, max_windows: int, seed: int) -> pa.Table:
    """Take a stratified sample of the windows with the lowest estimated hash rank per language."""
    df = labeled_docs.select(
        col("lang").cast("string"), sanitized_text().cast("binary").alias("data")
    )
    df = df.filter(col("lang").isNotNull() & (length("data") > 0))
    n_windows = ceil(length("data") / WINDOW_BYTES)
    starts = sequence(lit(1), length("data"), lit(WINDOW_BYTES))
    windows = df.withColumn("start", explode(starts)).select(
        "lang", substring("data", "start", WINDOW_BYTES).alias("window")
    )
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "window"), 11) / 2.0**53
    with scratch_tables(labeled_docs.sparkSession) as write_scratch:
        window_counts = write_scratch(
            df.groupBy("lang").agg(F.sum(n_windows).alias("n_windows"))
        )
        ranked = skew_join(windows, window_counts, "lang", spread_by="window").select(
            (uniform_hash * col("n_windows")).alias("rank"), "lang", "window"
        )
        candidates = ranked.filter(col("rank") < max_windows).distinct()
        return candidates.orderBy(*candidates.columns).limit(max_windows).toArrow()


def _split_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows and return them with per-text window offsets."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    n_windows = -(-lengths // WINDOW_BYTES)
    remaining_bytes = np.repeat(
        lengths, n_windows
    ) - WINDOW_BYTES * positions_in_segments(n_windows)
    windows = np.full((len(remaining_bytes), WINDOW_BYTES), gru.PAD, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return windows.T, lengths_to_offsets(n_windows)


def _pooled_probabilities(network: gru.Network, texts: pa.Array) -> np.ndarray:
    windows, offsets = _split_byte_windows(texts)
    window_sums = np.empty((windows.shape[1], network.outputs.shape[1]))
    for start in range(0, len(window_sums), _WINDOWS_PER_BATCH):
        batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
        symbols = np.ascontiguousarray(windows[:, batch_slice], np.intp)
        window_sums[batch_slice] = (
            gru.predict_position_probabilities(network, symbols).sum(axis=1).T
        )
    text_sums = sum_segments(window_sums, offsets)
    return text_sums / np.maximum(text_sums.sum(axis=1, keepdims=True), 1)
