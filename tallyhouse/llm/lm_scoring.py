"""Score texts with a hidden Markov language model trained on a full corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS)
token. Hidden states emit EOS, the most frequent words, or a rare-word class. Within that class, a
word's probability is proportional to its smoothed corpus count. The model therefore covers the full
vocabulary plus one unknown word while its parameter matrices stay small. Words are identified by
64-bit hashes.

Counts of frequent words are shipped to the tasks, which removes all hot keys from the join. The
rest of the vocabulary grows with the corpus, so it stays in a table joined to the remaining tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    length,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.llm import hmm
from tallyhouse.llm.batches import (
    Columns,
    pack_binaries,
    lengths_to_offsets,
    unpack_binaries,
    map_batches,
    map_partitions,
    sum_segments,
)
from tallyhouse.llm.corpus import doc_id, scratch_tables, sanitized_text
from tallyhouse.llm.hashing import hash_words
from tallyhouse.sources.workspace import materialize

_END, _RARE = 0, 1
_SYMBOL_DTYPE = np.uint16
_MIN_SYMBOL_COUNT = 5
_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of frequent words with their `counts` and `symbols`, plus corpus totals.

    `counts` and `symbols` have two trailing entries: one for out-of-lexicon words and one for EOS.
    """

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    n_tokens: int
    n_distinct: int

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's lexicon index, per-text offsets, and out-of-lexicon token hashes."""
        hashes, codes, offsets = hash_words(texts)
        hashes = hashes.view(np.int64)
        other_id = len(self.words)
        positions = np.searchsorted(self.words, hashes)
        token_ids = np.where(
            np.append(self.words, 0)[positions] == hashes, positions, other_id
        )[codes]
        ids_with_eos = np.insert(token_ids, offsets[1:], other_id + 1)
        return (
            ids_with_eos,
            offsets + np.arange(len(offsets)),
            hashes[codes[token_ids == other_id]],
        )

    def symbol_counts(self) -> np.ndarray:
        counts = np.bincount(self.symbols, self.counts)
        counts[_RARE] += self.n_tokens - counts.sum()
        return counts

    def smoothed_totals(self) -> tuple[float, float]:
        """Return add-0.5 smoothed totals for all tokens and for rare words, including unknown."""
        total = self.n_tokens + 0.5 * (self.n_distinct + 1)
        non_rare_counts = self.counts[(self.symbols != _RARE) & (self.counts > 0)]
        return total, total - (non_rare_counts + 0.5).sum()


@dataclass(frozen=True)
class MarkovLanguageModel:
    """A trained HMM language model. `other_words` holds `word` and `n` for out-of-lexicon words."""

    lexicon: Lexicon
    other_words: DataFrame
    tables: hmm.Parameters


def train_markov_model(
    docs: DataFrame,
    *,
    states: int = 8,
    iterations: int = 4,
    emitted_words: int = 1 << 14,
    frequent_share: float = 2.0**-22,
    seed: int = 0,
) -> MarkovLanguageModel:
    """Count all tokens in `docs` and run `iterations` Baum-Welch passes over all texts in full.

    Words with a relative frequency above `frequent_share` are shipped to the tasks, so there are
    fewer than `1 / frequent_share` of them. Every row is counted, including duplicates, and null
    text is treated as empty. If `docs` has no rows, the model treats every token as unknown.
    """
    if emitted_words + _RARE > np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError(f"{emitted_words} words do not fit into 16-bit symbols")
    texts = docs.select(sanitized_text())
    with scratch_tables(docs.sparkSession) as write_scratch:
        partial_counts = map_batches(texts, _count_tokens, "word long, n long")
        counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        lexicon, other_words = _split_vocabulary(counts, frequent_share, emitted_words)

        # Sort by length: batched processing is fastest when sequences have similar lengths.
        encoded = map_batches(
            texts, partial(_encode_symbols, lexicon), "symbols binary"
        )
        sequences = write_scratch(encoded.sortWithinPartitions(length("symbols")))
        tables = _init_parameters(lexicon.symbol_counts(), states, seed)
        for _ in range(iterations if lexicon.n_tokens else 0):
            tables = _sum_expected_counts(sequences, tables).normalised(_PSEUDO_COUNT)
    return MarkovLanguageModel(lexicon, other_words, tables)


def score_texts(docs: DataFrame, model: MarkovLanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score`.

    `score` is the exact log10 probability of the whole text under the model. `base_score` is the
    same under a unigram baseline with add-0.5 smoothing and one unknown word.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty text is scored as a single EOS token, and scaling prevents underflow on long texts. Other
    columns are ignored.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    score_batch = partial(_score, model.lexicon, model.tables)
    with scratch_tables(docs.sparkSession) as write_scratch:
        texts = docs.select(doc_id(), sanitized_text()).sortWithinPartitions(
            octet_length("text")
        )
        scored = map_batches(texts, score_batch, f"{schema}, others array<long>")
        scored = write_scratch(scored.withColumn("row", monotonically_increasing_id()))
        # Out-of-lexicon words were scored as unknown (count 0.5). Correct those seen in training.
        corrections = (
            scored.select("row", explode("others").alias("word"))
            .join(model.other_words, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(2 * col("n") + 1)).alias("gain"),
            )
        )
        return materialize(
            scored.join(corrections, "row", "left").select(
                "doc_id",
                "n_tokens",
                (col("n_known") + coalesce_zero("n_found")).alias("n_known"),
                *(
                    (col(name) + coalesce_zero("gain")).alias(name)
                    for name in ("base_score", "score")
                ),
            )
        )


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    """Count the batch's tokens by word hash, representing EOS as a null word."""
    hashes, codes, _ = hash_words(batch["text"])
    return {
        "word": pa.concat_arrays(
            [pa.array(hashes.view(np.int64)), pa.nulls(1, pa.int64())]
        ),
        "n": np.append(np.bincount(codes), batch.num_rows),
    }


def _split_vocabulary(
    counts: DataFrame, frequent_share: float, emitted_words: int
) -> tuple[Lexicon, DataFrame]:
    eos_count = when(isnull("word"), col("n"))
    totals = counts.agg(
        coalesce_zero(F.sum("n")), count("*"), coalesce_zero(F.sum(eos_count))
    )
    n_tokens, n_distinct, n_eos = totals.first()
    words = counts.filter("word IS NOT NULL")
    is_frequent = col("n") > frequent_share * n_tokens
    sort_keys = [("n", "descending"), ("word", "ascending")]
    frequent_words = words.filter(is_frequent).toArrow().sort_by(sort_keys)

    word_counts = frequent_words["n"].to_numpy()
    n_emitted = np.count_nonzero(word_counts[:emitted_words] >= _MIN_SYMBOL_COUNT)
    symbols = np.full(len(frequent_words) + 2, _RARE, _SYMBOL_DTYPE)
    symbols[:n_emitted], symbols[-1] = _RARE + 1 + np.arange(n_emitted), _END
    all_counts = np.append(word_counts, [0, n_eos])
    hashes = frequent_words["word"].to_numpy()
    order = np.append(np.argsort(hashes), [-2, -1])
    lexicon = Lexicon(
        np.sort(hashes), all_counts[order], symbols[order], n_tokens, n_distinct
    )
    return lexicon, words.filter(~is_frequent)


def _encode_symbols(lexicon: Lexicon, batch: pa.RecordBatch) -> Columns:
    token_ids, offsets, _ = lexicon.entries(batch["text"])
    return {"symbols": pack_binaries(lexicon.symbols[token_ids], offsets)}


def _init_parameters(
    symbol_counts: np.ndarray, n_states: int, seed: int
) -> hmm.Parameters:
    """Initialize sticky transitions and unigram emissions with random noise to break symmetry."""
    noise = np.random.default_rng(seed).lognormal(0, 1, (len(symbol_counts), n_states))
    self_transitions = np.eye(n_states) * n_states
    counts = hmm.Parameters(
        np.ones(n_states), self_transitions, symbol_counts[:, None] * noise
    )
    return counts.normalised(_PSEUDO_COUNT)


def _sum_expected_counts(
    sequences: DataFrame, tables: hmm.Parameters
) -> hmm.Parameters:
    """Sum expected counts within each partition, then aggregate across partitions."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros_like(tables.stacked())
        for batch in batches:
            total += hmm.compute_expected_counts(
                tables, *unpack_binaries(batch["symbols"], _SYMBOL_DTYPE)
            ).stacked()
        yield {"entry": np.arange(len(total)), **dict(zip(state_cols, total.T))}

    state_cols = [f"state{i}" for i in range(len(tables.initial))]
    schema = ", ".join(["entry int", *(f"{name} double" for name in state_cols)])
    totals = (
        map_partitions(sequences, aggregate_partition, schema)
        .groupBy("entry")
        .sum(*state_cols)
        .toArrow()
    )
    return hmm.Parameters.unstacked(
        np.column_stack(totals.sort_by("entry").columns[1:])
    )


def _score(lexicon: Lexicon, tables: hmm.Parameters, batch: pa.RecordBatch) -> Columns:
    token_ids, offsets, other_hashes = lexicon.entries(batch["text"])
    total, rare_total = lexicon.smoothed_totals()
    unigram_log_probs = np.log10((lexicon.counts + 0.5) / total)
    in_class_log_probs = np.where(
        lexicon.symbols == _RARE, np.log10((lexicon.counts + 0.5) / rare_total), 0
    )
    hmm_log_likelihoods = hmm.log10_likelihoods(
        tables, lexicon.symbols[token_ids], offsets
    )
    other_offsets = lengths_to_offsets(
        sum_segments(token_ids == len(lexicon.words), offsets)
    )
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": sum_segments((lexicon.counts > 0)[token_ids], offsets),
        "base_score": sum_segments(unigram_log_probs[token_ids], offsets),
        "score": hmm_log_likelihoods
        + sum_segments(in_class_log_probs[token_ids], offsets),
        "others": pa.ListArray.from_arrays(other_offsets, other_hashes),
    }
