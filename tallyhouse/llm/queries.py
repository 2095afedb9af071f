"""Queries that run the corpus operators on a data directory's `documents` table with presets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from tallyhouse.functions.columns import coalesce_false, coalesce_zero
from tallyhouse.llm import bpe
from tallyhouse.llm.corpus import document_key, read_table
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language_id import identify_languages, train_language_model
from tallyhouse.llm.lm_scoring import score_texts, train_markov_model
from tallyhouse.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.secret_scan import BASE_RULES, find_secrets
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.training_order import write_training_order
from tallyhouse.llm.vocabularies import (
    COUNTING_VOCABULARY,
    ENCODING_VOCABULARY,
    vocabulary_path,
)

CONTEXT_LIMIT = 512


def _in_fold(fold: int, of: int) -> Column:
    """Flag documents in the held-out fold by a hash of `doc_id`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by four-word shingles and mark each group's smallest id as kept."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    doc_id = col("key.doc_id")
    root_id = col("root.doc_id")
    is_kept = doc_id.eqNullSafe(root_id).alias("kept")
    return groups.select(doc_id, "n_shingles", root_id.alias("component_id"), is_kept)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its peer group's thresholds."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_table(spark, data_dir))
    return evaluated.select(
        "key.doc_id", *metric_cols, "base_failed", "kept", "broken_rules"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 512-token context limit."""
    path = vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    over_limit = (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    counts = count_tokens(read_table(spark, data_dir), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    path = vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    return bpe.encode(read_table(spark, data_dir), path, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the `benchmark` items found in each document and whether any use different values."""
    docs = read_table(spark, data_dir)
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    matches_by_doc = matches.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.sum("n_tokens").alias("n_matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return (
        docs.select(document_key())
        .join(matches_by_doc, "key", "left")
        .select(
            "key.doc_id",
            isnotnull("item_ids").alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce_zero("n_matched_tokens").alias("n_matched_tokens"),
            coalesce_false("reparameterised").alias("reparameterised"),
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, spans for all rules."""
    docs = read_table(spark, data_dir)
    span = struct("start", "rule", concat_ws(":", "kind", "start", "end").alias("text"))
    spans_by_doc = (
        find_secrets(docs)
        .groupBy("key")
        .agg(sort_array(collect_list(span)).alias("found"))
    )

    def filter_spans(*rule_ids: int) -> Column:
        return F.filter("found", lambda x: x["rule"].isin(*rule_ids))

    counts = (
        coalesce_zero(array_size(filter_spans(rule_id)))
        .cast("long")
        .alias(f"n_{rule.kind}")
        for rule_id, rule in enumerate(BASE_RULES)
    )
    base_spans = concat_ws(",", filter_spans(*range(len(BASE_RULES)))["text"])
    all_spans = concat_ws(",", "found.text").alias("spans")
    return (
        docs.select(document_key())
        .join(spans_by_doc, "key", "left")
        .select(
            "key.doc_id", *counts, sha2(base_spans, 256).alias("base_sha256"), all_spans
        )
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as shuffled token shards and return the index of sequence locations."""
    path = vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    return write_training_order(read_table(spark, data_dir), path, out_dir)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of them from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, of=5)
    model = train_markov_model(docs.filter(~held_out))
    train_tokens = lit(model.lexicon.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
