"""Quality filtering with adaptive thresholds per language and source.

Typical values vary: German words are longer than English ones, and forums are more repetitive than
encyclopedias. Each metric's distribution is therefore sketched per language and source, and a
document is rejected if it falls far outside the interquartile range (IQR) of its peer group.

The sketch is a histogram over logarithmic buckets (Masson et al., "DDSketch", 2019). It has a fixed
relative error and a bounded size, and sketches merge by summing counts, so merge order does not
matter. The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    expr,
    flatten,
    greatest,
    length,
    lit,
    log,
    map_from_entries,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import matching_labels, named
from tallyhouse.llm.corpus import (
    WHITE_SPACE,
    Materializer,
    document_key,
    let,
    scratch_tables,
    sanitized_text,
    words,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values, including zero, are clamped to this value before bucketing.
_MIN_SKETCH_VALUE = 1e-6


@dataclass(frozen=True)
class Rule:
    """An outlier check on `measure`, a SQL expression over the `compute_text_metrics` columns.

    Unusually high values fail, as do unusually low ones if `also_low` is set. Most texts have no
    symbols or duplicate lines, making both quartiles 0. `least_spread` sets a floor on the IQR so
    that a single symbol does not count as an outlier.
    """

    name: str
    measure: str
    least_spread: float
    also_low: bool = False


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", 0.5, also_low=True),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.03),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.15),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.12),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    iqr_multiplier: float = 3.0,
    min_peers: int = 30,
) -> DataFrame:
    """Return the `compute_text_metrics` columns, `broken_rules` and a `kept` flag for each row.

    A rule fails when its metric is more than `iqr_multiplier` IQRs beyond the quartiles of the
    row's peers: rows with the same language and source that pass the base rules. With fewer than
    `min_peers` peers, this falls back to the language-level sketch, then the corpus-level sketch,
    and finally to no threshold. A value equal to a threshold passes.

    A null language or source is treated as a regular value. Null or empty texts fail the base
    rules, and long texts are not truncated. Duplicate rows and rows with a null id are counted and
    returned like any others. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as store:
        metrics = materialize(compute_text_metrics(docs))
        sketches = store(sketch(metrics.filter(~col("base_failed")), rules))
        thresholds = materialize(
            _compute_thresholds(sketches, rules, iqr_multiplier, min_peers, store)
        )
    violations = {rule.name: _is_outlier(rule) for rule in rules}
    evaluated = skew_join(metrics, thresholds, "peers", spread_by="key").select(
        *metrics.columns, matching_labels(violations).alias("broken_rules")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, **threshold_options
) -> DataFrame:
    """Keep the rows that pass `evaluate_quality`, with all their columns."""
    rejected = evaluate_quality(docs, rules, **threshold_options).filter(~col("kept"))
    rows = docs.select(document_key(), _peer_group_key(), struct("*").alias("row"))
    return rows.join(
        rejected.select("key", "peers"), ["key", "peers"], "left_anti"
    ).select("row.*")


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's `key`, `peers`, text metrics and `base_failed` flag.

    `n_words` and `word_chars` count words and their code points, and `n_symbols` counts the
    characters `#*$%&|<>`. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate
    an earlier line. `n_repeat_words` counts words covered by a repeated word trigram. The base
    rules require at least `MIN_WORDS` words, of which at most `MAX_REPEAT_PERCENT` are repeated.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    tokenized = docs.select(
        document_key(), _peer_group_key(), sanitized_text()
    ).withColumns({"words": words(text), "lines": lines})
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _repeated_words),
        "n_lines": size("lines"),
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return tokenized.select(
        "key",
        "peers",
        *named({name: count.cast("long") for name, count in counts.items()}),
    ).withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)


def _peer_group_key() -> Column:
    fields = (col(name).cast("string").alias(name) for name in ("lang", "source"))
    return struct(*fields).alias("peers")


def _repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorts all trigrams by a short hash to find candidate duplicates, then sorts the candidates by
    text to rule out hash collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    def resolve_trigram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    hashed_trigrams = transform(sequence(lit(0), size(tokens) - 3), pack_hash_and_start)
    candidates = _filter_duplicate_items(
        hashed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_items(
        transform(array_distinct(candidates), resolve_trigram), lambda x: x["text"]
    )
    covered = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return when(size(tokens) > 3, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_duplicate_items(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items that share a key with another item; some may be returned twice.

    `key_fn` must extract the leading part of an item's sort order, so that equal keys are adjacent.
    """

    def find_adjacent_duplicates(ordered: Column) -> Column:
        indices = when(size(ordered) > 1, sequence(lit(1), size(ordered) - 1))
        duplicate_indices = F.filter(
            indices, lambda i: key_fn(ordered[i]) == key_fn(ordered[i - 1])
        )
        return flatten(transform(duplicate_indices, lambda i: F.slice(ordered, i, 2)))

    return coalesce(let(sort_array(items), find_adjacent_duplicates), array())


def sketch(metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build quantile sketches as rows of `peers`, `rule`, `bucket` and `n`. Sum `n` to merge."""
    values = create_map(
        *(part for r in rules for part in (lit(r.name), expr(r.measure)))
    )
    bucket = ceil(
        log(greatest("value", lit(_MIN_SKETCH_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        metrics.select("peers", explode(values).alias("rule", "value"))
        .groupBy("peers", "rule", bucket.alias("bucket"))
        .agg(F.count("value").alias("n"))
    )


def estimate_quartiles(sketches: DataFrame, scope: Column) -> DataFrame:
    """Merge sketches by `scope` and return `scope`, `rule`, `n`, `lower` (Q1) and `upper` (Q3)."""
    merged = sketches.groupBy(scope.alias("scope"), "rule", "bucket").agg(
        F.sum("n").alias("n")
    )
    window = Window.partitionBy("scope", "rule")
    cdf = try_divide(F.sum("n").over(window.orderBy("bucket")), F.sum("n").over(window))
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    return (
        merged.withColumn("share", cdf)
        .groupBy("scope", "rule")
        .agg(
            F.sum("n").alias("n"),
            F.min(when(col("share") >= 0.25, bucket_value)).alias("lower"),
            F.min(when(col("share") >= 0.75, bucket_value)).alias("upper"),
        )
    )


def _compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule],
    iqr_multiplier: float,
    min_peers: int,
    store: Materializer,
) -> DataFrame:
    """Return a `limits` map per peer group, from each rule to its `least` and `most` bounds."""
    scopes = {
        "own": col("peers"),
        "language": struct("peers.lang"),
        "corpus": lit(True),
    }
    groups = sketches.select("peers", "rule").distinct()
    for name, scope in scopes.items():
        estimates = estimate_quartiles(sketches, scope).filter(col("n") >= min_peers)
        estimates = store(
            estimates.select("scope", "rule", struct("lower", "upper").alias(name))
        )
        groups = groups.withColumn("scope", scope).join(
            estimates, ["scope", "rule"], "left"
        )

    quartiles = coalesce(*scopes)
    min_iqrs = create_map(
        *(lit(part) for r in rules for part in (r.name, r.least_spread))
    )
    margin = iqr_multiplier * greatest(
        quartiles["upper"] - quartiles["lower"], min_iqrs[col("rule")]
    )
    lower_bound = quartiles["lower"] - margin
    upper_bound = quartiles["upper"] + margin
    limits = struct(lower_bound.alias("least"), upper_bound.alias("most"))
    limits_by_rule = map_from_entries(collect_list(struct("rule", limits)))
    return groups.groupBy("peers").agg(limits_by_rule.alias("limits"))


def _is_outlier(rule: Rule) -> Column:
    value = expr(rule.measure)
    limits = col("limits")[rule.name]
    return (value > limits["most"]) | (lit(rule.also_low) & (value < limits["least"]))
