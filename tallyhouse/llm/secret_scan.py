"""Secret scanning with a trigram index, using only built-in DataFrame functions.

Each rule's regex is converted to a Boolean trigram query. A single pass builds the postings for all
trigrams in the queries, however many there are. Intersecting the postings gives each rule's
candidate documents, and its regex runs only on those. A rule with no required trigram falls back to
a full scan.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    collect_set,
    explode,
    explode_outer,
    is_valid_utf8,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sequence,
    size,
    split,
    substring,
    when,
)

from tallyhouse.functions.columns import matching_labels
from tallyhouse.llm.corpus import (
    select_keyed_texts,
    let,
    bloom_prefilter,
    scratch_tables,
)
from tallyhouse.llm.trigram_queries import (
    MATCH_ALL,
    TrigramQuery,
    regex_to_trigram_query,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. `pattern` is a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose capture `group` is shorter than
    `min_length` characters are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the documented formats of some widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"\b[a-z][a-z0-9+]{1,20}://[^\s:/@]+:[^\s:/@]{3,}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per matched span: `key`, `rule` (index in `rules`), `kind`, `start` and `end`.

    Offsets are zero-based, in code points, and `end` is exclusive. To avoid rebuilding the index,
    pass a stored `build_trigram_postings` result for the same documents as `postings`.

    Null or empty texts have no spans, and long texts are scanned in full. Spans from different
    rules may overlap or coincide. Duplicate rows count as one document, a null id is treated like
    any other id, and other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    queries = {
        rule_id: regex_to_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    candidate_dfs = []
    with scratch_tables(docs.sparkSession) as store:
        if indexed_queries:
            trigrams = sorted(
                set().union(*(query.trigrams() for query in indexed_queries.values()))
            )
            index = (
                build_trigram_postings(docs, trigrams) if postings is None else postings
            )
            candidates = store(
                _find_candidates(
                    index.filter(col("trigram").isin(trigrams)), indexed_queries
                )
            )
            candidate_dfs.append(
                bloom_prefilter(texts, candidates, "key").join(candidates, "key")
            )
        if full_scan_rule_ids := sorted(queries.keys() - indexed_queries.keys()):
            matching_rules = matching_labels(
                {i: col("text").rlike(rules[i].pattern) for i in full_scan_rule_ids}
            )
            candidate_dfs.append(texts.withColumn("rules", matching_rules))
        return materialize(_extract_spans(union_by_name(candidate_dfs), rules))


def build_trigram_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index from `trigram` (three bytes of lowercased text) to document `key`."""
    # Bind the key once so it is not recomputed at every position.
    key = let(col("key"), lambda bound: bound).alias("key")
    lowercased = select_keyed_texts(docs).select(
        key, lower("text").cast("binary").alias("data")
    )
    starts = when(length("data") >= 3, sequence(lit(1), length("data") - 2))
    trigram = substring("data", "start", 3).cast("string").alias("trigram")
    postings = lowercased.withColumn("start", explode(starts)).select(trigram, "key")
    trigram_filter = (
        is_valid_utf8("trigram")
        if trigrams is None
        else col("trigram").isin(list(trigrams))
    )
    return postings.filter(trigram_filter).distinct()


def _find_candidates(
    postings: DataFrame, queries: Mapping[int, TrigramQuery]
) -> DataFrame:
    """Return the documents that satisfy at least one trigram query, with the matching `rules`."""
    doc_trigrams = postings.groupBy("key").agg(collect_set("trigram").alias("trigrams"))
    rules = matching_labels(
        {rule_id: _is_satisfied(query) for rule_id, query in queries.items()}
    )
    return doc_trigrams.select("key", rules.alias("rules")).filter(size("rules") > 0)


def _is_satisfied(query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return array_contains("trigrams", query)
    combine = operator.and_ if query.needs_all else operator.or_
    return reduce(combine, map(_is_satisfied, query.parts))


def _extract_spans(candidates: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Extract match spans, computing end offsets as a running sum of gap and match lengths."""

    def get_rule_field(field: str) -> Column:
        return lit([getattr(rule, field) for rule in rules])[col("rule")]

    pattern = get_rule_field("pattern")
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, get_rule_field("group")).alias("value"),
    )
    matches = (
        candidates.withColumn("rule", explode_outer("rules"))
        .filter(regexp_like("text", pattern))
        .select("key", "rule", posexplode(segments).alias("number", "piece"))
        .select(
            "key",
            "rule",
            "number",
            *(
                length(f"piece.{part}").alias(part)
                for part in ("gap", "match", "value")
            ),
        )
        .distinct()
    )
    running_window = Window.partitionBy("key", "rule").orderBy("number")
    spans = matches.withColumn(
        "end", F.sum(col("gap") + col("match")).over(running_window)
    )
    start = (col("end") - col("match")).alias("start")
    return spans.filter(col("value") >= get_rule_field("min_length")).select(
        "key", "rule", get_rule_field("kind").alias("kind"), start, "end"
    )
