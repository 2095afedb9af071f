"""Detect benchmark contamination in a corpus, even with changed numbers, names and units.

Documents and benchmark items are normalized to templates, with a typed placeholder for each number,
name and unit. Sliding windows over the templates are joined by hash, and matches with the same
offset between document and item are grouped into a passage. A passage counts if its placeholders
are substituted consistently, meaning item values map one-to-one to document values. Only DataFrame
functions are used, and document windows are prefiltered with a Bloom filter of the benchmark
before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import (
    select_keyed_rows,
    select_keyed_texts,
    bloom_prefilter,
    scratch_tables,
    sanitized_text,
)
from tallyhouse.sources.workspace import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Matches a word, a number with its separators, or a unit symbol. Punctuation is skipped.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[%$€£¥°]"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of percentage, currency, length, mass, volume, time, speed and temperature.
UNITS = """
    % percent
    $ € £ ¥ cent cents dollar dollars euro euros yen
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    kph mph ° degree degrees
""".split()

# English words that are capitalized at the start of a sentence but are not names.
SENTENCE_OPENERS = """
    after all an and answer are as at before but by calculate can did do does each every find for
    from given he her his how if in is it its let of on or she so some suppose that the their then
    there these they this to was we what when where which while who why with you
""".split()


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent passages must cover `min_tokens` of the item's tokens, or the fraction `min_share`
    for a short item. An item shorter than `window` forms a single window. A window with fewer than
    `min_literals` non-placeholder tokens, such as a table row, is too generic as a template and
    must match token for token. A verbatim copy of any item is therefore still detected.
    """

    window: int = 8
    min_literals: int = 3
    min_tokens: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row for each document and benchmark item it contains.

    The output columns are `key`, `item_id`, `n_tokens` (item tokens covered) and `reparameterised`.

    `benchmark` must have `item_id` and `text`. Matching ignores case, punctuation and whitespace.
    Null or empty texts never match, and long texts are not truncated. Duplicate rows on either
    side count once, and null ids are preserved. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as write_scratch:
        benchmark_windows = write_scratch(_build_benchmark_windows(benchmark, config))
        window_types = (
            benchmark_windows.select("length", "verbatim").distinct().collect()
        )
        lengths = (
            lit([row.length for row in window_types]).cast("array<int>").alias("length")
        )
        verbatim = (
            lit([row.verbatim for row in window_types])
            .cast("array<boolean>")
            .alias("verbatim")
        )
        templates = _with_template(select_keyed_texts(docs))
        doc_windows = _explode_windows(
            templates.select("*", inline(arrays_zip(lengths, verbatim)))
        )
        hashed_windows = doc_windows.withColumn("hash", _window_hash(config.window))
        join_keys = ["hash", "verbatim"]
        candidates = bloom_prefilter(hashed_windows, benchmark_windows, "hash").select(
            "key", *join_keys, *_window_content()
        )
        is_match = expr("IF(verbatim, `values` = item_values, shape = item_shape)")
        matches = candidates.join(benchmark_windows, join_keys).filter(is_match)
        return materialize(_find_contained_items(_align_passages(matches), config))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, config)
    return (
        select_keyed_rows(docs).join(contaminated, "key", "left_anti").select("row.*")
    )


def _with_template(texts: DataFrame) -> DataFrame:
    """Replace `text` with its lowercase `tokens` and its `template`."""

    def normalize_token(token: Column, lowercased: Column) -> Column:
        is_capitalized = (token != lowercased) & token.rlike(r"^\p{Lu}\p{Ll}")
        return (
            when(
                ((token >= "0") & (token < ":")) | lowercased.isin(NUMBER_WORDS), NUMBER
            )
            .when(lowercased.isin(UNITS), UNIT)
            .when(is_capitalized & ~lowercased.isin(SENTENCE_OPENERS), NAME)
            .otherwise(lowercased)
        )

    return (
        texts.withColumn("spelled", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("tokens", transform("spelled", lambda token: lower(token)))
        .withColumn("template", zip_with("spelled", "tokens", normalize_token))
        .drop("text", "spelled")
    )


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Explode each row into sliding windows of `length` tokens, adding their `start` index."""
    last_start = size("template") - col("length")
    return templates.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def _window_hash(max_length: int) -> Column:
    """Hash the window's tokens if `verbatim` is true, otherwise its template."""

    def hash_elements(array_col: str) -> Column:
        elements = (
            when(col("length") > i, get(array_col, col("start") + i))
            for i in range(max_length)
        )
        return xxhash64(*elements)

    return when(col("verbatim"), hash_elements("tokens")).otherwise(
        hash_elements("template")
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("start") + 1, col("length"))


def _window_content(prefix: str = "") -> list[Column]:
    columns = {
        "start": col("start"),
        "shape": _slice_window("template"),
        "values": _slice_window("tokens"),
    }
    return [column.alias(prefix + name) for name, column in columns.items()]


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Emit each benchmark window verbatim, and also as a template if it has enough literals.

    Each item is indexed in both its original and lowercase form, because name detection relies on
    capitalization and fails on an all-lowercase or all-uppercase copy.
    """
    items = benchmark.select("item_id", sanitized_text()).distinct()
    case_variants = items.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
        explode(array("text", lower("text"))).alias("text"),
    )
    length = least(size("template"), lit(config.window))
    literals = F.filter(
        _slice_window("template"), lambda token: ~_is_placeholder(token)
    )
    return (
        _explode_windows(
            _with_template(case_variants)
            .withColumn("length", length)
            .filter("length > 0")
        )
        .withColumn("verbatim", explode(lit([True, False])))
        .filter(col("verbatim") | (size(literals) >= config.min_literals))
        .withColumns(
            {"item_tokens": size("template"), "hash": _window_hash(config.window)}
        )
        .select(
            "item",
            "item_tokens",
            "hash",
            "length",
            "verbatim",
            *_window_content("item_"),
        )
        .distinct()
    )


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _align_passages(matches: DataFrame) -> DataFrame:
    """Collect aligned tokens per document, item and offset. Each set is bounded by item length."""
    aligned_tokens = transform(
        "item_shape",
        lambda token, i: struct(
            (col("item_start") + i).alias("position"),
            _is_placeholder(token).alias("is_slot"),
            col("item_values")[i].alias("asked"),
            col("values")[i].alias("found"),
        ),
    )
    offset = (col("start") - col("item_start")).alias("offset")
    return (
        matches.select(
            "key", "item", "item_tokens", offset, explode(aligned_tokens).alias("token")
        )
        .groupBy("key", "item", "item_tokens", "offset")
        .agg(collect_set("token").alias("tokens"))
    )


def _find_contained_items(passages: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the document-item pairs whose consistent passages cover enough of the item.

    Consistency is the number of distinct placeholder values on the side that has fewer, divided by
    the number of distinct (item value, document value) pairs.
    """
    placeholders = F.filter("tokens", lambda token: token["is_slot"])
    value_pairs = transform(
        placeholders, lambda token: concat_ws(" ", token["asked"], token["found"])
    )
    n_item_values, n_doc_values, n_pairs = (
        size(array_distinct(values))
        for values in (placeholders["asked"], placeholders["found"], value_pairs)
    )
    consistent_passages = passages.filter(
        least(n_item_values, n_doc_values) >= config.min_consistency * n_pairs
    )
    required_tokens = least(
        lit(config.min_tokens), config.min_share * col("item_tokens")
    )
    return (
        consistent_passages.select("key", "item", "item_tokens", inline("tokens"))
        .groupBy("key", "item", "item_tokens")
        .agg(
            size(collect_set("position")).alias("n_tokens"),
            bool_or(col("asked") != col("found")).alias("reparameterised"),
        )
        .filter(col("n_tokens") >= required_tokens)
        .select("key", "item.item_id", "n_tokens", "reparameterised")
    )
