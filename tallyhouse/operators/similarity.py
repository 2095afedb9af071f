"""Exact set similarity join that avoids comparing all pairs.

Uses prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006). Similar sets share many members, so each set can exclude a few (its suffix) from
candidate generation without missing a match. The suffix holds the most frequent members, so a
member common to all sets generates no candidates instead of every possible pair. Suffix members
are counted when candidates are verified.

The smaller set of a pair must share a larger fraction of its members, so its suffix is longer.
Members common to all sets stay in the prefix only for sets small enough to match on them alone.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, least, lit, when

from tallyhouse.functions.ratios import integer_divide
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.sources.workspace import materialize

_PAIR_COLUMNS = ("set_a", "set_b", "size_a", "size_b")


def find_similar_sets(
    members_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least `threshold`.

    Expects distinct (`set`, `member`) rows and ignores sets smaller than `min_size`. Returns
    `set_a` < `set_b`, `size_a`, `size_b` and the number of `shared` members.
    """
    # Two sets meet the threshold if their overlap is at least this fraction of their summed sizes.
    overlap_ratio = threshold / (1 + threshold)

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * overlap_ratio.denominator
            >= (col("size_a") + col("size_b")) * overlap_ratio.numerator
        )

    marked_df = materialize(_mark_suffix_members(members_df, overlap_ratio, min_size))
    smaller_df = _select_prefix_members(marked_df, "a")
    larger_df = _select_prefix_members(marked_df, "b")
    matches_df = skew_join(
        smaller_df, larger_df, "member", spread_by="set_a", how="inner"
    )

    # A shared member in either suffix is always in the suffix with the lower degree cutoff.
    use_suffix_a = col("hidden_from_a") <= col("hidden_from_b")
    candidates_df = materialize(
        matches_df.filter(
            expr("(size_a, set_a) < (size_b, set_b)") & meets_threshold(col("size_a"))
        )
        .groupBy(
            *_PAIR_COLUMNS,
            use_suffix_a.alias("a_hides"),
            when(use_suffix_a, col("hidden_a"))
            .otherwise(col("hidden_b"))
            .alias("unseen"),
        )
        .agg(count("*").alias("shared"))
        .filter(meets_threshold(col("shared") + col("unseen")))
    )
    set_structs = [
        expr(f"struct(set_{side} AS set, size_{side} AS n)") for side in "ab"
    ]
    first = least(*set_structs)
    second = greatest(*set_structs)
    return (
        union_by_name([candidates_df, _find_suffix_matches(candidates_df, marked_df)])
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_threshold(col("shared")))
        .select(first["set"], second["set"], first["n"], second["n"], "shared")
        .toDF(*_PAIR_COLUMNS, "shared")
    )


def _mark_suffix_members(
    members_df: DataFrame, overlap_ratio: Fraction, min_size: int
) -> DataFrame:
    """Annotate members that occur in multiple sets with their frequency (`degree`) and suffix bounds.

    `size` is the set size. As the smaller set of a pair, its suffix is the `hidden_a` members with
    a degree of at least `hidden_from_a`. As the larger, `hidden_b` and `hidden_from_b` apply. The
    suffix is always shorter than the minimum overlap required for any such pair.
    """
    degrees_df = members_df.groupBy("member").agg(count("*").alias("degree"))
    with_degree_df = materialize(
        skew_join(members_df, degrees_df, "member", spread_by="set", how="inner")
    )

    set_window = Window.partitionBy("set")
    histogram_df = with_degree_df.groupBy("set", "degree").count()
    cumulative_df = histogram_df.withColumns(
        {
            "size": F.sum("count").over(set_window),
            "at_least": F.sum("count").over(set_window.orderBy(desc("degree"))),
        }
    )
    size = col("size")
    threshold = overlap_ratio / (1 - overlap_ratio)
    min_other_size = greatest(
        integer_divide(size * threshold.numerator, lit(threshold.denominator)),
        lit(min_size),
    )

    def build_suffix_bounds(side: str, other_size: Column) -> list[Column]:
        in_suffix = (
            col("at_least") * overlap_ratio.denominator
            < (size + other_size) * overlap_ratio.numerator
        )
        return [
            F.max(when(in_suffix, col("at_least")).otherwise(0)).alias(
                f"hidden_{side}"
            ),
            F.max(when(~in_suffix, col("degree") + 1)).alias(f"hidden_from_{side}"),
        ]

    sets_df = (
        cumulative_df.filter(size >= min_size)
        .groupBy("set", "size")
        .agg(*build_suffix_bounds("a", size), *build_suffix_bounds("b", min_other_size))
    )
    return skew_join(
        with_degree_df.filter(col("degree") > 1),
        sets_df,
        "set",
        spread_by="member",
        how="inner",
    )


def _select_prefix_members(marked_df: DataFrame, side: str) -> DataFrame:
    set_columns = (f"{name} AS {name}_{side}" for name in ("set", "size"))
    prefix_df = marked_df.filter(col("degree") < col(f"hidden_from_{side}"))
    return prefix_df.selectExpr(
        "member", *set_columns, f"hidden_{side}", f"hidden_from_{side}"
    )


def _find_suffix_matches(candidates_df: DataFrame, marked_df: DataFrame) -> DataFrame:
    """Return one row per candidate pair and suffix member present in both sets."""
    pairs_df = candidates_df.selectExpr(
        *_PAIR_COLUMNS,
        "a_hides",
        "IF(a_hides, set_a, set_b) AS hider",
        "IF(a_hides, set_b, set_a) AS set",
    )
    cutoffs_expr = (
        "stack(2, true, hidden_from_a, false, hidden_from_b) AS (a_hides, hidden_from)"
    )
    cutoffs_df = marked_df.selectExpr("set AS hider", "member", "degree", cutoffs_expr)
    suffix_df = cutoffs_df.filter(col("degree") >= col("hidden_from"))
    probes_df = skew_join(
        suffix_df, pairs_df, ["hider", "a_hides"], spread_by="member", how="inner"
    )
    return probes_df.join(marked_df, ["set", "member"], "left_semi").select(
        *_PAIR_COLUMNS, lit(1).alias("shared")
    )
