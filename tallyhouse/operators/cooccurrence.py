"""Find item pairs with at least two shared owners, without enumerating each owner's item pairs.

Two owners that share two items form a 4-cycle in the bipartite owner-item graph. Following Chiba
and Nishizeki, "Arboricity and Subgraph Listing Algorithms" (1985), each cycle is found from its
highest-degree node using wedges (two-edge paths) that only visit lower-degree nodes. The number of
wedges per edge is bounded by its smaller endpoint degree: an owner of a million items generates
about as many wedges as those items have owners, rather than 500 billion pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    struct,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.workspace import materialize


def find_cooccurring_pairs(owner_items_df: DataFrame) -> DataFrame:
    """Find item pairs with two or more shared owners, given distinct (`owner`, `item`) rows.

    Returns `item_a` < `item_b`, the number of `shared` owners and each item's number of owners,
    `owners_a` and `owners_b`. The result is exact.
    """
    edges_df = materialize(_with_degrees(owner_items_df))
    pairs_from_items_df = _find_wedges(edges_df, "item", "owner").select(
        col("start").alias("one"),
        col("end").alias("other"),
        col("middle.id").alias("owner"),
    )

    # Every pair of items shared by two owners belongs in the result.
    owner_wedges_df = materialize(_find_wedges(edges_df, "owner", "item"))
    pairs_from_owners_df = (
        skew_join(
            owner_wedges_df.withColumnRenamed("middle", "one"),
            owner_wedges_df.withColumnRenamed("middle", "other"),
            ["start", "end"],
            spread_by="one",
            how="inner",
        )
        .filter(col("one") < col("other"))
        .select("one", "other", explode(array("start.id", "end.id")).alias("owner"))
    )

    item_structs = [struct(f"{side}.id", f"{side}.degree") for side in ("one", "other")]
    return (
        pairs_from_items_df.unionByName(pairs_from_owners_df)
        .groupBy(least(*item_structs).alias("a"), greatest(*item_structs).alias("b"))
        .agg(count_distinct("owner").alias("shared"))
        .filter(col("shared") >= 2)
        .selectExpr(
            "a.id AS item_a",
            "b.id AS item_b",
            "shared",
            "a.degree AS owners_a",
            "b.degree AS owners_b",
        )
    )


def _with_degrees(owner_items_df: DataFrame) -> DataFrame:
    """Return edges that may lie on a cycle, with each endpoint as a struct that sorts by degree."""
    edges_df = owner_items_df
    for side, other_side in (("owner", "item"), ("item", "owner")):
        degrees_df = owner_items_df.groupBy(side).agg(
            count("*").alias(f"{side}_degree")
        )
        non_leaf_df = degrees_df.filter(col(f"{side}_degree") >= 2)
        edges_df = skew_join(
            edges_df, non_leaf_df, side, spread_by=other_side, how="inner"
        )
    return edges_df.selectExpr(
        "struct(owner_degree AS degree, owner AS id) AS owner",
        "struct(item_degree AS degree, item AS id) AS item",
    )


def _find_wedges(edges_df: DataFrame, start_side: str, middle_side: str) -> DataFrame:
    """Find all `start`-`middle`-`end` paths from `start_side` where `start` has the highest degree.

    An item ranks above an owner of the same degree.
    """
    higher_degree_side = expr("IF(owner.degree > item.degree, 'owner', 'item')")
    first_hop_df = edges_df.filter(higher_degree_side == start_side).selectExpr(
        f"{start_side} AS start", f"{middle_side} AS middle"
    )
    second_hop_df = edges_df.selectExpr(
        f"{middle_side} AS middle", f"{start_side} AS end"
    )
    wedges_df = skew_join(
        second_hop_df, first_hop_df, "middle", spread_by="end", how="inner"
    )
    return wedges_df.filter(col("start") > col("end"))
