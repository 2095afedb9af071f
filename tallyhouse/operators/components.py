"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes converges in about log2(n) iterations, compared with n
for label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. Neighbours are aggregated to their minimum and never collected,
    so high-degree nodes do not overload any task.
    """
    endpoints = [
        greatest(*pairs_df.columns).alias("high"),
        least(*pairs_df.columns).alias("low"),
    ]
    edges_df = materialize(pairs_df.select(*endpoints).filter("high > low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.toDF("node", "root")


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = skew_join(edges_df, min_neighbours_df, "low", spread_by="high")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(
        edges_df, _get_min_neighbours(edges_df), "high", spread_by="low"
    )
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("has_lesser").alias("is_leaf"), count("*").alias("n")
    )
    return nodes_df.filter("is_leaf AND n > 1").isEmpty()
