"""Recommend products to each buyer using association rules on top of a popularity baseline.

Rules of the form "buyers of a also buy b" are mined from purchases that co-occur within a context
window of a buyer's history, much as word vectors are learned from nearby words. Every purchase is
used, and the cost is linear in the number of purchases regardless of basket size.

A product's score for a user is the sum of its popularity (the fraction of buyers who bought it),
the confidence of every rule from one of the user's products to it, and a category affinity. The
affinity ignores the context window: it is the category's share of the user's basket times the
product's share of that category's purchases. The top-N results are exact without a cross join of
users and products, because a product with no matching rule can only qualify if it is among the
most popular that the user has not bought, either overall or in one of the user's categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.columns import coalesce_zero, all_not_null
from tallyhouse.functions.times import as_date
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.running import with_row_number, with_running_aggregates
from tallyhouse.sources.workspace import materialize

NUM_RECOMMENDATIONS = 10

# Two purchases co-occur if they are at most this many positions apart in a buyer's history.
CONTEXT_SIZE = 8

# Confidence is smoothed as if this many extra buyers had bought the antecedent but not the
# consequent. Rules below the minimum confidence are discarded as noise.
PRIOR_BUYERS = 5
MIN_CONFIDENCE = 0.03


def recommend(
    conversions: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each buyer's top known products bought only by others, using data before `cutoff`."""
    prior_conversions = conversions.filter(
        all_not_null("user_id") & (as_date("timestamp") < cutoff)
    )
    first_purchase_time = F.min("timestamp").alias("at")
    purchases = materialize(
        prior_conversions.groupBy("user_id", "product_id").agg(first_purchase_time)
    )
    category = (
        col("category") if "category" in products.columns else lit(None).cast("string")
    )
    known_products = products.groupBy("product_id").agg(
        F.max(category).alias("category")
    )
    buyer_counts = (
        purchases.groupBy("product_id").count().join(known_products, "product_id")
    )

    # From here on, products are keyed by popularity rank.
    catalogue = materialize(
        with_row_number(
            buyer_counts, [], order_by=[desc("count"), asc("product_id")], rank="item"
        )
    )
    user_items = materialize(
        skew_join(
            purchases, catalogue, "product_id", spread_by="user_id", how="inner"
        ).selectExpr("user_id AS owner", "item", "count AS owners", "at", "category")
    )
    owned = user_items.select("owner", "item", lit(True).alias("owned"))
    popular = _get_candidate_ranks(user_items, ["owner"], top_n)
    candidates = materialize(
        union_by_name(
            [
                owned,
                popular,
                _get_category_candidates(user_items, catalogue, top_n),
                _score_by_association_rules(user_items),
            ]
        )
        .groupBy("owner", "item")
        .agg(F.max("owned").alias("owned"), F.sum("confidence").alias("confidence"))
        .filter(col("owned").isNull())
    )
    popularity = col("count") / user_items.agg(count_distinct("owner")).scalar()
    enriched = skew_join(candidates, catalogue, "item", spread_by="owner", how="inner")
    affinities = materialize(_compute_category_affinities(user_items))
    scored = skew_join(
        enriched, affinities, ["owner", "category"], spread_by="item"
    ).withColumn(
        "score",
        coalesce_zero("confidence").cast("double")
        + popularity
        + coalesce_zero("taste") * col("count"),
    )
    recommendations = top_n_per_key(
        scored, ["owner"], [desc("score"), asc("item")], top_n, "list_rank"
    )
    return recommendations.selectExpr(
        "owner AS user_id", "list_rank", "product_id", "score"
    )


def _score_by_association_rules(user_items: DataFrame) -> DataFrame:
    """Return each user's matching rules. Confidences are decimals so sums are order-independent."""
    position_measure = {"place": (F.sum, lit(1))}
    history = materialize(
        with_running_aggregates(
            user_items, ["owner"], order_by=["at", "item"], measures=position_measure
        )
    )
    frequent_items = history.filter("owners >= 2")
    context_positions = explode(sequence(col("place") + 1, col("place") + CONTEXT_SIZE))
    context_items = frequent_items.selectExpr(
        "owner", "place", "item AS other", "owners AS other_owners"
    )
    rules = (
        frequent_items.withColumn("place", context_positions)
        .join(context_items, ["owner", "place"])
        .selectExpr("stack(2, item, other, owners, other, item, other_owners)")
        .toDF("item", "next", "owners")
        .groupBy("item", "next", "owners")
        .agg(count("*").alias("shared"))
        .filter("shared >= 2")
        .withColumn("confidence", col("shared") / (col("owners") + PRIOR_BUYERS))
        .filter(col("confidence") >= MIN_CONFIDENCE)
        .select("item", "next", col("confidence").cast("decimal(7,6)"))
    )
    matched_rules = skew_join(
        user_items, materialize(rules), "item", spread_by="owner", how="inner"
    )
    return matched_rules.selectExpr("owner", "next AS item", "confidence")


def _compute_category_affinities(user_items: DataFrame) -> DataFrame:
    """Return an affinity weight per user and category, to multiply by a product's buyer count."""
    basket_sizes = user_items.groupBy("owner").agg(count("*").alias("basket"))
    category_totals = user_items.groupBy("category").agg(count("*").alias("total"))
    user_category_counts = (
        user_items.filter("category IS NOT NULL").groupBy("owner", "category").count()
    )
    counts = skew_join(
        user_category_counts.join(basket_sizes, "owner"),
        category_totals,
        "category",
        spread_by="owner",
    )
    return counts.selectExpr("owner", "category", "count / basket / total AS taste")


def _get_category_candidates(
    user_items: DataFrame, catalogue: DataFrame, top_n: int
) -> DataFrame:
    """Return the most popular products in each category that a user has purchased from."""
    category_items = catalogue.select("category", "item")
    category_ranks = materialize(
        with_row_number(category_items, ["category"], order_by=["item"], rank="spot")
    )
    owned = skew_join(
        user_items, category_ranks, ["category", "item"], spread_by="owner", how="inner"
    )
    keys = ["owner", "category"]
    candidate_ranks = _get_candidate_ranks(
        owned.selectExpr(*keys, "spot AS item"), keys, top_n
    )
    rank_lookups = candidate_ranks.withColumnRenamed("item", "spot")
    candidates = skew_join(
        rank_lookups,
        category_ranks,
        ["category", "spot"],
        spread_by="owner",
        how="inner",
    )
    return candidates.select("owner", "item")


def _get_candidate_ranks(
    user_items: DataFrame, keys: list[str], top_n: int
) -> DataFrame:
    """Return the first `top_n` ranks per key, plus one more for each owned rank in the result."""
    numbered = with_running_aggregates(
        user_items, keys, order_by=["item"], measures={"nth": (F.sum, lit(1))}
    )
    position = col("nth")
    ranks = sequence(
        when(position == 1, 1).otherwise(position + top_n), position + top_n
    )
    within_range = numbered.filter((position == 1) | (col("item") < position + top_n))
    return within_range.select(*keys, explode(ranks).alias("item"))
