"""Product reports: ABC revenue classification and co-purchase analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count_distinct, desc, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.cooccurrence import find_cooccurring_pairs
from tallyhouse.operators.running import with_row_number
from tallyhouse.sources.workspace import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of all
# higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def assign_abc_classes(performance: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = materialize(
        performance.filter(col("revenue") > 0).select(
            "product_id", "category", to_cents("revenue").alias("cents")
        )
    )
    ranked_products = with_row_number(
        product_revenue,
        [],
        order_by=[desc("cents"), asc("product_id")],
        rank="revenue_rank",
        measures={"so_far": (F.sum, col("cents"))},
    ).withColumn("total", product_revenue.agg(F.sum("cents")).scalar())
    preceding_cents = (col("so_far") - col("cents")).cast("decimal(20,0)")
    total_cents = col("total").cast("decimal(20,0)")
    class_exprs = (
        when(preceding_cents * 100 < total_cents * threshold, label)
        for label, threshold in ABC_THRESHOLDS.items()
    )
    return ranked_products.select(
        "product_id",
        "category",
        from_cents("cents").alias("revenue"),
        "revenue_rank",
        (col("so_far") / col("total")).alias("cumulative_share"),
        coalesce(*class_exprs).alias("abc_class"),
    )


def find_copurchased_products(conversions: DataFrame) -> DataFrame:
    """Return product pairs with at least two buyers in common, with confidence and lift."""
    user_products = materialize(
        conversions.filter(all_not_null("user_id", "product_id"))
        .selectExpr("user_id AS owner", "product_id AS item")
        .distinct()
    )
    total_buyers = user_products.agg(count_distinct("owner")).scalar()
    confidence = col("shared") / col("owners_a")
    return find_cooccurring_pairs(user_products).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("shared_buyers"),
        col("owners_a").alias("buyers_a"),
        col("owners_b").alias("buyers_b"),
        confidence.alias("confidence"),
        (confidence * total_buyers / col("owners_b")).alias("lift"),
    )
