"""Product marts. They include every conversion of a known product, with or without an ad event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc_nulls_last, lit, struct

from tallyhouse.datasets import LOADED_AT
from tallyhouse.functions.columns import coalesce_zero, all_not_null
from tallyhouse.functions.money import from_cents, sum_amounts, to_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.functions.times import month_of
from tallyhouse.models.intermediate import sales
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.nested import (
    Breakdown,
    fill_empty_arrays,
    ordered_array,
    with_breakdowns,
)

TOP_PRODUCTS = 5


def product_sales(
    products: DataFrame, conversions: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Compute totals for every product, with nested sales by month, by channel and by platform.

    Channel and platform come from the campaign, so those two arrays exclude unknown campaigns.
    """
    breakdowns = {
        "monthly_sales": sales_breakdown("month", "monthly"),
        "sales_by_channel": sales_breakdown("channel", "channel", only_where="known"),
        "sales_by_platform": sales_breakdown(
            "platform", "platform", only_where="known"
        ),
    }
    sales_by_month = monthly_sales(conversions, dimension, "channel", "platform")
    nested_sales = with_breakdowns(
        sales_by_month, "product_id", sales_aggregates(), breakdowns
    )
    catalogue = products.selectExpr("product_id", "name AS product_name", "category")
    return fill_empty_arrays(
        catalogue.join(nested_sales, "product_id", "left"), *breakdowns
    ).select(
        *catalogue.columns,
        coalesce_zero("conversions").alias("total_conversions"),
        col("revenue").alias("total_revenue"),
        *breakdowns,
        LOADED_AT,
    )


def category_performance(
    products: DataFrame,
    conversions: DataFrame,
    campaigns: DataFrame,
    performance: DataFrame,
) -> DataFrame:
    """Compute totals per category, with top products and nested sales by month and by channel.

    `avg_price` is the revenue per conversion, not the mean list price.
    """
    categorised = performance.filter(all_not_null("category"))
    summary = (
        categorised.groupBy("category")
        .agg(
            count("*").alias("product_count"),
            F.sum("conversions").alias("total_conversions"),
            sum_amounts("revenue").alias("total_revenue"),
            from_cents(avg(to_cents("revenue"))).alias("avg_revenue_per_product"),
        )
        .withColumn("avg_price", safe_divide("total_revenue", "total_conversions"))
    )
    breakdowns = {
        "monthly_performance": sales_breakdown("month", "monthly"),
        "channel_performance": sales_breakdown(
            "channel", "channel", only_where="known"
        ),
    }
    sales_by_month = monthly_sales(conversions, campaigns, "channel").join(
        products.select("product_id", "category"), "product_id"
    )
    nested_sales = with_breakdowns(
        sales_by_month, "category", sales_aggregates(), breakdowns
    )
    mart = summary.join(_collect_top_products(categorised), "category").join(
        nested_sales, "category", "left"
    )
    return fill_empty_arrays(mart, *breakdowns).select(
        *summary.columns, "top_products", *breakdowns, LOADED_AT
    )


def get_top_products(performance: DataFrame) -> DataFrame:
    """Return the top products by revenue in each category.

    Ties are broken by ascending product id, and unsold products rank last.
    """
    order_by = [desc_nulls_last("revenue"), asc("product_id")]
    return top_n_per_key(
        performance, ["category"], order_by, TOP_PRODUCTS, rank="position"
    )


def _collect_top_products(performance: DataFrame) -> DataFrame:
    product_struct = struct(
        "product_id", col("name").alias("product_name"), "conversions", "revenue"
    )
    product_array = ordered_array(product_struct, ["position"]).alias("top_products")
    return get_top_products(performance).groupBy("category").agg(product_array)


def monthly_sales(
    conversions: DataFrame, campaigns: DataFrame, *attributes: str
) -> DataFrame:
    """Aggregate sales by product, month and campaign attributes.

    `known` is null for unknown campaigns. Each product yields few rows regardless of sales volume.
    """
    campaign_lookup = campaigns.select(
        "campaign_id", lit(True).alias("known"), *attributes
    )
    enriched = skew_join(
        conversions.filter(all_not_null("product_id")),
        campaign_lookup,
        "campaign_id",
        spread_by="conversion_id",
    )
    return sales(
        enriched,
        "product_id",
        month_of("timestamp").alias("month"),
        "known",
        *attributes,
    )


def sales_aggregates() -> dict[str, Column]:
    return {
        "conversions": F.sum("conversions"),
        "revenue": sum_amounts("revenue"),
        LOADED_AT: F.max(LOADED_AT),
    }


def sales_breakdown(
    dimension: str, prefix: str, only_where: str | None = None
) -> Breakdown:
    fields = [
        col(name).alias(f"{prefix}_{name}") for name in ("conversions", "revenue")
    ]
    return Breakdown(dimension, fields, only_where)
