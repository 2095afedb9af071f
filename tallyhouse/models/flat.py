"""Flat versions of the mart breakdowns, for dashboards that cannot read nested data.

Each table is aggregated independently from only the inputs it needs. Unlike the nested arrays in
the marts, these tables keep rows with a null channel, platform or category, so their totals
reconcile with the intermediate models. `position` numbers the rows within each key in array order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from tallyhouse.datasets import LOADED_AT
from tallyhouse.functions.columns import named
from tallyhouse.functions.times import month_of
from tallyhouse.models.intermediate import aggregate_campaign_months, sales
from tallyhouse.models.measures import roll_up
from tallyhouse.models.products import (
    get_top_products,
    monthly_sales,
    sales_breakdown,
    sales_aggregates,
)
from tallyhouse.operators.nested import Breakdown


def aggregate_performance_by(
    campaigns: DataFrame, days: DataFrame, key: str, breakdown: Breakdown
) -> DataFrame:
    """Aggregate the campaign-days of known campaigns by `key` and the breakdown dimension."""
    matched = aggregate_campaign_months(days).join(
        campaigns.drop(LOADED_AT), "campaign_id"
    )
    return _select_breakdown_columns(
        roll_up(matched, key, breakdown.dimension), key, breakdown
    )


def aggregate_sales_by_month(
    products: DataFrame, conversions: DataFrame, key: str
) -> DataFrame:
    """Aggregate sales of known products by month and `key` (`product_id` or `category`)."""
    sales_by_month = sales(
        conversions, "product_id", month_of("timestamp").alias("month")
    )
    return _aggregate_known_product_sales(
        sales_by_month, products, key, sales_breakdown("month", "monthly")
    )


def aggregate_sales_by_campaign_attribute(
    products: DataFrame,
    conversions: DataFrame,
    campaigns: DataFrame,
    key: str,
    attribute: str,
) -> DataFrame:
    """Aggregate sales of known products and campaigns by `key` and `channel` or `platform`."""
    sales_by_month = monthly_sales(conversions, campaigns, attribute).filter("known")
    return _aggregate_known_product_sales(
        sales_by_month, products, key, sales_breakdown(attribute, attribute)
    )


def top_products(performance: DataFrame) -> DataFrame:
    name = col("name").alias("product_name")
    value_cols = ["conversions", "revenue", LOADED_AT]
    return get_top_products(performance).select(
        "category", "position", "product_id", name, *value_cols
    )


def _aggregate_known_product_sales(
    sales_by_month: DataFrame, products: DataFrame, key: str, breakdown: Breakdown
) -> DataFrame:
    matched = sales_by_month.join(
        products.select("product_id", "category"), "product_id"
    )
    totals = matched.groupBy(key, breakdown.dimension).agg(*named(sales_aggregates()))
    return _select_breakdown_columns(totals, key, breakdown)


def _select_breakdown_columns(
    totals: DataFrame, key: str, breakdown: Breakdown
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(asc_nulls_last(breakdown.dimension))
    position = row_number().over(window).alias("position")
    return totals.select(
        key, position, breakdown.dimension, *breakdown.fields, LOADED_AT
    )
