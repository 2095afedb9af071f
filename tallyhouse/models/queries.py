"""Build a single model directly from the raw logs in a data directory.

A materialized model is written to its location in the warehouse at `out_dir` (by default a new
directory in the session's shared workspace) and read back. Upstream models are computed on the fly
and not persisted; `tallyhouse.plans.build` builds a full warehouse and reuses them across models.

The flat tables at the end expose the marts' breakdowns for tools that cannot read nested data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import flat
from tallyhouse.models.graph import CAMPAIGN_DAYS, CAMPAIGN_DIMENSION, sort_model
from tallyhouse.models.marketing import (
    channel_breakdown,
    month_breakdown,
    compute_period_metrics,
)
from tallyhouse.models.warehouse import Warehouse, compute_model_from_raw
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.workspace import output_folder


def _build_and_store_model(
    name: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(output_folder(spark, out_dir, name))
    model_df = compute_model_from_raw(Snapshot(spark, data_dir), name)
    return sort_model(name, warehouse.replace(name, model_df))


def _compute_view(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_model(name, compute_model_from_raw(Snapshot(spark, data_dir), name))


def _compute_models(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [compute_model_from_raw(Snapshot(spark, data_dir), name) for name in names]


def stg_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest record for each user."""
    return _build_and_store_model("stg_users", spark, data_dir, out_dir)


def stg_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest record for each product."""
    return _build_and_store_model("stg_products", spark, data_dir, out_dir)


def stg_campaigns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest record for each campaign."""
    return _build_and_store_model("stg_campaigns", spark, data_dir, out_dir)


def stg_ad_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest record for each ad event."""
    return _build_and_store_model("stg_ad_events", spark, data_dir, out_dir)


def stg_conversions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest record for each conversion."""
    return _build_and_store_model("stg_conversions", spark, data_dir, out_dir)


def int_campaign_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return impressions, clicks and same-day conversions and revenue per campaign and date."""
    return _build_and_store_model("int_campaign_performance", spark, data_dir, out_dir)


def dim_campaign(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each campaign with its primary platform, the one with the most ad events."""
    return _build_and_store_model("dim_campaign", spark, data_dir, out_dir)


def int_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and conversion rate per marketing channel."""
    return _compute_view("int_channel_performance", spark, data_dir)


def int_platform_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and rates per platform, attributing each campaign to its primary platform."""
    return _compute_view("int_platform_performance", spark, data_dir)


def int_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and conversion rate per date over all campaigns, by date."""
    return _compute_view("int_daily_metrics", spark, data_dir)


def int_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions and revenue per product, including products with no sales."""
    return _compute_view("int_product_performance", spark, data_dir)


def fct_campaign(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return lifetime totals and rates per campaign, including campaigns with no activity."""
    return _build_and_store_model("fct_campaign", spark, data_dir, out_dir)


def fct_channel_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return totals and rates per channel, with a nested breakdown by month."""
    return _build_and_store_model("fct_channel_metrics", spark, data_dir, out_dir)


def fct_platform(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return totals and rates per platform, with nested breakdowns by channel and by month."""
    return _build_and_store_model("fct_platform", spark, data_dir, out_dir)


def fct_conversion_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the impression-to-conversion funnel overall, per channel and per platform."""
    return _build_and_store_model("fct_conversion_funnel", spark, data_dir, out_dir)


def fct_time_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return daily totals with moving averages and weekly and monthly metrics, ordered by date."""
    return _build_and_store_model("fct_time_series", spark, data_dir, out_dir)


def mart_campaign_insights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the daily campaign report, with rates in percent and unit revenues to two decimals."""
    return _build_and_store_model("mart_campaign_insights", spark, data_dir, out_dir)


def fct_product_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return products with nested sales by month, channel and platform, best sellers first."""
    return _build_and_store_model("fct_product_sales", spark, data_dir, out_dir)


def fct_category_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return categories with their five best sellers and nested sales, highest revenue first."""
    return _build_and_store_model("fct_category_performance", spark, data_dir, out_dir)


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals and rates across all campaigns."""
    return compute_period_metrics(
        compute_model_from_raw(Snapshot(spark, data_dir), CAMPAIGN_DAYS), "week"
    )


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals and rates across all campaigns."""
    return compute_period_metrics(
        compute_model_from_raw(Snapshot(spark, data_dir), CAMPAIGN_DAYS), "month"
    )


def channel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and rates per channel and month."""
    tables = _compute_models(spark, data_dir, "stg_campaigns", CAMPAIGN_DAYS)
    return flat.aggregate_performance_by(
        *tables, "channel", month_breakdown(with_order_value=True)
    )


def platform_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and rates per platform and month."""
    tables = _compute_models(spark, data_dir, CAMPAIGN_DIMENSION, CAMPAIGN_DAYS)
    return flat.aggregate_performance_by(*tables, "platform", month_breakdown())


def platform_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and rates per platform and channel."""
    tables = _compute_models(spark, data_dir, CAMPAIGN_DIMENSION, CAMPAIGN_DAYS)
    return flat.aggregate_performance_by(*tables, "platform", channel_breakdown())


def product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per product and month."""
    tables = _compute_models(spark, data_dir, "stg_products", "stg_conversions")
    return flat.aggregate_sales_by_month(*tables, "product_id")


def product_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per product and channel."""
    tables = _compute_models(
        spark, data_dir, "stg_products", "stg_conversions", "stg_campaigns"
    )
    return flat.aggregate_sales_by_campaign_attribute(*tables, "product_id", "channel")


def product_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per product and platform."""
    tables = _compute_models(
        spark, data_dir, "stg_products", "stg_conversions", CAMPAIGN_DIMENSION
    )
    return flat.aggregate_sales_by_campaign_attribute(*tables, "product_id", "platform")


def category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category and month."""
    tables = _compute_models(spark, data_dir, "stg_products", "stg_conversions")
    return flat.aggregate_sales_by_month(*tables, "category")


def category_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category and channel."""
    tables = _compute_models(
        spark, data_dir, "stg_products", "stg_conversions", "stg_campaigns"
    )
    return flat.aggregate_sales_by_campaign_attribute(*tables, "category", "channel")


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each category."""
    return flat.top_products(
        *_compute_models(spark, data_dir, "int_product_performance")
    )
