"""The model dependency graph, including the warehouse layer where each model is stored."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tallyhouse.datasets import DATASETS, Dataset
from tallyhouse.models import intermediate, marketing, products
from tallyhouse.operators.dedup import current_rows_in_buckets

CAMPAIGN_DAYS = "int_campaign_performance"
CAMPAIGN_DIMENSION = "dim_campaign"


@dataclass(frozen=True)
class Model:
    """A transformation of the tables in `reads`. With no `layer`, it is a non-materialised view."""

    name: str
    build: Callable[..., DataFrame]
    reads: tuple[str, ...]
    layer: str | None = None
    order_by: Callable[[], Column] | None = None


def raw_name(dataset: Dataset) -> str:
    return f"raw_{dataset.name}"


def staging_name(dataset: Dataset) -> str:
    return f"stg_{dataset.name}"


def _create_staging_model(dataset: Dataset) -> Model:
    build = partial(current_rows_in_buckets, dataset=dataset)
    return Model(staging_name(dataset), build, (raw_name(dataset),), "staging")


_ORDER_BY_DATE = partial(asc_nulls_last, "date")
_ORDER_BY_REVENUE = partial(desc_nulls_last, "total_revenue")

_CHANNEL_INPUTS = ("stg_campaigns", CAMPAIGN_DAYS)
_PLATFORM_INPUTS = (CAMPAIGN_DIMENSION, CAMPAIGN_DAYS)
_SALES_INPUTS = ("stg_products", "stg_conversions")

STAGING_MODELS = tuple(map(_create_staging_model, DATASETS))

# Materialised because many marts read them and each requires a full scan of the ad events.
SHARED_MODELS = (
    Model(
        CAMPAIGN_DAYS,
        intermediate.campaign_days,
        ("stg_ad_events", "stg_conversions"),
        "intermediate",
    ),
    Model(
        CAMPAIGN_DIMENSION,
        intermediate.campaign_dimension,
        ("stg_campaigns", "stg_ad_events"),
        "intermediate",
    ),
)

VIEW_MODELS = (
    Model("int_channel_performance", intermediate.channel_performance, _CHANNEL_INPUTS),
    Model(
        "int_platform_performance", intermediate.platform_performance, _PLATFORM_INPUTS
    ),
    Model(
        "int_daily_metrics",
        intermediate.daily_metrics,
        (CAMPAIGN_DAYS,),
        order_by=_ORDER_BY_DATE,
    ),
    Model("int_product_performance", intermediate.product_performance, _SALES_INPUTS),
)

MART_MODELS = (
    Model(
        "fct_campaign",
        marketing.campaign_scorecard,
        _PLATFORM_INPUTS,
        "marts_marketing",
    ),
    Model(
        "fct_channel_metrics",
        marketing.channel_metrics,
        _CHANNEL_INPUTS,
        "marts_marketing",
    ),
    Model(
        "fct_platform", marketing.platform_metrics, _PLATFORM_INPUTS, "marts_marketing"
    ),
    Model(
        "fct_conversion_funnel",
        marketing.conversion_funnel,
        _PLATFORM_INPUTS,
        "marts_marketing",
    ),
    Model(
        "fct_time_series",
        marketing.time_series,
        (CAMPAIGN_DAYS,),
        "marts_marketing",
        _ORDER_BY_DATE,
    ),
    Model(
        "mart_campaign_insights", marketing.campaign_insights, _CHANNEL_INPUTS, "marts"
    ),
    Model(
        "fct_product_sales",
        products.product_sales,
        (*_SALES_INPUTS, CAMPAIGN_DIMENSION),
        "marts_product",
        _ORDER_BY_REVENUE,
    ),
    Model(
        "fct_category_performance",
        products.category_performance,
        (*_SALES_INPUTS, "stg_campaigns", "int_product_performance"),
        "marts_product",
        _ORDER_BY_REVENUE,
    ),
)

MODELS = {
    model.name: model
    for model in (*STAGING_MODELS, *SHARED_MODELS, *VIEW_MODELS, *MART_MODELS)
}


def compute_model(name: str, read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Build a model's DataFrame, loading each input by name with `read_table`."""
    model = MODELS[name]
    return model.build(*map(read_table, model.reads))


def sort_model(name: str, df: DataFrame) -> DataFrame:
    """Sort a model at read time. Tables are stored unordered to avoid a sort on write."""
    order_by = MODELS[name].order_by
    return df if order_by is None else df.orderBy(order_by())
