"""The four campaign performance measures and the rates derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.datasets import LOADED_AT
from tallyhouse.functions.columns import ColumnOrName, named
from tallyhouse.functions.money import sum_amounts
from tallyhouse.functions.ratios import per_mille, safe_divide

MEASURES = ("impressions", "clicks", "conversions", "revenue")


def totals() -> dict[str, Column]:
    """Return aggregate expressions for the sum of each measure and the latest load timestamp."""
    return {
        "impressions": F.sum("impressions"),
        "clicks": F.sum("clicks"),
        "conversions": F.sum("conversions"),
        "revenue": sum_amounts("revenue"),
        LOADED_AT: F.max(LOADED_AT),
    }


def roll_up(performance: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum the measures to a coarser grain. Column names are preserved, so calls can be chained."""
    return performance.groupBy(*keys).agg(*named(totals()))


def prefixed_measures(prefix: str) -> list[Column]:
    return [col(name).alias(f"{prefix}_{name}") for name in MEASURES]


def click_through_rate() -> Column:
    return safe_divide("clicks", "impressions")


def conversion_rate() -> Column:
    return safe_divide("conversions", "clicks")


def average_order_value() -> Column:
    return safe_divide("revenue", "conversions")


def revenue_per_click() -> Column:
    return safe_divide("revenue", "clicks")


def revenue_per_mille() -> Column:
    return per_mille("revenue", "impressions")
