"""Approximate percentiles of conversion revenue, using quantile summaries to avoid a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.times import month_of
from tallyhouse.models.intermediate import with_category

PERCENTILES = (50, 90, 99)

# The relative rank error of a percentile is at most 1 / ACCURACY.
ACCURACY = 2_000


def estimate_revenue_percentiles(
    conversions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return conversion counts and approximate revenue percentiles per category and month.

    Conversions with null revenue are excluded. Percentiles are observed values, not interpolated.
    """
    quantiles = [percent / 100 for percent in PERCENTILES]
    return (
        with_category(conversions.filter(all_not_null("revenue")), products)
        .groupBy("category", month_of("timestamp").alias("month"))
        .agg(
            count("*").alias("conversions"),
            percentile_approx("revenue", quantiles, ACCURACY).alias("values"),
        )
        .withColumns(
            {f"p{percent}": col("values")[i] for i, percent in enumerate(PERCENTILES)}
        )
        .drop("values")
    )
