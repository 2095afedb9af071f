"""Reconcile revenue between the campaign marts and product marts.

Campaign marts count a conversion only if its campaign had an ad event on the same day; product
marts count it if its product is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tallyhouse.functions.columns import coalesce_zero, all_not_null
from tallyhouse.functions.money import from_cents, sum_cents
from tallyhouse.functions.times import as_date, month_of
from tallyhouse.operators.joins import skew_join, union_by_name

_PRODUCT_REVENUE_CATEGORIES = ("product_mart", "unknown_product")
_CAMPAIGN_REVENUE_CATEGORIES = ("campaign_mart", "unknown_campaign", "unattributed")


def unattributed(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return unattributed conversions with the reason and the campaign's last prior ad event date.

    Windows run over daily aggregates, so each campaign's partition has at most one row per date.
    """
    dated_conversions = conversions.select(
        "conversion_id", "campaign_id", as_date("timestamp").alias("date"), "revenue"
    )
    campaign_window = Window.partitionBy("campaign_id")
    prior_days_window = campaign_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_activity = (
        _aggregate_daily_campaign_activity(events, conversions)
        .withColumn("has_any_event", F.max("has_event").over(campaign_window))
        .withColumn(
            "last_event_date",
            expr("max(IF(has_event, date, NULL))").over(prior_days_window),
        )
        .filter(col("conversions") > 0)
    )
    reason = (
        when(col("campaign_id").isNull(), "no_campaign")
        .when(col("date").isNull(), "no_timestamp")
        .when(~col("has_any_event"), "campaign_without_events")
        .when(~col("has_event"), "no_event_that_day")
    )
    return (
        skew_join(
            dated_conversions,
            daily_activity,
            ["campaign_id", "date"],
            spread_by="conversion_id",
        )
        .select(*dated_conversions.columns, reason.alias("reason"), "last_event_date")
        .filter(all_not_null("reason"))
    )


def reconcile_revenue(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame, products: DataFrame
) -> DataFrame:
    """Break down monthly revenue under both the product mart and campaign mart inclusion rules.

    Only the ids of `campaigns` and `products` are used, so these may be raw logs.
    """
    product_sales = conversions.groupBy(
        "product_id", month_of("timestamp").alias("month")
    ).agg(count("*").alias("conversions"), sum_cents("revenue").alias("cents"))
    product_revenue_category = when(col("known"), "product_mart").otherwise(
        "unknown_product"
    )
    is_attributed = col("has_event") & all_not_null("campaign_id", "date")
    campaign_revenue_category = (
        when(~is_attributed, "unattributed")
        .when(col("known"), "campaign_mart")
        .otherwise("unknown_campaign")
    )
    campaign_sales = _aggregate_daily_campaign_activity(events, conversions).filter(
        col("conversions") > 0
    )
    categorized_revenue = union_by_name(
        [
            _flag_known_keys(product_sales, products, "product_id").select(
                "month", "conversions", "cents", product_revenue_category.alias("share")
            ),
            _flag_known_keys(campaign_sales, campaigns, "campaign_id").select(
                month_of("date").alias("month"),
                "cents",
                campaign_revenue_category.alias("share"),
            ),
        ]
    )

    def sum_revenue(*categories: str) -> Column:
        return from_cents(
            coalesce_zero(F.sum(when(col("share").isin(*categories), col("cents"))))
        )

    return categorized_revenue.groupBy("month").agg(
        F.sum("conversions").alias("conversions"),
        sum_revenue(*_PRODUCT_REVENUE_CATEGORIES).alias("total_revenue"),
        *(
            sum_revenue(name).alias(f"{name}_revenue")
            for name in _PRODUCT_REVENUE_CATEGORIES + _CAMPAIGN_REVENUE_CATEGORIES
        ),
    )


def _aggregate_daily_campaign_activity(
    events: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return sales totals and a `has_event` flag for each campaign and date with any activity."""
    campaign_events = events.filter(all_not_null("campaign_id")).select(
        "campaign_id", "timestamp"
    )
    purchases = conversions.select(
        "campaign_id", "timestamp", "revenue", lit(1).alias("bought")
    )
    return (
        union_by_name([campaign_events, purchases])
        .groupBy("campaign_id", as_date("timestamp").alias("date"))
        .agg(
            F.max(col("bought").isNull()).alias("has_event"),
            count("bought").alias("conversions"),
            sum_cents("revenue").alias("cents"),
        )
    )


def _flag_known_keys(
    df: DataFrame, dimension_df: DataFrame, join_key: str
) -> DataFrame:
    return df.join(
        dimension_df.select(join_key, lit(True).alias("known")).distinct(),
        join_key,
        "left",
    )
