"""Point-in-time joins and reports, based on the data loaded as of an earlier time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lead, posexplode, sort_array

from tallyhouse.datasets import CONVERSIONS, LOADED_AT, PRODUCTS
from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.functions.money import from_cents, sum_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.functions.times import month_of
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.dedup import get_latest_records


def join_prices_as_of_purchase(
    conversions: DataFrame, product_log: DataFrame
) -> DataFrame:
    """Join each conversion to its product's last loaded price and category as of purchase time."""
    product_versions = get_latest_records(
        product_log, PRODUCTS, within=[LOADED_AT]
    ).drop("name")
    priced = as_of_join(
        conversions.select("conversion_id", "product_id", "timestamp", "revenue"),
        product_versions,
        ["product_id"],
        at=col("timestamp"),
        candidate_time=LOADED_AT,
        name="listed",
    )
    return priced.select(
        "conversion_id",
        "product_id",
        "revenue",
        col("listed.price").alias("list_price"),
        "listed.category",
        col("listed")[LOADED_AT].alias("price_loaded_at"),
        safe_divide("revenue", "listed.price").alias("paid_ratio"),
    )


def build_month_end_reports(conversion_log: DataFrame) -> DataFrame:
    """Return monthly sales as of the end of each load month, with deltas from the previous report.

    The log is deduplicated once, not once per report: a key's latest version in each month is valid
    until the month of its next version. Rows are aggregated by validity interval before being
    exploded across reports, so downstream row counts depend only on the number of months.
    """
    monthly_versions = get_latest_records(
        conversion_log.withColumn("known_from", month_of(LOADED_AT)),
        CONVERSIONS,
        ["known_from"],
    )
    next_version_month = lead("known_from").over(
        Window.partitionBy("conversion_id").orderBy("known_from")
    )
    interval_totals = (
        monthly_versions.withColumn("known_until", next_version_month)
        .groupBy(
            "known_from", "known_until", month_of("timestamp").alias("sales_month")
        )
        .agg(count("*").alias("conversions"), sum_cents("revenue").alias("cents"))
    )
    report_months = sort_array(collect_set("known_from").over(Window.partitionBy()))
    reports = (
        interval_totals.withColumn("report_months", report_months)
        .select("*", posexplode("report_months").alias("report", "report_month"))
        .filter(
            "report_month >= known_from AND (known_until IS NULL OR report_month < known_until)"
        )
        .groupBy("report", "report_month", "sales_month")
        .agg(F.sum("conversions").alias("conversions"), F.sum("cents").alias("cents"))
    )
    previous_report = (
        Window.partitionBy("sales_month").orderBy("report").rangeBetween(-1, -1)
    )

    def compute_delta(column: str) -> Column:
        return col(column) - coalesce_zero(F.sum(column).over(previous_report))

    return reports.select(
        "report_month",
        "sales_month",
        "conversions",
        from_cents("cents").alias("revenue"),
        compute_delta("conversions").alias("conversions_change"),
        from_cents(compute_delta("cents")).alias("revenue_change"),
    )
