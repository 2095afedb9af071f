"""Data quality checks on the staged datasets, each reported with its failure count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, struct, when

from tallyhouse.datasets import (
    AD_EVENTS,
    CAMPAIGNS,
    CLICK,
    CONVERSIONS,
    IMPRESSION,
    PRODUCTS,
    USERS,
    Dataset,
)
from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.operators.joins import union_by_name

# Per dataset, maps (column, check) to its SQL failure condition. Nulls pass all of these checks.
VALUE_CHECKS = {
    AD_EVENTS: {
        (
            "event_type",
            "accepted_values",
        ): f"event_type NOT IN ('{IMPRESSION}', '{CLICK}')"
    },
    PRODUCTS: {("price", "positive"): "price <= 0"},
    CONVERSIONS: {("revenue", "positive"): "revenue <= 0"},
    CAMPAIGNS: {("end_date", "date_order"): "end_date < start_date"},
}

# Maps each dataset to the parent datasets that its foreign keys reference.
FOREIGN_KEYS = {
    AD_EVENTS: (USERS, CAMPAIGNS),
    CONVERSIONS: (USERS, PRODUCTS, CAMPAIGNS),
}


def run_checks(logs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Validate each log's latest records; return `checked_rows` and `failing_rows` per check.

    Checks every id for duplicates in its log (`repeated`) and every other column for nulls
    (`not_null`). Also runs `VALUE_CHECKS` and a `relationship` check for each of `FOREIGN_KEYS`.
    """
    results = []
    for dataset, log in logs.items():
        latest_df = _get_latest_with_delivery_counts(log, dataset)
        checks = [_run_row_checks(latest_df, dataset)]
        for parent in FOREIGN_KEYS.get(dataset, ()):
            checks.append(
                _check_referential_integrity(latest_df, logs[parent].select(parent.key))
            )
        results.append(union_by_name(checks).withColumn("dataset", lit(dataset.name)))
    return union_by_name(results).select(
        "dataset", "column_name", "check_name", "checked_rows", "failing_rows"
    )


def _get_latest_with_delivery_counts(log: DataFrame, dataset: Dataset) -> DataFrame:
    latest_df = log.groupBy(dataset.key).agg(
        F.max(struct(*dataset.precedence)).alias("row"), count("*").alias("deliveries")
    )
    return latest_df.select("row.*", "deliveries")


def _run_row_checks(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Run all row-level checks in a single pass."""
    failure_conditions = {
        (dataset.key, "repeated"): "deliveries > 1",
        **{(name, "not_null"): f"`{name}` IS NULL" for name in dataset.attributes},
        **VALUE_CHECKS.get(dataset, {}),
    }
    failure_counts_sql = ", ".join(
        f"struct('{column}' AS column_name, '{check}' AS check_name, "
        f"count_if({condition}) AS failing_rows)"
        for (column, check), condition in failure_conditions.items()
    )
    totals = df.selectExpr(
        "count(*) AS checked_rows", f"array({failure_counts_sql}) AS checks"
    )
    return totals.select("checked_rows", inline("checks"))


def _check_referential_integrity(df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Count orphaned rows, aggregating by foreign key first so a hot key is looked up only once.

    Reading `deliveries`, as the row checks do, lets Spark reuse one log shuffle across all checks.
    """
    (key_column,) = parent_keys.columns
    combined_keys = union_by_name(
        [
            df.select(key_column, "deliveries"),
            parent_keys.withColumn("known", lit(True)),
        ]
    )
    key_counts = combined_keys.groupBy(key_column).agg(
        count("deliveries").alias("uses"), F.max("known").alias("known")
    )
    is_orphaned = col(key_column).isNotNull() & col("known").isNull()
    return key_counts.agg(
        lit(key_column).alias("column_name"),
        lit("relationship").alias("check_name"),
        coalesce_zero(F.sum("uses")).alias("checked_rows"),
        coalesce_zero(F.sum(when(is_orphaned, col("uses")))).alias("failing_rows"),
    )
