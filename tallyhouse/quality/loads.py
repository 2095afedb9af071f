"""Load auditing and late-arrival monitoring for the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, lit

from tallyhouse.datasets import LOADED_AT, Dataset
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.times import as_date
from tallyhouse.operators.dedup import first_deliveries
from tallyhouse.operators.joins import union_by_name


def audit(logs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Report new ids, corrections, redeliveries and the longest load gap by dataset and load date.

    A correction is the first delivery of a new version of an existing id. A redelivery is any
    subsequent delivery of the same version.
    """
    load_counts = (
        union_by_name(
            _get_first_load_times(log, dataset) for dataset, log in logs.items()
        )
        .groupBy("dataset", LOADED_AT)
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("row", "version", "id")
            )
        )
    )
    previous_load_time = lag(LOADED_AT).over(
        Window.partitionBy("dataset").orderBy(LOADED_AT)
    )
    return (
        load_counts.withColumn(
            "gap_seconds", (col(LOADED_AT) - previous_load_time).cast("long")
        )
        .groupBy("dataset", as_date(LOADED_AT).alias("load_date"))
        .agg(
            count("*").alias("loads"),
            F.sum("row").alias("row_count"),
            F.sum("id").alias("new_ids"),
            (F.sum("version") - F.sum("id")).alias("corrections"),
            (F.sum("row") - F.sum("version")).alias("redeliveries"),
            F.max("gap_seconds").alias("longest_gap_seconds"),
        )
    )


def _get_first_load_times(log: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the load time of every row, and the earliest load time of each version and id."""
    first_load_time = F.min(LOADED_AT).alias(LOADED_AT)
    versions = log.groupBy(*dataset.columns).agg(first_load_time)
    dfs_by_kind = {
        "row": log,
        "version": versions,
        "id": log.groupBy(dataset.key).agg(first_load_time),
    }
    return union_by_name(
        df.selectExpr(f"'{dataset.name}' AS dataset", f"'{kind}' AS kind", LOADED_AT)
        for kind, df in dfs_by_kind.items()
    )


def compute_arrival_delays(logs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count each dataset's ids by the calendar days between their event date and first load."""
    days_late = datediff(as_date(LOADED_AT), as_date("timestamp")).alias("days_late")
    delays = union_by_name(
        first_deliveries(log, dataset).select(
            lit(dataset.name).alias("dataset"), days_late
        )
        for dataset, log in logs.items()
    )
    arrival_counts = (
        delays.filter(all_not_null("days_late"))
        .groupBy("dataset", "days_late")
        .agg(count("*").alias("arrivals"))
    )
    dataset_window = Window.partitionBy("dataset")
    cumulative_arrivals = F.sum("arrivals").over(dataset_window.orderBy("days_late"))
    return arrival_counts.withColumn(
        "cumulative_share", cumulative_arrivals / F.sum("arrivals").over(dataset_window)
    )
