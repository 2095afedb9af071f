"""Activity log compaction, which removes redelivered duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.datasets import LOADED_AT, Dataset
from tallyhouse.functions.times import month_of
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import read_table, write_partitions


def compact(log: DataFrame, dataset: Dataset, target: Folder) -> DataFrame:
    """Deduplicate the log's versions, write them partitioned by event month and return the result.

    Each version keeps its latest load timestamp, so the current record for every key is unchanged.
    """
    versions = log.groupBy(*dataset.columns).agg(F.max(LOADED_AT).alias(LOADED_AT))
    with_month = versions.withColumn("month", month_of("timestamp"))
    write_partitions(with_month, target, "month", keep_others=False)
    return read_table(target, dataset.raw_schema)


def build_compaction_report(
    before: DataFrame, after: DataFrame, dataset: Dataset
) -> DataFrame:
    """Report row counts before and after compaction per event month.

    Also includes the compacted log's distinct key count and latest load timestamp.
    """
    old_stats = before.groupBy(month_of("timestamp").alias("month")).agg(
        count("*").alias("rows_before")
    )
    new_stats = after.groupBy(month_of("timestamp").alias("new_month")).agg(
        count("*").alias("rows_after"),
        count_distinct(dataset.key).alias("distinct_events"),
        F.max(LOADED_AT).alias("newest_loaded_at"),
    )
    return old_stats.join(new_stats, col("month").eqNullSafe(col("new_month"))).drop(
        "new_month"
    )
