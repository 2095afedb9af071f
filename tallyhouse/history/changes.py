"""Change data capture (CDC) and version histories for any dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, size, struct, when

from tallyhouse.datasets import LOADED_AT, Dataset
from tallyhouse.functions.columns import matching_labels
from tallyhouse.operators.dedup import get_latest_records


def build_change_feed(
    log: DataFrame, incoming: DataFrame, dataset: Dataset
) -> DataFrame:
    """Compare the latest incoming record for each key with its current record.

    `change_type` is insert, stale (not newer than the current record), unchanged or update, and an
    update lists its `changed_columns`. The `old` and `new` structs hold the two records.
    """

    def get_latest_as_struct(df: DataFrame, alias: str) -> DataFrame:
        record = struct(*dataset.precedence).alias(alias)
        return get_latest_records(df, dataset).select(dataset.key, record)

    joined = get_latest_as_struct(incoming, "new").join(
        get_latest_as_struct(log, "old"), dataset.key, "left"
    )
    old, new = col("old"), col("new")
    is_newer = new[LOADED_AT] > old[LOADED_AT]
    differences = {
        name: is_newer & ~new[name].eqNullSafe(old[name]) for name in dataset.attributes
    }
    change_type = (
        when(old.isNull(), "insert")
        .when(~is_newer, "stale")
        .when(size("changed_columns") == 0, "unchanged")
        .otherwise("update")
    )
    return joined.withColumn("changed_columns", matching_labels(differences)).select(
        dataset.key, change_type.alias("change_type"), "changed_columns", "old", "new"
    )


def build_version_history(log: DataFrame, dataset: Dataset) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and version; `valid_to` is exclusive.

    The log is first deduplicated to one row per key and load, so the size of each window partition
    is bounded by the number of loads.
    """
    attributes = struct(*dataset.attributes)
    window = Window.partitionBy(dataset.key).orderBy(LOADED_AT)
    changes = (
        get_latest_records(log, dataset, within=[LOADED_AT])
        .withColumn("_same", attributes.eqNullSafe(lag(attributes).over(window)))
        .filter(~col("_same"))
    )
    return changes.select(
        dataset.key,
        row_number().over(window).alias("version"),
        *dataset.attributes,
        col(LOADED_AT).alias("valid_from"),
        lead(LOADED_AT).over(window).alias("valid_to"),
    ).withColumn("is_current", col("valid_to").isNull())
