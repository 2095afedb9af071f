"""Producer-side jobs that publish pending rows as batch files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, format_string, lit

from tallyhouse.datasets import DATASETS, LOADED_AT, Dataset
from tallyhouse.functions.times import format_key_time
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.snapshot import Snapshot


def publish(
    snapshot: Snapshot, folder: Folder, datasets: Sequence[Dataset] = DATASETS
) -> Landing:
    """Publish a snapshot's pending batches to a landing zone and record the latest batch timestamp."""
    landing = Landing(folder)
    published = run_concurrently(
        folder.spark,
        lambda dataset: landing.publish(dataset, snapshot.landing(dataset)),
        datasets,
    )
    if batch_timestamps := [batch.at for batches in published for batch in batches]:
        landing.publish_metadata(max(batch_timestamps))
    return landing


def summarize_landing(landing: Landing) -> DataFrame:
    """Count rows and distinct IDs per object key by reading the batch files."""
    ids_df = union_by_name(
        landing.read_all(dataset).select(
            lit(dataset.name).alias("dataset"), LOADED_AT, col(dataset.key).alias("id")
        )
        for dataset in DATASETS
    )
    object_key = format_string("%s/%s.parquet", "dataset", format_key_time(LOADED_AT))
    return (
        ids_df.groupBy("dataset", LOADED_AT)
        .agg(count("*").alias("row_count"), count_distinct("id").alias("distinct_ids"))
        .select(object_key.alias("object_key"), "dataset", "row_count", "distinct_ids")
    )
