"""Read raw logs, pending batches and the producer's manifest from a data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.datasets import AD_EVENTS, BATCH_AT, LOADED_AT, Dataset
from tallyhouse.operators.dedup import (
    get_latest_records,
    current_rows_in_buckets,
    get_latest_records_without_repartition,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.skew import fits_broadcast
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import stream_table

MANIFEST_SCHEMA = "object_key string, run_at timestamp_ntz"
HOLDOUT_SCHEMA = (
    "campaign_id string, user_id string, held_out boolean, entered_at timestamp_ntz"
)


def raw_table_name(dataset: Dataset) -> str:
    return f"raw_{dataset.name}.parquet"


class Snapshot:
    """A folder of `raw_<dataset>.parquet`, `landing_<dataset>.parquet`, `batch_manifest.parquet`.

    Each may be a file or a folder of files, and only those that a job reads need exist. The `raw`
    folder of a warehouse is such a snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read all loaded rows, including duplicates and old versions."""
        return self._read(raw_table_name(dataset), dataset.raw_schema)

    def logs(self, datasets: Iterable[Dataset]) -> dict[Dataset, DataFrame]:
        return {dataset: self.raw(dataset) for dataset in datasets}

    def current(self, dataset: Dataset) -> DataFrame:
        """Return the latest record for each id."""
        return get_latest_records(self.raw(dataset), dataset)

    def current_in_buckets(self, dataset: Dataset) -> DataFrame:
        """Return the same records as `current`, for the initial load of a keyed table."""
        return current_rows_in_buckets(self.raw(dataset), dataset)

    def stream(
        self, *datasets: Dataset, files_per_trigger: int | None = None
    ) -> DataFrame:
        """Union raw logs into one stream that reads existing data first, then each new load."""
        return union_by_name(
            stream_table(
                self.folder / raw_table_name(dataset),
                dataset.raw_schema,
                files_per_trigger,
            )
            for dataset in datasets
        )

    def landing(self, dataset: Dataset) -> DataFrame:
        """Read the rows of batches that have not been loaded yet, with their `batch_at`."""
        return self._read(f"landing_{dataset.name}.parquet", dataset.landing_schema)

    def arrivals(self, dataset: Dataset) -> DataFrame:
        """Return pending rows as they will be loaded, with the batch timestamp as `LOADED_AT`."""
        return self.landing(dataset).withColumnRenamed(BATCH_AT, LOADED_AT)

    def manifest(self) -> DataFrame:
        """Read the object keys reported by producer runs."""
        return self._read("batch_manifest.parquet", StructType.fromDDL(MANIFEST_SCHEMA))

    def holdouts(self) -> DataFrame:
        """Read the holdout test assignments: each user's group and entry time per campaign."""
        return self._read(
            "campaign_holdouts.parquet", StructType.fromDDL(HOLDOUT_SCHEMA)
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet((self.folder / name).path)
        return df.select(*schema.names)


def current(spark: SparkSession, data_dir: str, *datasets: Dataset) -> list[DataFrame]:
    """Read the latest records of each given dataset from a data directory, for analysis.

    Ad events far outnumber the rest, so a large event log is deduplicated without a full shuffle.
    """
    snapshot = Snapshot(spark, data_dir)

    def read_latest(dataset: Dataset) -> DataFrame:
        if dataset == AD_EVENTS and not fits_broadcast(raw_df := snapshot.raw(dataset)):
            return get_latest_records_without_repartition(raw_df, dataset)
        return snapshot.current(dataset)

    return list(map(read_latest, datasets))
