"""Exactly-once ingestion of batch files into the raw tables.

A batch is marked as finished only after all its writes succeed, and every write is idempotent.
An interrupted run can therefore be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.datasets import DATASETS, LOADED_AT, Dataset
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import Batch, Landing

logger = logging.getLogger(__name__)


def get_manifest_keys(manifest_df: DataFrame) -> set[str]:
    """Collect a manifest's distinct object keys: one per file, as in a directory listing."""
    return {
        row.object_key for row in manifest_df.select("object_key").distinct().collect()
    }


class Loader:
    """Loads batches from a landing zone into a warehouse, which also stores all load state."""

    def __init__(self, landing: Landing, warehouse: Warehouse):
        self.landing = landing
        self.warehouse = warehouse

    def pending(self, dataset: Dataset) -> list[Batch]:
        """Return the dataset's batches that are not marked as finished, oldest first."""
        finished = set(self._records("finished", dataset).names())
        return [
            batch
            for batch in self.landing.batches(dataset)
            if _record_file_name(batch) not in finished
        ]

    def load_listed(self, object_keys: Collection[str]) -> list[Batch]:
        """Append the pending batches listed in `object_keys` to the raw tables, and return them.

        Metadata keys and keys without a file are ignored. If any listed file is unreadable, the
        error identifies it and nothing is loaded.
        """
        batches = [
            batch
            for dataset in DATASETS
            for batch in self.pending(dataset)
            if batch.key in object_keys
        ]
        self.landing.check(batches)

        def load_dataset(dataset: Dataset) -> None:
            self.warehouse.raw(dataset).create_if_missing()
            if dataset_batches := [
                batch for batch in batches if batch.dataset == dataset
            ]:
                self.append_raw(dataset_batches)
                self._finish(dataset_batches)

        run_concurrently(self.warehouse.spark, load_dataset, DATASETS)
        return batches

    def load_valid(self, dataset: Dataset) -> dict[Batch, str]:
        """Append pending batches that pass schema validation; return rejection reasons for the rest.

        Rejected batches are also logged and recorded. They stay pending, so a repaired file is
        picked up by the next run.
        """
        batches = self.pending(dataset)
        rejected = self.landing.faults(batches)
        for batch, reason in rejected.items():
            logger.warning("rejected %s: %s", batch.key, reason)
            report = {"object_key": batch.key, "fault": reason}
            self._records("rejected", dataset).write_record(
                _record_file_name(batch), report
            )
        self.warehouse.raw(dataset).create_if_missing()
        if accepted := [batch for batch in batches if batch not in rejected]:
            self.append_raw(accepted)
            self._finish(accepted)
        return rejected

    def load_and_stage(self, batches: Sequence[Batch]) -> None:
        """Append batches of one dataset to raw and merge them into staging, in one pass each."""
        if not batches:
            return
        dataset = batches[0].dataset
        self.landing.check(batches)
        self.append_raw(batches)
        df = self.landing.read(batches)
        self.warehouse.staging(dataset).keep_greatest(df, dataset.precedence)
        self._finish(batches)

    def append_raw(self, batches: Sequence[Batch]) -> None:
        """Append one dataset's batches to raw with load timestamps; the first step of every load."""
        self.warehouse.raw(batches[0].dataset).append(self.landing.read(batches))

    def _finish(self, batches: Iterable[Batch]) -> None:
        for batch in batches:
            finished_folder = self._records("finished", batch.dataset)
            finished_folder.write_record(
                _record_file_name(batch), {"object_key": batch.key}
            )
            logger.info("loaded %s", batch.key)

    def _records(self, status: str, dataset: Dataset) -> Folder:
        return self.warehouse.folder / "loads" / status / dataset.name


def _record_file_name(batch: Batch) -> str:
    return f"{batch.name}.json"


def summarize_raw_tables(
    warehouse: Warehouse, loaded_batches: Collection[Batch]
) -> DataFrame:
    """Count raw rows per dataset and load timestamp, both in total and from `loaded_batches`."""

    def read_load_metadata(dataset: Dataset) -> DataFrame:
        batch_names = [
            batch.name for batch in loaded_batches if batch.dataset == dataset
        ]
        is_new = col("load").isin(batch_names).alias("is_new")
        df = warehouse.raw(dataset).read_with_load()
        return df.select(lit(dataset.name).alias("dataset"), LOADED_AT, is_new)

    return (
        union_by_name(map(read_load_metadata, DATASETS))
        .groupBy("dataset", LOADED_AT)
        .agg(count("*").alias("row_count"), count_if("is_new").alias("appended_rows"))
    )
