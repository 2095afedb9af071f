"""Apply late-arriving rows and corrections so that stored tables match a full refresh.

Each completed restatement checkpoints the loads it processed and the staging versions that the
daily campaign table reflects. The next run processes only new loads and recomputes only the dates
of rows added to or removed from staging since then, by any job. Merging a load is idempotent, so
if a run fails before writing its checkpoint, the next run recovers.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.datasets import ACTIVITY_DATASETS, DATASETS, LOADED_AT, Dataset
from tallyhouse.functions.times import format_key_time
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.plans import incremental
from tallyhouse.session import run_concurrently


class Loads(NamedTuple):
    """Loads of one dataset: their `names`, and timestamped `rows` with the load name in `load`."""

    names: Collection[str]
    rows: DataFrame

    @classmethod
    def of_batches(cls, batches_df: DataFrame) -> Loads:
        """Create one load per distinct load timestamp, i.e. one per batch file."""
        labeled_df = batches_df.withColumn("load", format_key_time(LOADED_AT))
        return cls(
            [row.load for row in labeled_df.select("load").distinct().collect()],
            labeled_df,
        )


class _RestatementProgress(NamedTuple):
    origin: int
    version: int
    loads: list[str]


class RestatementRunner:
    """Runs restatements for one warehouse, persisting all state in that warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._records = warehouse.folder / "restatements"

    def has_run(self) -> bool:
        return bool(self._records.names())

    def absorb(self, load_sets: Mapping[Dataset, Loads]) -> dict[Dataset, list[str]]:
        """Merge unprocessed loads of any age into staging and restate; return their names."""
        progress = {
            dataset: self._progress(dataset)
            for dataset in {*load_sets, *ACTIVITY_DATASETS}
        }
        new_loads = {
            dataset: sorted({*load_sets[dataset].names} - {*progress[dataset].loads})
            for dataset in load_sets
        }

        def merge_into_staging(dataset: Dataset) -> None:
            updates_df = load_sets[dataset].rows.filter(
                col("load").isin(new_loads[dataset])
            )
            self.warehouse.staging(dataset).keep_greatest(
                updates_df, dataset.precedence
            )

        def get_staging_changes(dataset: Dataset) -> DataFrame | None:
            return self.warehouse.staging(dataset).changes_since(
                progress[dataset].version
            )

        run_concurrently(
            self.warehouse.spark,
            merge_into_staging,
            [dataset for dataset in new_loads if new_loads[dataset]],
        )
        incremental.restate_dates_of(
            self.warehouse, list(map(get_staging_changes, ACTIVITY_DATASETS))
        )
        self.record(new_loads)
        return new_loads

    def record(self, processed_loads: Mapping[Dataset, Collection[str]]) -> None:
        """Checkpoint these loads as staged and the daily campaign table as in sync with staging."""
        checkpoint = {}
        for dataset in DATASETS:
            staging = self.warehouse.staging(dataset)
            loads = sorted(
                {*self._progress(dataset).loads, *processed_loads.get(dataset, ())}
            )
            checkpoint[dataset.name] = _RestatementProgress(
                staging.origin(), staging.version(), loads
            )._asdict()
        self._records.write_record(f"{len(self._records.names()):09d}.json", checkpoint)

    def _progress(self, dataset: Dataset) -> _RestatementProgress:
        """Return the latest checkpoint, or empty progress if none exists or staging was rebuilt."""
        if checkpoint_names := self._records.names():
            progress = _RestatementProgress(
                **self._records.read_record(checkpoint_names[-1])[dataset.name]
            )
            if progress.origin == self.warehouse.staging(dataset).origin():
                return progress
        return _RestatementProgress(origin=0, version=0, loads=[])
