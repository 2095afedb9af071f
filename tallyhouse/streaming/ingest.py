"""Streaming ingestion into the warehouse, or into a table deduplicated by ID."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.datasets import LOADED_AT, Dataset
from tallyhouse.functions.times import time_literal
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.operators.dedup import first_deliveries
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import AppendTable
from tallyhouse.streaming.job import StreamingJob

logger = logging.getLogger(__name__)


class RawIngest(StreamingJob):
    """Appends rows with load timestamps to raw and upserts the latest record per ID into staging.

    Files may arrive in any order: an older file inserts unseen IDs but never overwrites a newer
    version. A dataset must be loaded by either this job or the batch loader, not both.
    """

    def __init__(self, warehouse: Warehouse, dataset: Dataset):
        super().__init__(warehouse.folder / "streams" / dataset.name)
        self.dataset = dataset
        self.raw = warehouse.raw(dataset)
        self.staging = warehouse.staging(dataset)

    def start(
        self, stream: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        self.raw.create_if_missing()
        return super().start(stream, trigger_interval)

    def apply(self, df: DataFrame, batch_id: str) -> None:
        self.raw.append(df, piece=batch_id)
        self.staging.keep_greatest(df, self.dataset.precedence, batch_id)

    def read(self) -> DataFrame:
        return self.staging.read()


class DeduplicatingIngest(StreamingJob):
    """Deduplicates by ID, appending the first delivery and dropping all later ones.

    Files are not read in load order, so the earliest deliveries are buffered until all available
    files are read. This makes the result independent of micro-batch boundaries. A long-running job
    flushes the buffer after each micro-batch instead. Emitted rows cannot be retracted: an earlier
    delivery that arrives after its ID was emitted is logged and stored in `overtaken`.
    """

    def __init__(self, folder: Folder, dataset: Dataset):
        super().__init__(folder)
        self.dataset = dataset
        self.table = AppendTable(folder / dataset.name, dataset.raw_schema)
        self.overtaken = AppendTable(folder / "overtaken", dataset.raw_schema)
        self._held = AppendTable(
            folder / "held", dataset.raw_schema.add("is_new", "boolean")
        )
        self._keeps_running = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit each ID's earliest delivery so far, in the micro-batch where it arrives."""
        batch_time = unix_micros(current_timestamp())
        negated_load_time = (time_literal(datetime.min) - col(LOADED_AT)).alias(
            "earliness"
        )
        sort_key = struct(
            negated_load_time,
            *self.dataset.precedence,
            (-col("now")).alias("seniority"),
        )
        return (
            stream.withColumn("now", batch_time)
            .groupBy(self.dataset.key)
            .agg(F.max(sort_key), F.min("now"), F.max("now"))
            .toDF(self.dataset.key, "first", "since", "now")
            .filter(-col("first.seniority") == col("now"))
            .select(self.dataset.key, "first.*", expr("since = now AS is_new"))
        )

    def start(
        self, stream: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        self._keeps_running = trigger_interval is not None
        return super().start(stream, trigger_interval)

    def apply(self, df: DataFrame, batch_id: str) -> None:
        self._held.append(df, batch_id)
        if self._keeps_running:
            self._pass_on()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        self.start(stream).awaitTermination()
        self._pass_on()
        return self.read()

    def read(self) -> DataFrame:
        return self.table.read()

    def _pass_on(self) -> None:
        """Flush the buffer to a partition named after its last batch, retrying partial writes."""
        committed_id = max(self.table.finished_parts(), default="")
        for end_id in sorted(
            {*self.table.parts()[-1:], *self._held.parts()[-1:]} - {committed_id}
        ):
            partition = col("part")
            buffered_df = self._held.read_with_part().filter(
                (partition > committed_id) & (partition <= end_id)
            )
            is_new = F.max("is_new").over(Window.partitionBy(self.dataset.key))
            earliest_df = first_deliveries(
                buffered_df.withColumn("is_new", is_new), self.dataset
            )
            if not buffered_df.filter("NOT is_new").isEmpty():
                self._report(
                    self.overtaken.append(
                        earliest_df.filter("NOT is_new"), end_id
                    ).count()
                )
            self.table.append(earliest_df.filter("is_new"), end_id)
            committed_id = end_id

    def _report(self, late_count: int) -> None:
        if late_count:
            folder = self.overtaken.folder
            logger.warning(
                "%d ids were passed on before an older load; see %s", late_count, folder
            )
