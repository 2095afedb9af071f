"""Shared streaming job support: checkpointing, idempotent writes and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import defaults, is_local, local_shuffle_settings
from tallyhouse.sources.files import Folder

# Late data is never dropped, so state is unbounded and must be kept off the heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in one directory.

    After a failure, Spark replays the last micro-batch with the same rows and batch ID. Every
    write is keyed by that ID and is idempotent, so a job can be stopped at any point and resumed
    without data loss or duplicates.
    """

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch to the tables. Batch IDs sort in processing order."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Poll for files every `trigger_interval`, or if None, process available files and stop.

        The number of state partitions is fixed on first start to the session's shuffle partitions.
        It defaults to one per core only in a local session that does not set them.
        """
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(lambda df, batch_id: self.apply(df, f"{batch_id:09d}"))
            .trigger(**trigger)
        )
        shuffle_config = (
            local_shuffle_settings(self.spark) if is_local(self.spark) else {}
        )
        with defaults(
            stream.sparkSession, _ROCKSDB_STATE_STORE_CONFIG | shuffle_config
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each key once, in its first micro-batch, with `agg_exprs` over its rows in that batch.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle and can resolve
    conflicting rows. In a stream, `current_timestamp` is the micro-batch timestamp, even on replay.
    Each output micro-batch must be evaluated exactly once, because evaluation commits the state.
    """
    return (
        stream.withColumn("_arrived", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_arrived") == F.max("_arrived")).alias("_is_new"), *agg_exprs)
        .filter("_is_new")
        .drop("_is_new")
    )
