"""SparkSession configuration and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Jobs that loop over batches reuse more plans than fit in the default 100-class codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column takes a third of plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, listing partitions on the driver is faster than running one task per directory.
LOCAL_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}

MAX_CONCURRENT_JOBS = 8


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the cluster configuration sets it."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()
    if is_local(spark):
        _apply_missing_settings(
            spark, {**LOCAL_DEFAULTS, **local_shuffle_settings(spark)}
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def local_shuffle_settings(spark: SparkSession) -> dict[str, str]:
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression unless the session sets a Parquet codec.

    Random string ids make up most of every table, and Snappy (Spark's default) cannot shrink them.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item concurrently, so that small jobs do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
