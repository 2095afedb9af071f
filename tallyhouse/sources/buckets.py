"""Read and write bucketed Parquet tables, so that joins on the bucket column avoid shuffling them.

Spark only reads bucketing metadata from its catalog, so a directory is temporarily registered as
an external table while it is written or opened. Dropping that table does not delete the files.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import largest_input_bytes
from tallyhouse.session import shuffle_partitions, table_writer
from tallyhouse.sources.files import SUCCESS_MARKER_OPTIONS, Folder

_PAGE_ROWS = 1_000

# Target bytes of input files per bucket. The same rows are much larger in memory.
BUCKET_BYTES_SETTING = "spark.tallyhouse.bucketBytes"
DEFAULT_BUCKET_BYTES = 16 * 1024 * 1024


def bucket_count(df: DataFrame) -> int:
    """Return the bucket count: one per shuffle partition, or more if buckets would be too large.

    A single task sorts an entire bucket, both on write and in every join.
    """
    spark = df.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
    return min(
        max(
            shuffle_partitions(spark), math.ceil(largest_input_bytes(df) / bucket_bytes)
        ),
        max_buckets,
    )


def write_buckets(
    df: DataFrame,
    folder: Folder,
    bucket_column: str,
    num_buckets: int,
    sort_column: str,
) -> None:
    """Write one file per bucket into an empty directory.

    Filters on `sort_column` can skip Parquet pages, and equality or IN filters on `bucket_column`
    can skip row groups using Bloom filters.
    """
    options = {
        **SUCCESS_MARKER_OPTIONS,
        "parquet.page.row.count.limit": _PAGE_ROWS,
        f"parquet.bloom.filter.enabled#{bucket_column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    repartitioned_df = df.repartition(num_buckets, bucket_column)
    writer = (
        table_writer(repartitioned_df)
        .bucketBy(num_buckets, bucket_column)
        .sortBy(sort_column)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=folder.uri, **options)


def read_buckets(
    folder: Folder, schema: StructType, bucket_column: str, num_buckets: int
) -> DataFrame:
    with _temporary_table_name(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS LOCATION :location",
            {"location": folder.uri},
        )
        return folder.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
