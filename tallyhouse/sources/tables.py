"""Plain Parquet tables that are overwritten in full or by partition.

All writes are idempotent: a retry replaces the output of the previous attempt.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StringType, StructType

from tallyhouse.datasets import LOADED_AT, Dataset
from tallyhouse.functions.times import KEY_TIME_FORMAT, format_key_time, time_literal
from tallyhouse.operators.skew import estimated_bytes
from tallyhouse.session import table_writer
from tallyhouse.sources.files import SUCCESS_MARKER_OPTIONS, Folder
from tallyhouse.sources.workspace import materialized, create_small_dataframe

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Name suffix for imported loads, whose load timestamps were assigned externally.
IMPORTED_LOAD_SUFFIX = "-history"

_TASK_BYTES = 128 * 1024 * 1024

# Spark's file source ignores a file that is more than this much older than the newest one it has
# seen. Late-arriving files must be loaded regardless of their age.
_MAX_FILE_AGE = "36500d"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name and cast them to `schema`. Raise ValueError if any are missing."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.to(schema)


def overwrite_table(df: DataFrame, table: Folder) -> DataFrame:
    """Overwrite a table with `df` and return a DataFrame that reads the written data."""
    table_writer(df).mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
        table.path
    )
    return table.spark.read.schema(df.schema).parquet(table.path)


def read_table(table: Folder, schema: StructType) -> DataFrame:
    """Read a table with `schema`, or return an empty DataFrame if it does not exist yet."""
    if not table.exists():
        return create_small_dataframe(table.spark, [], schema)
    return table.spark.read.schema(schema).parquet(table.path).select(*schema.names)


def stream_table(
    table: Folder, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a table's existing and new files, searching subdirectories recursively."""
    reader = table.spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge=_MAX_FILE_AGE
    )
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table.path)


def write_partitions(
    df: DataFrame, table: Folder, column: str, *, keep_others: bool
) -> None:
    """Write `df` partitioned by `column`. Each task writes a file per partition value it holds."""
    (
        table_writer(df)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(column)
        .parquet(table.path)
    )


def add_string_field(schema: StructType, name: str) -> StructType:
    return StructType(list(schema)).add(name, StringType())


class DoubleBufferedTable:
    """A fully overwritten table whose new version becomes visible only once it is complete.

    The table has two copies. A write overwrites the inactive copy and then gives it the higher
    version number, so existing readers are unaffected until the second write after their read.
    """

    _NUMBER = "_version.json"

    def __init__(self, folder: Folder):
        self.folder = folder
        self.copies = [folder / "a", folder / "b"]

    def current(self) -> Folder:
        """Return the directory of the latest committed version."""
        latest = max(self.copies, key=self._version)
        if not self._version(latest):
            raise FileNotFoundError(f"{self.folder} has not been built")
        return latest

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(self.current().path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as the new version and return the written rows."""
        inactive, active = sorted(self.copies, key=self._version)
        written_df = overwrite_table(df, inactive)
        inactive.write_record(self._NUMBER, {"version": self._version(active) + 1})
        return written_df

    def _version(self, copy: Folder) -> int:
        return (
            copy.read_record(self._NUMBER)["version"]
            if (copy / self._NUMBER).exists()
            else 0
        )


class AppendTable:
    """An append-only table of named partitions. Appending a partition again overwrites it.

    If `sort_by` is set, files are sorted by that column so filters on it can skip most of a file.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, sort_by: str | None = None
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.sort_by = sort_by

    def append(self, df: DataFrame, partition: str) -> DataFrame:
        """Write `df` to the given partition and return the written rows."""
        df = conform_to_schema(df, self.schema)
        sorted_df = (
            df if self.sort_by is None else df.sortWithinPartitions(self.sort_by)
        )
        return overwrite_table(sorted_df, self.folder / f"part={partition}")

    def read(self) -> DataFrame:
        return read_table(self.folder, self.schema)

    def parts(self) -> list[str]:
        return [name.removeprefix("part=") for name in self.folder.names()]

    def finished_parts(self) -> list[str]:
        return [name.removeprefix("part=") for name in self.folder.finished_names()]

    def parts_before(self, partition: str) -> list[str]:
        return [name for name in self.folder.names() if name < f"part={partition}"]

    def read_before(self, partition: str) -> DataFrame:
        """Read the partitions whose names sort before `partition`."""
        paths = [(self.folder / name).path for name in self.parts_before(partition)]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def read_with_part(self) -> DataFrame:
        return read_table(self.folder, add_string_field(self.schema, "part"))


class RawTable:
    """A dataset's append-only log, partitioned by load.

    Each partition value starts with the latest load timestamp it can contain, so reads of recent
    loads can prune older partitions.
    """

    def __init__(self, folder: Folder, dataset: Dataset):
        self.folder = folder
        self.schema = dataset.raw_schema

    def create_if_missing(self) -> None:
        """Create an empty table with the declared schema so any Parquet reader can open it."""
        if not self.folder.exists():
            empty_df = create_small_dataframe(self.folder.spark, [], self.schema)
            overwrite_table(empty_df, self.folder / "load=00000000_000000")

    def import_history(self, df: DataFrame) -> None:
        """Import rows with externally assigned load timestamps, from any number of loads."""
        max_loaded_at = df.agg(F.max(LOADED_AT)).first()[0]
        if max_loaded_at is not None:
            load = (
                self.folder
                / f"load={_format_timestamp(max_loaded_at)}{IMPORTED_LOAD_SUFFIX}"
            )
            overwrite_table(conform_to_schema(df, self.schema), load)

    def append(self, df: DataFrame, piece: str | None = None) -> None:
        """Append rows that carry their batch's load timestamp, matching columns by name.

        Appending a batch again overwrites it, so retries create no duplicates. A batch split
        across several writes needs a distinct `piece` name for each.
        """
        load_name = concat_ws("-", format_key_time(LOADED_AT), lit(piece))
        loads_df = conform_to_schema(df, self.schema).withColumn("load", load_name)
        write_partitions(loads_df, self.folder, "load", keep_others=True)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all rows, or only those loaded at or after `since`."""
        df = self.read_with_load()
        if since is not None:
            partition_filter = col("load") >= _format_timestamp(since)
            df = df.filter(partition_filter & (col(LOADED_AT) >= time_literal(since)))
        return df.drop("load")

    def loads(self, since: datetime | None = None) -> list[str]:
        """List all load names, or only those that may contain rows loaded at or after `since`."""
        names = (name.removeprefix("load=") for name in self.folder.names())
        return [
            name for name in names if since is None or name >= _format_timestamp(since)
        ]

    def read_with_load(self) -> DataFrame:
        """Read all rows, including the `load` partition column."""
        return read_table(self.folder, add_string_field(self.schema, "load"))


def _format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a sortable string. Whole seconds use the batch key format."""
    return timestamp.strftime(
        KEY_TIME_FORMAT + (".%f" if timestamp.microsecond else "")
    )


class DatePartitionedTable:
    """A table partitioned by `date`, so individual dates can be added or overwritten."""

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def read(self) -> DataFrame:
        return read_table(self.folder, self.schema)

    def newest_date(self) -> date | None:
        """Return the latest date that has rows, scanning partitions in descending order."""
        for name in reversed(self.folder.names()):
            day = name.removeprefix("date=")
            if (
                day != _NULL_PARTITION
                and not read_table(self.folder / name, self.schema).isEmpty()
            ):
                return date.fromisoformat(day)
        return None

    @contextmanager
    def extending(self) -> Iterator[date | None]:
        """Yield the high-water mark for an incremental load: the latest date, if any, else None.

        The caller should add rows after that date. Spark commits partitions one at a time, so a
        failed run may leave gaps before the latest date. A retry therefore gets the same mark.
        """
        run_log = Folder(self.folder.spark, f"{self.folder.path}.extensions")
        entries = run_log.names()
        run_id = f"{len(entries) // 2:09d}"
        if len(entries) % 2 == 0:
            latest = self.newest_date()
            run_log.write_record(
                f"{run_id}-begun.json", {"after": latest and latest.isoformat()}
            )
        high_water_mark = run_log.read_record(f"{run_id}-begun.json")["after"]
        yield high_water_mark and date.fromisoformat(high_water_mark)
        run_log.write_record(f"{run_id}-ended.json", {})

    def replace(self, df: DataFrame) -> None:
        write_partitions(self._by_date(df), self.folder, "date", keep_others=False)

    def write_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in `df`."""
        write_partitions(self._by_date(df), self.folder, "date", keep_others=True)

    def rewrite_dates(self, dates: Collection[date | None], df: DataFrame) -> None:
        """Overwrite the given date partitions with `df`, emptying those with no rows in it."""
        with materialized(self.folder.spark, df) as staged_df:
            self.write_dates(staged_df)
            written_dates = {
                row.date for row in staged_df.select("date").distinct().collect()
            }
        for day in set(dates) - written_dates:
            partition = self.folder / f"date={_NULL_PARTITION if day is None else day}"
            if partition.exists():
                overwrite_table(
                    create_small_dataframe(self.folder.spark, [], self.schema).drop(
                        "date"
                    ),
                    partition,
                )

    def _by_date(self, df: DataFrame) -> DataFrame:
        """Repartition by date to limit the number of files per partition.

        Large inputs are rebalanced, which splits a skewed date across tasks. Spark would coalesce
        a small input into one task that writes files serially, so it is spread over all cores.
        """
        df = conform_to_schema(df, self.schema)
        if estimated_bytes(df) > _TASK_BYTES:
            return df.hint("rebalance", "date")
        return df.repartition(self.folder.spark.sparkContext.defaultParallelism, "date")
