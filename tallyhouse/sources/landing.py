"""The landing zone, where producers write batches as `<dataset>/<yyyyMMdd_HHmmss>.parquet`."""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, nullif, regexp_extract
from pyspark.sql.types import StructField, StructType

from tallyhouse.datasets import BATCH_AT, DATASETS_BY_NAME, LOADED_AT, Dataset
from tallyhouse.functions.times import KEY_TIME_FORMAT, format_key_time, parse_key_time
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import conform_to_schema, stream_table, write_partitions
from tallyhouse.sources.workspace import create_small_dataframe

_FILE_NAME_PATTERN = r"([0-9]{8}_[0-9]{6})\.parquet"

# File types that Spark's Parquet reader can widen to the declared type.
_TYPE_PROMOTIONS = {"int": "double", "float": "double"}

# Types that Spark's Parquet reader infers for a column written without a type.
_NULL_TYPES = ("int", "void")


class UnreadableBatchError(RuntimeError):
    """Raised when a batch file is corrupt or does not match its dataset's schema."""


@dataclass(frozen=True)
class Batch:
    """The output of one producer run for one dataset: a file or a directory of files."""

    dataset: Dataset
    at: datetime

    @property
    def name(self) -> str:
        return self.at.strftime(KEY_TIME_FORMAT)

    @property
    def key(self) -> str:
        return f"{self.dataset.name}/{self.name}.parquet"

    @staticmethod
    def from_key(key: str) -> Batch | None:
        """Parse an object key into a batch; return None for metadata and other non-batch keys."""
        match = re.fullmatch(rf"([^/]+)/{_FILE_NAME_PATTERN}", key)
        if match is None or match[1] not in DATASETS_BY_NAME:
            return None
        try:
            return Batch(
                DATASETS_BY_NAME[match[1]], datetime.strptime(match[2], KEY_TIME_FORMAT)
            )
        except ValueError:
            return None


class Landing:
    """Publishes, lists, validates and reads batches. Published batches are immutable."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self._types_by_layout: dict[str, dict[str, str]] = {}

    def publish(self, dataset: Dataset, df: DataFrame) -> list[Batch]:
        """Write one batch per `batch_at` value and return the batches.

        All batches are written to a hidden staging directory in one pass, then moved to their keys,
        oldest first, so that a loader never sees a partial batch. Existing keys are left unchanged.
        """
        landing_df = conform_to_schema(df, dataset.landing_schema).withColumn(
            BATCH_AT, format_key_time(BATCH_AT)
        )
        batches = []
        with self.folder.scratch() as temp_dir:
            staging_dir = temp_dir / "batches"
            write_partitions(landing_df, staging_dir, BATCH_AT, keep_others=False)
            for partition in staging_dir.names():
                batch = Batch(
                    dataset,
                    datetime.strptime(partition, f"{BATCH_AT}={KEY_TIME_FORMAT}"),
                )
                if not batches:
                    (self.folder / dataset.name).create()
                if not (target := self.folder / batch.key).exists():
                    # The streaming file source orders files by modification time.
                    for file in (staging_dir / partition).files():
                        file.touch()
                    (staging_dir / partition).move_to(target)
                batches.append(batch)
        return batches

    def publish_metadata(self, last_timestamp: datetime) -> None:
        """Record the producer's high-water mark."""
        (self.folder / "metadata").write_record(
            f"{last_timestamp.strftime(KEY_TIME_FORMAT)}.json",
            {"last_timestamp": last_timestamp.isoformat()},
        )

    def batches(self, dataset: Dataset) -> list[Batch]:
        """List the dataset's batches, oldest first by the timestamp in their names."""
        keys = (
            f"{dataset.name}/{name}" for name in (self.folder / dataset.name).names()
        )
        return [batch for batch in map(Batch.from_key, keys) if batch is not None]

    def faults(self, batches: Sequence[Batch]) -> dict[Batch, str]:
        """Validate each file's schema separately and return an error message per invalid batch.

        Column order and extra columns are ignored, as is the type of any column that contains
        only nulls.
        """
        errors = run_concurrently(self.spark, self._fault, batches)
        return {
            batch: error for batch, error in zip(batches, errors) if error is not None
        }

    def check(self, batches: Sequence[Batch]) -> None:
        """Raise `UnreadableBatchError` if any batches fail validation, listing all of them."""
        if errors := self.faults(batches):
            raise UnreadableBatchError(
                "; ".join(f"{batch.key}: {error}" for batch, error in errors.items())
            )

    def read(self, batches: Sequence[Batch]) -> DataFrame:
        """Read batches of one dataset by column name, adding the batch timestamp as `LOADED_AT`."""
        dataset = batches[0].dataset
        paths_by_untyped_columns = defaultdict(list)
        for batch in batches:
            for file in (self.folder / batch.key).files():
                paths_by_untyped_columns[self._untyped_columns(file, dataset)].append(
                    file.path
                )

        def read_files(untyped_columns: frozenset[str], paths: list[str]) -> DataFrame:
            schema = StructType(
                [field for field in dataset.fields if field.name not in untyped_columns]
            )
            reader = self.spark.read.schema(schema).option(
                "ignoreCorruptFiles", "false"
            )
            df = reader.parquet(*paths).withColumn(LOADED_AT, _batch_time())
            return df.to(dataset.raw_schema)

        return union_by_name(
            read_files(*group) for group in paths_by_untyped_columns.items()
        )

    def read_all(self, dataset: Dataset) -> DataFrame:
        batches = self.batches(dataset)
        return (
            self.read(batches)
            if batches
            else create_small_dataframe(self.spark, [], dataset.raw_schema)
        )

    def stream(
        self, dataset: Dataset, files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream all existing and future batches of a dataset, with the same columns as `read`."""
        folder = (self.folder / dataset.name).create()
        df = stream_table(folder, dataset.batch_schema, files_per_trigger)
        return df.withColumn(LOADED_AT, _batch_time()).filter(
            col(LOADED_AT).isNotNull()
        )

    def _fault(self, batch: Batch) -> str | None:
        files = (self.folder / batch.key).files()
        if not files:
            return "no Parquet file"
        errors = [
            f"{error} in {posixpath.basename(file.path)}" if len(files) > 1 else error
            for file in files
            if (error := self._file_fault(file, batch.dataset))
        ]
        return "; ".join(errors) or None

    def _file_fault(self, file: Folder, dataset: Dataset) -> str:
        try:
            dtypes = self._types(file)
            untyped_columns = self._untyped_columns(file, dataset)
        except (PySparkException, Py4JJavaError):
            return "not readable as Parquet"
        errors = []
        for field in dataset.fields:
            dtype = dtypes.get(field.name)
            if dtype is None:
                errors.append(f"missing column {field.name}")
            elif (
                not _is_compatible_type(dtype, field)
                and field.name not in untyped_columns
            ):
                errors.append(
                    f"column {field.name} is {dtype}, not {field.dataType.simpleString()}"
                )
        return ", ".join(errors)

    def _untyped_columns(self, file: Folder, dataset: Dataset) -> frozenset[str]:
        """Return all-null columns with an incompatible type, as produced by schemaless writers."""
        dtypes = self._types(file)
        mismatched_columns = (
            f.name
            for f in dataset.fields
            if f.name in dtypes and not _is_compatible_type(dtypes[f.name], f)
        )

        def is_all_null(name: str) -> bool:
            df = self.spark.read.parquet(file.path)
            row_count, non_null_count = df.agg(count("*"), count(name)).first()
            return non_null_count == 0 if row_count else dtypes[name] in _NULL_TYPES

        return frozenset(filter(is_all_null, mismatched_columns))

    def _types(self, file: Folder) -> dict[str, str]:
        parquet_schema = file.parquet_layout()
        if parquet_schema not in self._types_by_layout:
            self._types_by_layout[parquet_schema] = dict(
                self.spark.read.parquet(file.path).dtypes
            )
        return self._types_by_layout[parquet_schema]


def _is_compatible_type(dtype: str, field: StructField) -> bool:
    return field.dataType.simpleString() in (dtype, _TYPE_PROMOTIONS.get(dtype))


def _batch_time() -> Column:
    """Parse the batch timestamp from the path of each row's source file."""
    timestamp_str = regexp_extract(
        "_metadata.file_path", rf"/{_FILE_NAME_PATTERN}(/[^/]+)?$", 1
    )
    return parse_key_time(nullif(timestamp_str, lit("")))
