"""Helpers for building small test inputs and comparing results against reference SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyhouse.datasets import DATASETS, Dataset
from tallyhouse.operators.skew import MIN_PART_ROWS_SETTING
from tallyhouse.plain_sql import build_plain_sql
from tallyhouse.sources.landing import Batch
from tallyhouse.sources.workspace import create_small_dataframe

# Disable auto-broadcast joins, treat keys with only a few rows as skewed, and use a DST time zone.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    MIN_PART_ROWS_SETTING: "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

SCHEMAS = {
    **{
        f"raw_{dataset.name}": to_arrow_schema(dataset.raw_schema)
        for dataset in DATASETS
    },
    **{
        f"landing_{dataset.name}": to_arrow_schema(dataset.landing_schema)
        for dataset in DATASETS
    },
    "batch_manifest": pa.schema(
        {"object_key": pa.string(), "run_at": pa.timestamp("us")}
    ),
    "campaign_holdouts": pa.schema(
        {
            "campaign_id": pa.string(),
            "user_id": pa.string(),
            "held_out": pa.bool_(),
            "entered_at": pa.timestamp("us"),
        }
    ),
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run the action and return its total shuffle write rows and bytes."""
    stages = _collect_stage_metrics(spark, action)
    row_count = sum(stage.shuffleWriteRecords() for stage in stages)
    return ShuffleMetrics(row_count, sum(stage.shuffleWriteBytes() for stage in stages))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def write_file(path: Path, schema: pa.Schema, rows: Iterable[Sequence]) -> None:
    """Write a Parquet file atomically by renaming a hidden temporary file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.replace(path)


def write_batch(
    landing_dir: Path, dataset: Dataset, batch_time: datetime, rows: Iterable[Sequence]
) -> str:
    """Write a single-file batch, as an external producer would, and return its object key."""
    key = Batch(dataset, batch_time).key
    write_file(landing_dir / key, to_arrow_schema(dataset.batch_schema), rows)
    return key


def write_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to a data directory; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_file(directory / f"{name}.parquet", schema, tables.get(name, ()))
    return str(directory)


def make_dataframe(
    spark: SparkSession, dataset: Dataset, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a dataset's business columns, adding a fixed load timestamp."""
    return create_small_dataframe(
        spark, [(*row, at("2024-06-01")) for row in rows], dataset.raw_schema
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted so that their order is independent of the query plan."""
    return _sorted_rows(df.toArrow())


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    return run_sql(build_plain_sql(query_name), data_dir)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_table(df, run_reference_sql(query_name, data_dir))


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert (
        df.schema.simpleString() == expected_schema.simpleString()
    ), f"{df.schema.simpleString()} is not {expected_schema.simpleString()}"
    assert_rows(df, _sorted_rows(expected))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly these rows, in any order, within float tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(_as_tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(map(_as_tuple, table.to_pylist()), key=_sort_key)


def _as_tuple(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_as_tuple, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | tuple)
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
