"""Test table storage, the landing zone and the workspace for intermediate results."""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallyhouse.datasets import CONVERSIONS, PRODUCTS, USERS
from tallyhouse.plans.publishing import publish
from tallyhouse.sources import files
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import SIGN_COLUMN, KeyedTable
from tallyhouse.sources.landing import Batch, Landing
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.tables import (
    DatePartitionedTable,
    RawTable,
    DoubleBufferedTable,
    conform_to_schema,
)
from tallyhouse.sources.workspace import (
    materialize,
    materialized,
    shared_folder,
    create_small_dataframe,
)
from tests.support import (
    SCHEMAS,
    assert_rows,
    at,
    make_dataframe,
    write_batch,
    write_file,
    write_tables,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture(params=["spark", "at_scale"])
def table(request, tmp_path) -> KeyedTable:
    """Create a keyed table, parametrized to merge changes by broadcast join or shuffle join."""
    folder = Folder(request.getfixturevalue(request.param), str(tmp_path))
    return KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], max_changes=2)


@pytest.fixture
def pairs(table):
    return lambda *rows: create_small_dataframe(
        table.folder.spark, rows, KEY_VALUE_SCHEMA
    )


def test_keyed_table_behaves_like_dict_across_compactions(table, pairs):
    rng, keys, expected = random.Random(1), [None, *"abcdefg"], {}
    for step in range(9):
        upsert_keys, delete_keys = rng.sample(keys, 3), rng.sample(keys, 2)
        table.upsert(
            pairs(*((key, step) for key in upsert_keys)),
            removing=pairs(*((key, 0) for key in delete_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        }
        expected |= dict.fromkeys(upsert_keys, step)
        assert_rows(table.read(), expected.items())
    expected_subset = [
        (key, value) for key, value in expected.items() if key in (None, "a")
    ]
    assert_rows(
        table.read(only=pairs((None, 0), ("a", 0)).select("key")), expected_subset
    )
    assert table.obsolete_folders()


def test_accumulate_is_idempotent_per_label(table, pairs):
    for label in ("one", "two", "one", "two"):
        table.accumulate(pairs(("a", 1), ("a", 2)), label, count="value")
    assert_rows(table.read(), [("a", 6)])


def test_accumulate_deletes_row_when_count_reaches_zero(table, pairs):
    table.accumulate(pairs(("a", 2), ("b", 1)), "one", count="value")
    changes = table.accumulate(pairs(("a", -2), ("b", 0)), "two", count="value")
    assert_rows(changes.select("key", "value", SIGN_COLUMN), [("a", 2, -1)])
    assert_rows(table.read(), [("b", 1)])


def test_only_greater_versions_replace_stored_rows(table, pairs):
    table.replace(pairs(("a", 5), ("b", 5), ("c", None)))
    changes = table.keep_greatest(
        pairs(("a", 4), ("b", 5), ("c", 1), ("d", None)), ["value"]
    )
    assert_rows(changes, [("c", None, -1), ("c", 1, 1), ("d", None, 1)])
    assert_rows(table.read(), [("a", 5), ("b", 5), ("c", 1), ("d", None)])


def test_failed_upsert_leaves_table_unchanged(spark, table, pairs):
    table.replace(pairs(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "1 DIV (id - 7) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, "batch")
    assert_rows(table.read(), [("a", 1)])
    table.upsert(pairs(("a", 2)), "batch")
    assert_rows(table.read(), [("a", 2)])


def test_upsert_rejects_null_id(spark, folder):
    products = KeyedTable.of(PRODUCTS, folder / "products")
    with pytest.raises(PySparkException, match="product_id must not be null"):
        products.upsert(make_dataframe(spark, PRODUCTS, [(None, "Tent", None, 1.0)]))
    assert not products.exists()


def test_high_water_mark_tracks_upserts_and_rebuilds(spark, folder):
    products = KeyedTable.of(PRODUCTS, folder / "products")
    early, middle, late = (
        at(f"2024-01-01 06:00:{second}") for second in ("00", "00.5", "01")
    )

    def get_high_water_mark_after(write, *timestamps):
        write(
            create_small_dataframe(
                spark,
                [(str(ts), None, None, None, ts) for ts in timestamps],
                products.schema,
            )
        )
        return products.high_water_mark()

    assert get_high_water_mark_after(products.replace) is None
    assert get_high_water_mark_after(products.upsert, middle) == middle
    assert get_high_water_mark_after(products.upsert, early) == middle
    assert (
        get_high_water_mark_after(products.upsert, late)
        == products.high_water_mark()
        == late
    )
    assert get_high_water_mark_after(products.replace, early) == early


def test_reader_is_isolated_from_later_write(table, pairs):
    table.replace(pairs(("a", 1)))
    previous_df = table.read()
    table.replace(pairs(("b", 2)))
    assert_rows(previous_df, [("a", 1)])


def test_columns_are_matched_by_name(pairs):
    df = pairs(("a", 1))
    assert_rows(
        conform_to_schema(df.select("value", lit(0), "key"), df.schema), [("a", 1)]
    )
    with pytest.raises(ValueError, match="missing columns: value"):
        conform_to_schema(df.drop("value"), df.schema)


def test_rewrite_dates_leaves_other_partitions_untouched(spark, folder, tmp_path):
    first, second, third = (date(2024, 1, day) for day in (1, 2, 3))
    df = create_small_dataframe(
        spark, [(0, None), (1, first), (2, second), (3, third)], "n int, date date"
    )
    daily_table = DatePartitionedTable(folder, df.schema)
    daily_table.replace(df)
    original_files = list((tmp_path / f"date={first}").iterdir())

    corrected_df = daily_table.read().filter("n = 2").withColumn("n", lit(9))
    daily_table.rewrite_dates([None, second, third], corrected_df)

    assert_rows(daily_table.read(), [(1, first), (9, second)])
    assert daily_table.newest_date() == second
    assert list((tmp_path / f"date={first}").iterdir()) == original_files


def test_failed_incremental_write_resumes_from_same_date(spark, folder):
    first, last = date(2024, 1, 1), date(2024, 1, 9)
    df = create_small_dataframe(spark, [(1, first), (9, last)], "n int, date date")
    daily_table = DatePartitionedTable(folder / "days", df.schema)
    daily_table.replace(df.filter("n = 1"))
    with pytest.raises(InterruptedError), daily_table.extending():
        daily_table.write_dates(df)
        raise InterruptedError
    for expected in (first, last):
        with daily_table.extending() as high_water_mark:
            assert high_water_mark == expected


def test_reappending_batch_overwrites_it(spark, folder):
    raw_table = RawTable(folder / "raw", PRODUCTS)
    rows = [
        ("p", "Tent", None, 1.0, at(ts)) for ts in ("2024-01-01", "2024-01-02 03:04:05")
    ]
    for row in (*rows, rows[1]):
        raw_table.append(create_small_dataframe(spark, [row, row], PRODUCTS.raw_schema))
    assert_rows(raw_table.read(), rows * 2)
    assert_rows(raw_table.read(since=rows[1][-1]), rows[1:] * 2)


@pytest.mark.parametrize(
    "key",
    [
        "metadata/20240101_000000.json",
        "users/20241301_000000.parquet",
        "orders/20240101_000000.parquet",
        "../users/20240101_000000.parquet",
    ],
)
def test_batch_from_key_returns_none_for_invalid_keys(key):
    assert Batch.from_key(key) is None


def test_batches_are_sorted_by_filename_timestamp(folder, tmp_path):
    times = [at("2024-02-01"), at("2023-12-31 23:59:59")]
    for time in times:
        write_batch(tmp_path, USERS, time, [])
    (tmp_path / "users" / "notes.txt").touch()
    assert [batch.at for batch in Landing(folder).batches(USERS)] == sorted(times)


def test_type_mismatch_fails_validation_unless_type_can_be_widened(folder, tmp_path):
    batch = Batch(PRODUCTS, at("2024-01-01"))
    columns = {"product_id": pa.int64(), "name": pa.string(), "price": pa.float32()}
    write_file(tmp_path / batch.key, pa.schema(columns), [])
    expected_error = "column product_id is bigint, not string, missing column category"
    assert Landing(folder).faults([batch]) == {batch: expected_error}


def test_publish_is_idempotent_and_writes_metadata(spark, folder, tmp_path):
    sale = ("v", None, "p", None, at("2024-01-01"), 1.5)
    landing_rows = [(*sale, at("2024-01-02 06:00"))] * 2
    data_dir = write_tables(tmp_path / "data", landing_conversions=landing_rows)
    for _ in range(2):
        publish(Snapshot(spark, data_dir), folder / "landing")

    assert (folder / "landing").names() == ["conversions", "metadata"]
    published_table = pq.read_table(
        tmp_path / "landing/conversions/20240102_060000.parquet"
    )
    assert published_table.to_pylist() == [dict(zip(CONVERSIONS.columns, sale))] * 2
    metadata = json.loads(
        (tmp_path / "landing/metadata/20240102_060000.json").read_text()
    )
    assert metadata == {"last_timestamp": "2024-01-02T06:00:00"}


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_path = shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in name for name in materialize(spark.range(3)).inputFiles())
    with materialized(spark, spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


def test_labels_survive_compaction_but_not_rebuild_and_storage_is_bounded(
    spark, folder
):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], max_changes=1)
    df = create_small_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    for label in "1234561":
        table.accumulate(df, label, count="value")
        assert len(folder.names()) <= 4
    assert_rows(table.read(), [("a", 6)])
    table.replace(df)
    table.accumulate(df, "6", count="value")
    assert_rows(table.read(), [("a", 2)])


def test_folders_from_another_run_are_listed_as_obsolete_but_not_deleted(
    spark, folder, monkeypatch
):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    df = create_small_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    table.replace(df)
    [previous_run_dir] = folder.names()
    monkeypatch.setattr(files, "_MADE_HERE", set())
    for _ in range(3):
        table.replace(df)
    assert (
        len(folder.names()) == 3
        and (folder / previous_run_dir).path in table.obsolete_folders()
    )


def test_changes_since_requires_every_write_to_record_replaced_rows(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.replace(create_small_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    start_version = table.version()
    table.keep_greatest(
        create_small_dataframe(spark, [("a", 2)], KEY_VALUE_SCHEMA), ["value"]
    )
    assert_rows(table.changes_since(start_version), [("a", 1, -1), ("a", 2, 1)])
    assert table.changes_since(0) is None
    table.upsert(create_small_dataframe(spark, [("a", 3)], KEY_VALUE_SCHEMA))
    assert table.changes_since(start_version) is None


def test_double_buffered_table_preserves_data_after_failed_write(spark, folder):
    table = DoubleBufferedTable(folder)
    for size in (1, 2, 3):
        previous_df = table.replace(spark.range(size))
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).selectExpr("1 DIV (id - 7) AS id"))
    assert table.read().count() == 3
    table.replace(spark.range(4))
    assert (previous_df.count(), table.read().count(), len(folder.names())) == (3, 4, 2)


def test_null_typed_column_is_read_as_declared_type(folder, tmp_path):
    batch = Batch(PRODUCTS, at("2024-01-01"))
    product = ("p", "Tent", "Camping", 9.0)
    column_types = {
        "product_id": pa.string(),
        **dict.fromkeys(PRODUCTS.attributes, pa.null()),
    }
    write_file(tmp_path / batch.key, pa.schema(column_types), [("q", None, None, None)])
    write_batch(tmp_path, PRODUCTS, at("2024-01-02"), [product])
    assert Landing(folder).faults([batch]) == {}
    expected = [("q", None, None, None, batch.at), (*product, at("2024-01-02"))]
    assert_rows(Landing(folder).read_all(PRODUCTS), expected)


@pytest.mark.parametrize("incomplete", ["0", "1"])
def test_every_file_in_batch_must_have_all_columns(folder, tmp_path, incomplete):
    batch = Batch(PRODUCTS, at("2024-01-01"))
    schema = SCHEMAS["raw_products"]
    for name in "01":
        file_schema = schema.remove(3) if name == incomplete else schema
        write_file(tmp_path / batch.key / name, file_schema, [])
    assert Landing(folder).faults([batch]) == {
        batch: f"missing column price in {incomplete}"
    }
