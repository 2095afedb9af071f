"""Test batch jobs for idempotency, invalid file handling and incremental processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta
from uuid import NAMESPACE_OID, uuid5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.datasets import AD_EVENTS, CONVERSIONS, PRODUCTS, USERS
from tallyhouse.models import graph
from tallyhouse.models.warehouse import Warehouse, compute_model_from_raw
from tallyhouse.plans import build, hourly, incremental, merging, queries
from tallyhouse.plans.loading import Loader
from tallyhouse.plans.publishing import publish
from tallyhouse.plans.restating import Loads, RestatementRunner
from tallyhouse.sources.landing import Batch, Landing, UnreadableBatchError
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.workspace import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    count_rows_read,
    write_batch,
    write_tables,
)

DAY = timedelta(days=1)
INCREMENTAL_MODELS = [
    *(model.name for model in graph.STAGING_MODELS),
    graph.CAMPAIGN_DAYS,
]
FIRST = at("2024-01-01 06:00")
SECOND = at("2024-01-02 06:00")
TENT_PRODUCT = ("p", "Tent", "Camping", 99.0)


@pytest.fixture
def landing(folder) -> Landing:
    return Landing(folder / "landing")


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse(folder / "warehouse")


@pytest.mark.parametrize(
    "job",
    [
        queries.hourly_warehouse_run,
        queries.append_since_last_timestamp,
        queries.incremental_staging_upsert,
        queries.incremental_product_sales,
        queries.restate_campaign_daily,
        queries.resume_interrupted_load,
    ],
)
def test_job_is_idempotent(spark, tmp_path, awkward_dir, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), job.__name__, awkward_dir
    )


def test_loads_only_listed_batches_exactly_once(tmp_path, landing, warehouse):
    listed_key = write_batch(
        tmp_path / "landing", PRODUCTS, FIRST, [TENT_PRODUCT, TENT_PRODUCT]
    )
    write_batch(tmp_path / "landing", PRODUCTS, SECOND, [TENT_PRODUCT])
    keys = {
        listed_key,
        "metadata/20240101_060000.json",
        "users/20240101_060000.parquet",
    }

    assert Loader(landing, warehouse).load_listed(keys) == [Batch(PRODUCTS, FIRST)]
    assert Loader(landing, warehouse).load_listed(keys) == []

    snapshot = Snapshot(warehouse.spark, warehouse.raw_folder.path)
    assert_rows(snapshot.raw(PRODUCTS), [(*TENT_PRODUCT, FIRST)] * 2)
    assert_rows(snapshot.raw(USERS), [])


def test_unreadable_file_aborts_run_and_is_named_in_error(tmp_path, landing, warehouse):
    keys = [
        write_batch(tmp_path / "landing", PRODUCTS, time, [TENT_PRODUCT])
        for time in (FIRST, SECOND)
    ]
    # Deliberately corrupt the second batch file.
    (tmp_path / "landing" / keys[1]).write_bytes(b"not a Parquet file")
    with pytest.raises(UnreadableBatchError, match=keys[1]):
        hourly.run_hourly(landing, warehouse, keys)
    assert not warehouse.folder.exists()


def test_schema_drift_is_resolved_by_column_name_or_rejected(
    tmp_path, landing, warehouse
):
    sale = ("v", "u", "product", "campaign", FIRST, None)
    reordered_path, incomplete_path = (
        tmp_path
        / "landing"
        / write_batch(tmp_path / "landing", CONVERSIONS, time, [sale])
        for time in (FIRST, SECOND)
    )
    arrow_table = pq.read_table(reordered_path)
    pq.write_table(
        arrow_table.select([0, 1, 3, 2, 4, 5]).append_column("note", pa.array(["x"])),
        reordered_path,
    )
    pq.write_table(arrow_table.drop_columns("revenue"), incomplete_path)

    rejected = Loader(landing, warehouse).load_valid(CONVERSIONS)
    assert rejected == {Batch(CONVERSIONS, SECOND): "missing column revenue"}
    assert_rows(warehouse.raw(CONVERSIONS).read(), [(*sale, FIRST)])

    pq.write_table(arrow_table, incomplete_path)
    assert Loader(landing, warehouse).load_valid(CONVERSIONS) == {}
    assert_rows(warehouse.raw(CONVERSIONS).read(), [(*sale, FIRST), (*sale, SECOND)])


def test_merge_uses_only_latest_batch_and_logs_missing_batches(
    tmp_path, folder, landing, caplog
):
    write_batch(tmp_path / "landing", PRODUCTS, SECOND, [TENT_PRODUCT])
    write_batch(tmp_path / "landing", PRODUCTS, FIRST, [("other", None, None, None)])
    for _ in range(2):
        merged = merging.merge_latest_batches(landing, folder / "tables")
        assert_rows(merged[PRODUCTS].drop("action"), [(*TENT_PRODUCT, SECOND)])
    assert merged[USERS].isEmpty()
    assert "no batch files for users" in caplog.text


@pytest.mark.parametrize(("inclusive", "clicks"), [(False, 1), (True, 2)])
def test_rows_at_the_high_water_mark_count_only_if_inclusive(
    spark, warehouse, inclusive, clicks
):
    for event_id in ("one", "two"):
        event = (event_id, "u", "c", "click", FIRST, None, FIRST)
        warehouse.raw(AD_EVENTS).append(
            create_small_dataframe(spark, [event], AD_EVENTS.raw_schema), event_id
        )
        incremental.refresh_staging(warehouse, AD_EVENTS, inclusive=inclusive)
        staging_reader = incremental.make_staging_reader(warehouse)
        incremental.extend_campaign_days(
            warehouse.campaign_days, staging_reader, inclusive=inclusive
        )
    assert warehouse.staging(AD_EVENTS).read().count() == clicks
    assert_rows(warehouse.campaign_days.read().select("clicks"), [(clicks,)])


def test_restatement_retry_recovers_from_failure_after_staging(
    spark, tmp_path, awkward_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental, "restate_dates_of", lambda *_: 1 / 0)
        queries.restate_campaign_daily(spark, awkward_dir, str(tmp_path))
    restated_df = queries.restate_campaign_daily(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(restated_df, "restate_campaign_daily", awkward_dir)


def compute_expected_drift(
    name: str, stored: pa.Table, recomputed: pa.Table
) -> Iterator[tuple]:
    old, new = (
        {
            (row[table.column_names[0]], row.get("date")): row
            for row in table.to_pylist()
        }
        for table in (stored, recomputed)
    )
    for key in old.keys() | new.keys():
        before, after = old.get(key, {}), new.get(key, {})
        if before != after:
            drift_type = (
                "changed" if before and after else "extra" if before else "missing"
            )
            changed_columns = [
                column for column in before if after and before[column] != after[column]
            ]
            revenue_delta = (after.get("revenue") or 0.0) - (
                before.get("revenue") or 0.0
            )
            yield name, *key, drift_type, changed_columns, revenue_delta


def test_batch_with_previously_seen_timestamp_is_processed(spark, tmp_path, warehouse):
    """Cover a timestamp already seen in another dataset, then one seen before a staging rebuild."""
    click = ("e", "u", "c", "click", FIRST, None, SECOND)
    sale = ("v", "u", "p", "c", FIRST, 50.0, SECOND)
    for index, sales in enumerate(([], [sale])):
        landing_tables = {"landing_ad_events": [click], "landing_conversions": sales}
        data_dir = write_tables(tmp_path / str(index), **landing_tables)
        daily_df = queries.restate_campaign_daily(spark, data_dir, str(tmp_path))
    assert_rows(daily_df.select("clicks", "conversions", "revenue"), [(1, 1, 50.0)])

    warehouse.replace("stg_conversions", Snapshot(spark, data_dir).current(CONVERSIONS))
    daily_df = queries.restate_campaign_daily(spark, data_dir, str(tmp_path))
    assert_rows(daily_df.select("clicks", "conversions", "revenue"), [(1, 1, 50.0)])


def test_batch_is_upserted_again_after_full_refresh(spark, tmp_path, warehouse):
    old, new = (
        ("v" + str(time), "u", "p", "c", time, 1.0, time) for time in (FIRST, SECOND)
    )
    data_dir = write_tables(
        tmp_path / "data", raw_conversions=[old], landing_conversions=[new]
    )
    queries.incremental_staging_upsert(spark, data_dir, str(tmp_path))
    warehouse.replace("stg_conversions", Snapshot(spark, data_dir).current(CONVERSIONS))
    assert_rows(
        queries.incremental_staging_upsert(spark, data_dir, str(tmp_path)), [old, new]
    )


def test_small_batches_do_not_trigger_full_history_scan(
    spark, tmp_path, landing, warehouse
):
    row_count, start = 120_000, at("2023-01-01")
    history = [
        (
            uuid5(NAMESPACE_OID, str(n)).hex,
            "u",
            "c",
            "click",
            start + n % 100 * DAY,
            "web",
            FIRST,
        )
        for n in range(row_count)
    ]
    campaigns = [(name, None, None, None, None, FIRST) for name in ("c", "d")]
    data_dir = write_tables(
        tmp_path / "data", raw_ad_events=history, raw_campaigns=campaigns
    )
    hourly.bootstrap_history(Snapshot(spark, data_dir), warehouse)
    hourly.run_hourly(landing, warehouse, [])

    updated_event = (history[0][0], "u", "d", "click", SECOND, "phone_app")
    key = write_batch(tmp_path / "landing", AD_EVENTS, SECOND, [updated_event])
    assert (
        count_rows_read(spark, lambda: hourly.run_hourly(landing, warehouse, [key]))
        < row_count / 4
    )
    assert (
        count_rows_read(spark, lambda: hourly.run_restatement(warehouse))
        < row_count / 3
    )
    campaign_df = warehouse.table("fct_campaign").select(
        "campaign_id", "platform", "total_clicks"
    )
    assert_rows(campaign_df, [("c", "web", row_count - 1), ("d", "phone_app", 1)])

    raw_table = warehouse.raw(AD_EVENTS)
    replay_result = RestatementRunner(warehouse).absorb(
        {AD_EVENTS: Loads(raw_table.loads(), raw_table.read_with_load())}
    )
    assert replay_result == {AD_EVENTS: []}


def test_failed_mart_is_reported_and_preserved_while_others_are_rebuilt(
    spark, tmp_path, warehouse
):
    marts = [
        graph.MODELS[name] for name in ("fct_product_sales", "fct_category_performance")
    ]
    data_dir = write_tables(tmp_path / "data", raw_products=[(*TENT_PRODUCT, FIRST)])
    inputs = {
        n: compute_model_from_raw(Snapshot(spark, data_dir), n)
        for mart in marts
        for n in mart.reads
    }
    build.build_layers(warehouse, [marts], inputs)

    failing_mart = replace(
        marts[0], build=lambda *_: spark.range(8).selectExpr("1 DIV (id - 7) AS id")
    )
    empty_inputs = {name: df.limit(0) for name, df in inputs.items()}
    with pytest.raises(build.BuildError, match="could not build fct_product_sales$"):
        build.build_layers(warehouse, [[failing_mart, marts[1]]], empty_inputs)
    assert [warehouse.table(mart.name).count() for mart in marts] == [1, 0]
