"""Streaming results must be the same regardless of batching, arrival order and restarts."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.datasets import (
    ACTIVITY_DATASETS,
    AD_EVENTS,
    CAMPAIGNS,
    CONVERSIONS,
    PRODUCTS,
    Dataset,
)
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.snapshot import Snapshot, raw_table_name
from tallyhouse.streaming import queries
from tallyhouse.streaming.corrections import (
    StreamingCampaignDays,
    StreamingCategorySales,
)
from tallyhouse.streaming.ingest import DeduplicatingIngest, RawIngest
from tallyhouse.streaming.job import StreamingJob
from tallyhouse.streaming.late_events import LateEventRouter
from tallyhouse.streaming.matching import ClickMatcher
from tallyhouse.streaming.windows import ChannelActivity, UserSessions
from tests.awkward import BATCH_TIMES, LOAD_TIMES, generate_edge_case_tables
from tests.support import (
    SCHEMAS,
    assert_matches_sql,
    assert_rows,
    at,
    make_dataframe,
    write_batch,
    write_file,
)

TABLES = generate_edge_case_tables(seed=1)
IN_ORDER_LOADS = [LOAD_TIMES[:3], LOAD_TIMES[3:6], LOAD_TIMES[6:]]
OUT_OF_ORDER_LOADS = [LOAD_TIMES[2::3], LOAD_TIMES[::3], LOAD_TIMES[1::3]]


def write_raw_file(
    data_dir: Path, dataset: Dataset, name: str, rows: list[tuple]
) -> None:
    schema = SCHEMAS[f"raw_{dataset.name}"]
    write_file(data_dir / raw_table_name(dataset) / f"{name}.parquet", schema, rows)


def crash_after(
    target: object, method_name: str, job: StreamingJob, stream: DataFrame
) -> None:
    """Run the job, injecting a failure after the method returns but before the checkpoint commit."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError("made-up crash")

    setattr(target, method_name, call_then_fail)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(stream)


JOBS: dict[str, tuple[Callable[[Folder, Snapshot], StreamingJob], tuple, list]] = {
    "stream_event_dedup": (
        lambda output, _: DeduplicatingIngest(output, AD_EVENTS),
        (AD_EVENTS,),
        IN_ORDER_LOADS,
    ),
    "stream_daily_campaign": (
        lambda output, _: StreamingCampaignDays(output),
        ACTIVITY_DATASETS,
        OUT_OF_ORDER_LOADS,
    ),
    "stream_click_conversion_join": (
        lambda output, _: ClickMatcher(output),
        ACTIVITY_DATASETS,
        OUT_OF_ORDER_LOADS,
    ),
    "stream_user_sessions": (
        lambda output, _: UserSessions(output),
        (AD_EVENTS,),
        OUT_OF_ORDER_LOADS,
    ),
    "stream_channel_activity": (
        lambda output, snapshot: ChannelActivity(output, snapshot.current(CAMPAIGNS)),
        (AD_EVENTS,),
        OUT_OF_ORDER_LOADS,
    ),
    "stream_category_sales": (
        lambda output, snapshot: StreamingCategorySales(
            output, snapshot.current(PRODUCTS)
        ),
        (CONVERSIONS,),
        OUT_OF_ORDER_LOADS,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_restarts_and_crashes(
    spark, tmp_path, awkward_dir, name
):
    make_job, datasets, load_groups = JOBS[name]
    snapshot = Snapshot(spark, awkward_dir)
    stream_source = Snapshot(spark, str(tmp_path / "data"))
    output = Folder(spark, str(tmp_path / "out"))
    for index, load_times in enumerate(load_groups):
        for dataset in datasets:
            rows = [
                row for row in TABLES[f"raw_{dataset.name}"] if row[-1] in load_times
            ]
            write_raw_file(tmp_path / "data", dataset, str(index), rows)
        if index == 1:
            failing_job = make_job(output, snapshot)
            crash_after(
                failing_job, "apply", failing_job, stream_source.stream(*datasets)
            )
        result_df = make_job(output, snapshot).catch_up(stream_source.stream(*datasets))
    assert_matches_sql(result_df, name, awkward_dir)


def test_deduplication_is_independent_of_file_order(
    spark, tmp_path, awkward_dir, caplog
):
    for index, load_times in enumerate(reversed(IN_ORDER_LOADS)):
        rows = [row for row in TABLES["raw_ad_events"] if row[-1] in load_times]
        write_raw_file(tmp_path, AD_EVENTS, str(index), rows)
        os.utime(
            tmp_path / raw_table_name(AD_EVENTS) / f"{index}.parquet", (0, index + 1)
        )
    run_dedup = partial(
        queries.stream_event_dedup, spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_matches_sql(
        run_dedup(files_per_trigger=1), "stream_event_dedup", awkward_dir
    )
    assert "older load" not in caplog.text

    late_row = (*TABLES["raw_ad_events"][0][:-1], at("2020-01-01"))
    write_raw_file(tmp_path, AD_EVENTS, "straggler", [late_row])
    assert_matches_sql(run_dedup(), "stream_event_dedup", awkward_dir)
    assert "1 ids were passed on before an older load" in caplog.text
    job = DeduplicatingIngest(Folder(spark, str(tmp_path / "out")), AD_EVENTS)
    assert_rows(job.overtaken.read(), [late_row])


def test_published_batches_are_streamed_oldest_first(spark, awkward_dir):
    counts_df = queries.stream_late_event_routing(
        spark, awkward_dir, files_per_trigger=2
    )
    assert_matches_sql(counts_df, "stream_late_event_routing", awkward_dir)


def publish_events(landing_dir: Path, batch_times: list) -> None:
    for batch_time in batch_times:
        rows = [
            row[:-1] for row in TABLES["landing_ad_events"] if row[-1] == batch_time
        ]
        write_batch(landing_dir, AD_EVENTS, batch_time, rows)


def test_ingests_each_file_exactly_once_in_any_order(
    spark, tmp_path, folder, awkward_dir
):
    snapshot = Snapshot(spark, awkward_dir)
    warehouse = Warehouse(folder / "warehouse")
    warehouse.staging(AD_EVENTS).replace(snapshot.current(AD_EVENTS))
    stream = Landing(folder / "landing").stream(AD_EVENTS, files_per_trigger=1)

    publish_events(tmp_path / "landing", BATCH_TIMES[2:])
    failing_job = RawIngest(warehouse, AD_EVENTS)
    crash_after(failing_job.raw, "append", failing_job, stream)
    publish_events(tmp_path / "landing", BATCH_TIMES[:2])
    staged_df = RawIngest(warehouse, AD_EVENTS).catch_up(stream)

    assert_matches_sql(staged_df, "stream_raw_ingest", awkward_dir)
    assert_rows(warehouse.raw(AD_EVENTS).read(), TABLES["landing_ad_events"])


def test_lateness_is_evaluated_per_landing_batch_not_per_micro_batch(
    tmp_path, folder, awkward_dir
):
    stream = Landing(folder / "landing").stream(AD_EVENTS)
    publish_events(tmp_path / "landing", BATCH_TIMES[:1])
    LateEventRouter(folder).catch_up(stream)
    publish_events(tmp_path / "landing", BATCH_TIMES[1:])
    failing_job = LateEventRouter(folder)
    crash_after(failing_job.late_events, "append", failing_job, stream)

    router = LateEventRouter(folder)
    counts_df = router.catch_up(stream)

    assert_matches_sql(counts_df, "stream_late_event_routing", awkward_dir)
    assert (
        router.late_events.read().count()
        == sum(row.late_rows for row in counts_df.collect())
        > 0
    )


def test_out_of_order_batch_does_not_reopen_closed_day(spark, folder):
    def make_batch(batch_time: str, event_time: str) -> DataFrame:
        row = ("e", "u", "c", "click", at(event_time), "browser", at(batch_time))
        return spark.createDataFrame([row], AD_EVENTS.raw_schema)

    router = LateEventRouter(folder)
    router.apply(make_batch("2024-01-05", "2024-01-03 00:00"), "1")
    router.apply(make_batch("2024-01-02", "2024-01-01 23:59"), "2")
    assert_rows(
        router.read(),
        [("c", date(2024, 1, 3), 0, 1, 1, 0), ("c", date(2024, 1, 1), 0, 0, 0, 1)],
    )


def test_late_event_merges_two_sessions(spark, folder):
    def make_events(*times: str) -> DataFrame:
        rows = [
            (time, "u", "c", "click", at(f"2024-01-01 {time}"), None) for time in times
        ]
        return make_dataframe(spark, AD_EVENTS, rows)

    job = UserSessions(folder)
    job.apply(make_events("10:00", "11:00", "11:30:00.000001"), "1")
    assert job.read().count() == 3
    job.apply(make_events("10:30"), "2")
    after_timeout = at("2024-01-01 11:30:00.000001")
    assert_rows(
        job.read(),
        [
            ("u", at("2024-01-01 10:00"), at("2024-01-01 11:00"), 3, 3),
            ("u", after_timeout, after_timeout, 1, 1),
        ],
    )


def test_corrected_sale_is_retracted_from_original_category(spark, folder):
    def apply_sale(category: str, revenue: float, batch_label: str) -> DataFrame:
        job = StreamingCategorySales(
            folder, make_dataframe(spark, PRODUCTS, [("p", "Tent", category, 1.0)])
        )
        sale = ("v", "u", "p", "c", at("2024-01-01"), revenue)
        job.apply(make_dataframe(spark, CONVERSIONS, [sale]), batch_label)
        return job.read()

    apply_sale("Camping", 10.0, "1")
    assert_rows(
        apply_sale("Outdoor", 12.5, "2"), [("Outdoor", date(2024, 1, 1), 1, 1, 12.5)]
    )


def test_running_job_picks_up_new_files(tmp_path, folder):
    job = RawIngest(Warehouse(folder / "warehouse"), AD_EVENTS)
    query = job.start(
        Landing(folder / "landing").stream(AD_EVENTS), timedelta(seconds=0.1)
    )
    try:
        publish_events(tmp_path / "landing", BATCH_TIMES[:1])
        query.processAllAvailable()
    finally:
        query.stop()
    event_ids = {
        row[0] for row in TABLES["landing_ad_events"] if row[-1] == BATCH_TIMES[0]
    }
    assert job.read().count() == len(event_ids)


def test_catch_up_is_idempotent(spark, tmp_path, awkward_dir):
    queries.stream_raw_ingest(spark, awkward_dir, str(tmp_path))
    rerun_df = queries.stream_raw_ingest(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, "stream_raw_ingest", awkward_dir)
    raw_df = Warehouse(Folder(spark, str(tmp_path / "warehouse"))).raw(AD_EVENTS).read()
    assert_rows(raw_df, TABLES["raw_ad_events"] + TABLES["landing_ad_events"])
