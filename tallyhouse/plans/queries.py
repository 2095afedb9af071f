"""Entry points that run each batch job on a data directory and report on its output.

The directory's raw logs provide a job's initial history, and its pending batches are first
published as files. All output is written under `out_dir`, which defaults to a new directory in the
session's shared workspace: batch files in `landing`, tables in `warehouse`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyhouse.datasets import (
    ACTIVITY_DATASETS,
    AD_EVENTS,
    BATCH_AT,
    CONVERSIONS,
    DATASETS,
    LOADED_AT,
    Dataset,
)
from tallyhouse.functions.events import is_click
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import build, hourly, incremental, merging
from tallyhouse.plans.cumulative import CumulativeDataset
from tallyhouse.plans.drift import audit_drift
from tallyhouse.plans.loading import Loader, summarize_raw_tables, get_manifest_keys
from tallyhouse.plans.product_totals import ProductTotals
from tallyhouse.plans.publishing import summarize_landing, publish
from tallyhouse.plans.restating import Loads, RestatementRunner
from tallyhouse.session import run_concurrently
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.workspace import output_folder


def build_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all models in the warehouse at `out_dir`; return each table's size and freshness."""
    warehouse = Warehouse(output_folder(spark, out_dir, "warehouse"))
    return build.summarize_tables(
        build.full_refresh(Snapshot(spark, data_dir), warehouse)
    )


def hourly_warehouse_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the batches in the manifest, refresh the warehouse, and return its campaign totals."""
    snapshot = Snapshot(spark, data_dir)
    output_root = output_folder(spark, out_dir, "hourly")
    warehouse = Warehouse(output_root / "warehouse")
    hourly.bootstrap_history(snapshot, warehouse)
    landing = publish(snapshot, output_root / "landing")
    manifest_keys = get_manifest_keys(snapshot.manifest())
    return _select_campaign_totals(hourly.run_hourly(landing, warehouse, manifest_keys))


def restating_warehouse_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the hourly load including late rows and corrections, so totals match a full refresh."""
    snapshot = Snapshot(spark, data_dir)
    output_root = output_folder(spark, out_dir, "restating")
    warehouse = Warehouse(output_root / "warehouse")
    hourly.bootstrap_history(snapshot, warehouse)
    landing = publish(snapshot, output_root / "landing")
    Loader(landing, warehouse).load_listed(get_manifest_keys(snapshot.manifest()))
    return _select_campaign_totals(hourly.run_restatement(warehouse))


def warehouse_drift_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the hourly job and report rows left missing or stale by the high-water mark rules."""
    output_root = output_folder(spark, out_dir, "drift")
    hourly_warehouse_run(spark, data_dir, output_root.path)
    return audit_drift(Warehouse(output_root / "warehouse"))


def publish_batch_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all pending batches to the landing zone at `out_dir`; return counts per key."""
    landing_dir = output_folder(spark, out_dir, "landing")
    return summarize_landing(publish(Snapshot(spark, data_dir), landing_dir))


def load_listed_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the manifest's batches to raw tables; return row counts by dataset and load time."""
    snapshot = Snapshot(spark, data_dir)
    output_root = output_folder(spark, out_dir, "load")
    warehouse = Warehouse(output_root / "warehouse")
    hourly.import_raw(snapshot, warehouse)
    loader = Loader(publish(snapshot, output_root / "landing"), warehouse)
    return summarize_raw_tables(
        warehouse, loader.load_listed(get_manifest_keys(snapshot.manifest()))
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a failure midway through an ad event load, then resume with a new loader.

    The first run stops at the worst-case point: the middle batch is in the raw table but is neither
    staged nor checkpointed. Returns row counts per batch in the final raw and staging tables.
    """
    output_root = output_folder(spark, out_dir, "recovery")
    warehouse = Warehouse(output_root / "warehouse")
    initial_loader = Loader(
        publish(Snapshot(spark, data_dir), output_root / "landing", [AD_EVENTS]),
        warehouse,
    )
    if batches := initial_loader.pending(AD_EVENTS):
        *completed_batches, interrupted_batch = batches[: math.ceil(len(batches) / 2)]
        initial_loader.load_and_stage(completed_batches)
        initial_loader.append_raw([interrupted_batch])

    recovery_loader = Loader(
        Landing(output_root / "landing"), Warehouse(output_root / "warehouse")
    )
    recovery_loader.load_and_stage(recovery_loader.pending(AD_EVENTS))

    raw_events = (
        warehouse.raw(AD_EVENTS).read().select(LOADED_AT, lit(True).alias("is_raw"))
    )
    return (
        union_by_name([raw_events, warehouse.staging(AD_EVENTS).read()])
        .groupBy(col(LOADED_AT).alias(BATCH_AT))
        .agg(
            count("is_raw").alias("raw_rows"),
            count("event_id").alias("staged_rows"),
            count_if(is_click()).alias("staged_clicks"),
        )
    )


def merge_latest_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each dataset's latest batch into its current rows; return the merge action per id."""
    snapshot = Snapshot(spark, data_dir)
    output_root = output_folder(spark, out_dir, "merge")
    warehouse_dir = output_root / "warehouse"
    _stage_history(
        snapshot,
        {
            dataset: KeyedTable.of(dataset, warehouse_dir / dataset.name)
            for dataset in DATASETS
        },
    )
    merge_results = merging.merge_latest_batches(
        publish(snapshot, output_root / "landing"), warehouse_dir
    )
    return union_by_name(
        df.withColumns({"dataset": lit(dataset.name), "id": col(dataset.key)})
        for dataset, df in merge_results.items()
    ).select(
        "dataset",
        "id",
        "action",
        coalesce("price", "revenue").alias("amount"),
        LOADED_AT,
    )


def append_since_last_timestamp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append only new activity to cumulative datasets, batch by batch; return a row per run."""
    output_root = output_folder(spark, out_dir, "cumulative")
    landing = publish(
        Snapshot(spark, data_dir), output_root / "landing", ACTIVITY_DATASETS
    )
    targets = [
        CumulativeDataset(output_root / "warehouse", dataset, landing)
        for dataset in ACTIVITY_DATASETS
    ]
    run_concurrently(spark, CumulativeDataset.catch_up, targets)
    return union_by_name(target.report() for target in targets)


def incremental_staging_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert conversion batches newer than the high-water mark; return the staging table."""
    snapshot = Snapshot(spark, data_dir)
    output_root = output_folder(spark, out_dir, "upsert")
    staging = Warehouse(output_root / "warehouse").staging(CONVERSIONS)
    staging.create_if_missing(snapshot.current_in_buckets(CONVERSIONS))
    landing = publish(snapshot, output_root / "landing", [CONVERSIONS])
    for batch in landing.batches(CONVERSIONS):
        merging.merge_batch_if_newer(staging, landing, batch)
    return staging.read()


def incremental_campaign_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay monthly incremental runs using a high-water mark; return the daily campaign table."""
    snapshot = Snapshot(spark, data_dir)
    output_root = output_folder(spark, out_dir, "monthly-runs")
    table = Warehouse(output_root / "warehouse").campaign_days
    incremental.replay_monthly_runs(table, snapshot.logs(ACTIVITY_DATASETS))
    return table.read()


def restate_campaign_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the daily campaign table from history, then restate dates affected by pending rows."""
    snapshot = Snapshot(spark, data_dir)
    output_root = output_folder(spark, out_dir, "restatement")
    warehouse = Warehouse(output_root / "warehouse")
    runner = RestatementRunner(warehouse)
    if not runner.has_run():
        _stage_history(
            snapshot,
            {dataset: warehouse.staging(dataset) for dataset in ACTIVITY_DATASETS},
        )
        runner.absorb({})
    runner.absorb(
        {
            dataset: Loads.of_batches(snapshot.arrivals(dataset))
            for dataset in ACTIVITY_DATASETS
        }
    )
    return warehouse.campaign_days.read()


def incremental_product_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build monthly product sales, update them incrementally per batch, and return the totals."""
    snapshot = Snapshot(spark, data_dir)
    output_root = output_folder(spark, out_dir, "product-totals")
    totals = ProductTotals(output_root / "warehouse")
    totals.apply(snapshot.raw(CONVERSIONS), "history")
    landing = publish(snapshot, output_root / "landing", [CONVERSIONS])
    for batch in landing.batches(CONVERSIONS):
        totals.apply(landing.read([batch]), batch.name)
    return totals.read()


def _select_campaign_totals(tables: build.Tables) -> DataFrame:
    campaign_facts = tables["fct_campaign"]
    total_columns = [
        name for name in campaign_facts.columns if name.startswith("total_")
    ]
    return campaign_facts.select(
        "campaign_id", "campaign_name", "channel", *total_columns, LOADED_AT
    )


def _stage_history(snapshot: Snapshot, tables: Mapping[Dataset, KeyedTable]) -> None:
    """Initialize each missing table with its dataset's current rows."""

    def initialize_table(dataset: Dataset) -> None:
        tables[dataset].create_if_missing(snapshot.current_in_buckets(dataset))

    run_concurrently(snapshot.spark, initialize_table, tables)
