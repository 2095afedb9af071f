"""Scheduled warehouse jobs. All are scheduler-agnostic and safe to rerun."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from tallyhouse.datasets import DATASETS, Dataset
from tallyhouse.models import graph
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.plans import incremental
from tallyhouse.plans.build import Tables, build_layers, read_raw_tables, rebuild_marts
from tallyhouse.plans.loading import Loader
from tallyhouse.plans.restating import Loads, RestatementRunner
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.tables import IMPORTED_LOAD_SUFFIX

_BOOTSTRAP_MARKER = "adopted.json"


def import_raw(snapshot: Snapshot, warehouse: Warehouse) -> None:
    """Initialize the warehouse's raw tables from externally loaded logs."""
    run_concurrently(
        warehouse.spark,
        lambda dataset: warehouse.raw(dataset).import_history(snapshot.raw(dataset)),
        DATASETS,
    )


def bootstrap_history(snapshot: Snapshot, warehouse: Warehouse) -> None:
    """Import the raw logs and build the initial incremental tables, once per warehouse."""
    if (warehouse.folder / _BOOTSTRAP_MARKER).exists():
        return
    layers = (graph.STAGING_MODELS, [graph.MODELS[graph.CAMPAIGN_DAYS]])
    steps = [
        partial(import_raw, snapshot, warehouse),
        partial(build_layers, warehouse, layers, read_raw_tables(snapshot)),
    ]
    run_concurrently(warehouse.spark, lambda step: step(), steps)
    RestatementRunner(warehouse).record(
        {dataset: _list_imported_loads(warehouse, dataset) for dataset in DATASETS}
    )
    warehouse.folder.write_record(_BOOTSTRAP_MARKER, {"from": snapshot.folder.path})


def _list_imported_loads(warehouse: Warehouse, dataset: Dataset) -> list[str]:
    return [
        name
        for name in warehouse.raw(dataset).loads()
        if name.endswith(IMPORTED_LOAD_SUFFIX)
    ]


def run_hourly(
    landing: Landing,
    warehouse: Warehouse,
    object_keys: Collection[str],
    *,
    inclusive: bool = False,
) -> Tables:
    """Load the batches listed in `object_keys`, then refresh the models.

    A failed load aborts the run before any model is modified.
    """
    Loader(landing, warehouse).load_listed(object_keys)
    return refresh_models(warehouse, inclusive=inclusive)


def refresh_models(warehouse: Warehouse, *, inclusive: bool = False) -> Tables:
    """Incrementally refresh staging and campaign-days from their watermarks, and rebuild all marts.

    With `inclusive`, the latest load timestamp and the latest date are reprocessed.
    """
    refresh = partial(incremental.refresh_staging, warehouse, inclusive=inclusive)
    run_concurrently(warehouse.spark, refresh, DATASETS)
    staging_reader = incremental.make_staging_reader(warehouse)
    incremental.extend_campaign_days(
        warehouse.campaign_days, staging_reader, inclusive=inclusive
    )
    return rebuild_marts(warehouse)


def run_restatement(warehouse: Warehouse, since: datetime | None = None) -> Tables:
    """Backfill the rows that hourly runs skipped, from loads that have not been restated yet.

    Out-of-order loads are merged into staging, and late-arriving rows and corrections are applied
    to their campaign-days. Loads timestamped before `since` are left for a later run.
    """
    raw_tables = {dataset: warehouse.raw(dataset) for dataset in DATASETS}
    load_sets = {
        dataset: Loads(raw.loads(since), raw.read_with_load())
        for dataset, raw in raw_tables.items()
    }
    RestatementRunner(warehouse).absorb(load_sets)
    return rebuild_marts(warehouse)
