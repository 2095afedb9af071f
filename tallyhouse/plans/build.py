"""Full model builds, run layer by layer."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tallyhouse.datasets import CAMPAIGNS, CONVERSIONS, DATASETS, LOADED_AT, PRODUCTS
from tallyhouse.models import graph
from tallyhouse.models.graph import Model
from tallyhouse.models.intermediate import with_most_frequent_platform
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.incremental import refresh_platform_counts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.workspace import materialize

logger = logging.getLogger(__name__)

Tables = dict[str, DataFrame]


class BuildError(RuntimeError):
    """Raised when models fail to build. `failures` maps each failed model's name to its error.

    `finished` holds the names of the tables that were complete when the build stopped.
    """

    def __init__(
        self, failures: Mapping[str, Exception], finished: Collection[str] = ()
    ):
        super().__init__(f"could not build {', '.join(sorted(failures))}")
        self.failures = dict(failures)
        self.finished = set(finished)


def build_layers(
    warehouse: Warehouse,
    layers: Sequence[Sequence[Model]],
    inputs: Mapping[str, DataFrame],
) -> Tables:
    """Build and write each layer's models concurrently, and return them together with `inputs`.

    View models are registered as temporary views. If models fail, the rest of their layer is still
    built, later layers are skipped, and a `BuildError` is raised. A failed mart keeps its data.
    """
    tables, failures = dict(inputs), {}

    def build_model(model: Model) -> DataFrame:
        df = model.build(*(tables[name] for name in model.reads))
        if model.layer is not None:
            return warehouse.replace(model.name, df)
        graph.sort_model(model.name, df).createOrReplaceTempView(model.name)
        return df

    def try_build_model(model: Model) -> None:
        logger.info("building %s", model.name)
        try:
            tables[model.name] = build_model(model)
        except Exception as error:
            logger.error(
                "could not build %s: %s", model.name, str(error).partition("\n")[0]
            )
            failures[model.name] = error

    for layer in layers:
        run_concurrently(warehouse.spark, try_build_model, layer)
        if failures:
            raise BuildError(failures, tables) from next(iter(failures.values()))
    return tables


def read_raw_tables(snapshot: Snapshot) -> Tables:
    return {graph.raw_name(dataset): snapshot.raw(dataset) for dataset in DATASETS}


def full_refresh(
    snapshot: Snapshot, warehouse: Warehouse, *, resume: bool = False
) -> Tables:
    """Rebuild every model from the raw logs, overwriting the existing tables.

    A failed refresh checkpoints the models it wrote successfully. With `resume`, these are
    skipped, provided that no raw file or staging table has changed since.
    """
    layers = (
        graph.STAGING_MODELS,
        graph.SHARED_MODELS,
        graph.VIEW_MODELS,
        graph.MART_MODELS,
    )
    raw_tables = read_raw_tables(snapshot)
    checkpoints = warehouse.folder / "refreshes"
    fingerprint = _fingerprint_files(raw_tables)
    runs = checkpoints.names()

    def get_state() -> dict:
        return {
            "raw": fingerprint,
            "staging": [warehouse.staging(dataset).version() for dataset in DATASETS],
        }

    def write_checkpoint(reusable: Collection[str]) -> None:
        stored = [
            name
            for name, model in graph.MODELS.items()
            if model.layer and name in reusable
        ]
        checkpoints.write_record(
            f"{len(runs):09d}.json", {"state": get_state(), "reusable": stored}
        )

    checkpoint = checkpoints.read_record(runs[-1]) if resume and runs else None
    reused = (
        checkpoint["reusable"]
        if checkpoint and checkpoint["state"] == get_state()
        else []
    )
    pending = [
        [model for model in layer if model.name not in reused] for layer in layers
    ]
    try:
        tables = build_layers(
            warehouse,
            pending,
            raw_tables | {name: warehouse.table(name) for name in reused},
        )
    except BuildError as error:
        write_checkpoint(error.finished)
        raise
    write_checkpoint(())
    return tables


def _fingerprint_files(tables: Tables) -> str:
    """Return a hash that changes whenever an input file is added, removed or rewritten."""
    file_stats = sorted(
        (uri, Folder(df.sparkSession, unquote(uri)).size_and_time())
        for df in tables.values()
        for uri in df.inputFiles()
    )
    return sha256(repr(file_stats).encode()).hexdigest()


def rebuild_marts(warehouse: Warehouse) -> Tables:
    """Rebuild all models downstream of the stored staging tables and campaign-days.

    Staging tables read by several models are materialized so their recent changes are merged only
    once. Campaign platforms come from incrementally maintained counts, avoiding an ad event scan.
    """
    shared_names = [
        graph.staging_name(dataset) for dataset in (CAMPAIGNS, PRODUCTS, CONVERSIONS)
    ]

    def prepare_input(name: str) -> DataFrame:
        if name == graph.CAMPAIGN_DIMENSION:
            campaigns_df = warehouse.staging(CAMPAIGNS).read()
            platform_counts_df = refresh_platform_counts(warehouse)
            return warehouse.replace(
                name, with_most_frequent_platform(campaigns_df, platform_counts_df)
            )
        df = warehouse.table(name)
        return materialize(df) if name in shared_names else df

    input_names = [
        graph.CAMPAIGN_DIMENSION,
        graph.CAMPAIGN_DAYS,
        *(model.name for model in graph.STAGING_MODELS),
    ]
    inputs = dict(
        zip(input_names, run_concurrently(warehouse.spark, prepare_input, input_names))
    )
    return build_layers(warehouse, (graph.VIEW_MODELS, graph.MART_MODELS), inputs)


def summarize_tables(tables: Tables) -> DataFrame:
    """Return the row count and latest load timestamp of each model with a `LOADED_AT` column."""
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS model",
            "count(*) AS row_count",
            f"max({LOADED_AT}) AS newest_loaded_at",
        )
        for name, df in tables.items()
        if name in graph.MODELS and LOADED_AT in df.columns
    )
