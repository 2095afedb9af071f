"""Warehouse storage for raw tables and materialized models under a single root directory."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from tallyhouse.datasets import DATASETS, Dataset
from tallyhouse.models.graph import (
    CAMPAIGN_DAYS,
    MART_MODELS,
    MODELS,
    compute_model,
    sort_model,
    raw_name,
    staging_name,
)
from tallyhouse.models.intermediate import campaign_day_schema
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.snapshot import Snapshot, raw_table_name
from tallyhouse.sources.tables import (
    DatePartitionedTable,
    RawTable,
    DoubleBufferedTable,
)

_DATASETS_BY_RAW_NAME = {raw_name(dataset): dataset for dataset in DATASETS}
_DATASETS_BY_STAGING_NAME = {staging_name(dataset): dataset for dataset in DATASETS}


def compute_model_from_raw(snapshot: Snapshot, name: str) -> DataFrame:
    """Build a model as a single lazy plan over the raw logs, without persisting upstream models."""
    if name in _DATASETS_BY_RAW_NAME:
        return snapshot.raw(_DATASETS_BY_RAW_NAME[name])
    return compute_model(
        name, lambda upstream: compute_model_from_raw(snapshot, upstream)
    )


class Warehouse:
    """Stores each model in `<layer>/<name>` and reads it back by name."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self.raw_folder = folder / "raw"
        self._staging = {
            dataset: KeyedTable.of(dataset, self._location(name))
            for name, dataset in _DATASETS_BY_STAGING_NAME.items()
        }
        self.campaign_days = DatePartitionedTable(
            self._location(CAMPAIGN_DAYS), campaign_day_schema()
        )
        self.platform_votes = KeyedTable(
            folder / "intermediate" / "platform_votes",
            "campaign_id string, platform string, count bigint",
            ["campaign_id", "platform"],
            id_column="campaign_id",
        )

    def raw(self, dataset: Dataset) -> RawTable:
        return RawTable(self.raw_folder / raw_table_name(dataset), dataset)

    def staging(self, dataset: Dataset) -> KeyedTable:
        return self._staging[dataset]

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a materialized model with `df` and return the stored rows."""
        if name in _DATASETS_BY_STAGING_NAME:
            self.staging(_DATASETS_BY_STAGING_NAME[name]).replace(df)
        elif name == CAMPAIGN_DAYS:
            self.campaign_days.replace(df)
        else:
            stored_df = DoubleBufferedTable(self._location(name)).replace(df)
            self._follow_in_catalog(name)
            return stored_df
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Read a raw table or model, unsorted. Views are computed from materialized models."""
        if name in _DATASETS_BY_RAW_NAME:
            return self.raw(_DATASETS_BY_RAW_NAME[name]).read()
        if name in _DATASETS_BY_STAGING_NAME:
            return self.staging(_DATASETS_BY_STAGING_NAME[name]).read()
        if name == CAMPAIGN_DAYS:
            return self.campaign_days.read()
        if MODELS[name].layer is None:
            return compute_model(name, self.table)
        return DoubleBufferedTable(self._location(name)).read()

    def read(self, name: str) -> DataFrame:
        """Read a model in its declared sort order."""
        return sort_model(name, self.table(name))

    def register_views(self, *names: str) -> None:
        """Register the current contents of the named models (default: all) as temp views."""
        for name in names or MODELS:
            self.read(name).createOrReplaceTempView(name)

    def register_marts(self) -> None:
        """Register the marts in the catalog as `<layer>.<name>` for dashboard tools.

        Later rebuilds that use the same catalog point these tables at the new data.
        """
        for mart in MART_MODELS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {mart.layer}")
            if not self.spark.catalog.tableExists(
                table_name := _catalog_name(mart.name)
            ):
                current_folder = DoubleBufferedTable(
                    self._location(mart.name)
                ).current()
                self.spark.catalog.createTable(
                    table_name, current_folder.uri, "parquet"
                )
            self._follow_in_catalog(mart.name)

    def obsolete_folders(self) -> list[str]:
        """List superseded directories of the upserted tables, for a retention policy to expire."""
        tables = [*map(self.staging, DATASETS), self.platform_votes]
        return [path for table in tables for path in table.obsolete_folders()]

    def _follow_in_catalog(self, name: str) -> None:
        """Point a model's catalog table at its current copy, unless another warehouse owns it."""
        table_name = _catalog_name(name)
        table = DoubleBufferedTable(self._location(name))
        if not self.spark.catalog.tableExists(table_name):
            return
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table_name} AS JSON").first()[0]
        )
        if Folder(self.spark, metadata["location"]).uri in [
            copy.uri for copy in table.copies
        ]:
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION :uri",
                {"uri": table.current().uri},
            )
            self.spark.catalog.refreshTable(table_name)

    def _location(self, name: str) -> Folder:
        return self.folder / MODELS[name].layer / name


def _catalog_name(model_name: str) -> str:
    return f"{MODELS[model_name].layer}.{model_name}"
