"""Upsert individual batch files into tables keyed by ID."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.datasets import DATASETS, Dataset
from tallyhouse.operators.dedup import get_latest_records
from tallyhouse.operators.joins import union_by_name, semi_join_keys, anti_join_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.landing import Batch, Landing
from tallyhouse.sources.workspace import materialize

logger = logging.getLogger(__name__)


def merge_batch(table: KeyedTable, landing: Landing, batch: Batch) -> None:
    """Deduplicate the batch by ID and upsert it, regardless of the stored rows' load timestamps."""
    landing.check([batch])
    table.upsert(
        get_latest_records(landing.read([batch]), batch.dataset), label=batch.name
    )


def merge_batch_if_newer(table: KeyedTable, landing: Landing, batch: Batch) -> None:
    """Merge a batch if it is newer than the table's watermark; otherwise skip it without reading."""
    watermark = table.high_water_mark()
    if watermark is None or batch.at > watermark:
        merge_batch(table, landing, batch)
    else:
        logger.info("skipped %s: the table is already at %s", batch.key, watermark)


def merge_latest_batches(
    landing: Landing, tables_folder: Folder
) -> dict[Dataset, DataFrame]:
    """Merge each dataset's latest batch into its table in `tables_folder`, creating it if missing.

    Returns the merged tables with each row's `action`: inserted, updated or kept.
    """

    def merge_dataset(dataset: Dataset) -> DataFrame:
        table = KeyedTable.of(dataset, tables_folder / dataset.name)
        table.create_if_missing()
        before_df = table.read()
        batches = landing.batches(dataset)
        if not batches:
            logger.warning("no batch files for %s", dataset.name)
            return before_df.withColumn("action", lit("kept"))
        merge_batch(table, landing, batches[-1])
        return _with_merge_actions(
            table, before_df, landing.read(batches[-1:]), dataset.key
        )

    return dict(zip(DATASETS, run_concurrently(landing.spark, merge_dataset, DATASETS)))


def _with_merge_actions(
    table: KeyedTable, before_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Label each row with its merge `action`.

    Upserted rows are labelled and materialized first; the rest only need an anti join on the batch
    keys. In a single plan, a task would hold the buffers of every join at once, including those of
    every table that the caller unions with this one.
    """
    batch_keys_df = materialize(batch_df.select(key).distinct())
    matched_df = semi_join_keys(before_df.select(key), batch_keys_df, key).withColumn(
        "action", lit("updated")
    )
    upserted_df = table.read(only=batch_keys_df).join(
        materialize(matched_df), key, "left"
    )
    unchanged_df = anti_join_keys(table.read(), batch_keys_df, key).withColumn(
        "action", lit("kept")
    )
    return union_by_name(
        [unchanged_df, materialize(upserted_df.fillna({"action": "inserted"}))]
    )
