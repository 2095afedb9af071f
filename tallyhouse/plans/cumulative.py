"""Cumulative datasets that incrementally append the activity since their last run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.datasets import BATCH_AT, LOADED_AT, Dataset
from tallyhouse.functions.times import parse_key_time, time_literal
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import Batch, Landing
from tallyhouse.sources.tables import AppendTable
from tallyhouse.sources.workspace import create_small_dataframe


class CumulativeDataset:
    """A Parquet dataset of ad events or conversions, with one JSON checkpoint per completed run."""

    def __init__(self, folder: Folder, dataset: Dataset, landing: Landing):
        self.dataset = dataset
        self.landing = landing
        self.table = AppendTable(folder / dataset.name, dataset.batch_schema)
        self.records = folder / "metadata" / dataset.name

    def last_timestamp(self) -> datetime | None:
        """Return the watermark of processed activity, or None before the first run."""
        names = self.records.names()
        return (
            _parse_timestamp(self.records.read_record(names[-1])["last_timestamp"])
            if names
            else None
        )

    def run(self, batch: Batch) -> None:
        """Append the batch's rows after the watermark, then advance it to the batch timestamp.

        The first run appends all rows. Batches at or before the watermark are skipped. Retrying a
        run that failed before saving the watermark overwrites the rows it had written.
        """
        watermark = self.last_timestamp()
        if watermark is not None and batch.at <= watermark:
            return
        df = self.landing.read([batch])
        if watermark is not None:
            df = df.filter(col("timestamp") > time_literal(watermark))
        self.table.append(df, batch.name)
        self.records.write_record(
            f"{batch.name}.json",
            {
                "last_timestamp": batch.at.isoformat(),
                "started_from": watermark and watermark.isoformat(),
            },
        )

    def catch_up(self) -> None:
        """Process each new batch in the landing zone, oldest first."""
        watermark = self.last_timestamp() or datetime.min
        batches = [
            batch
            for batch in self.landing.batches(self.dataset)
            if batch.at > watermark
        ]
        self.landing.check(batches)
        for batch in batches:
            self.run(batch)

    def report(self) -> DataFrame:
        """Return each run's starting watermark and its input, appended and cumulative row counts."""
        records = map(self.records.read_record, self.records.names())
        runs_df = create_small_dataframe(
            self.landing.spark,
            [
                (
                    _parse_timestamp(run["last_timestamp"]),
                    _parse_timestamp(run["started_from"]),
                )
                for run in records
            ],
            f"{BATCH_AT} timestamp_ntz, last_timestamp timestamp_ntz",
        )
        input_by_batch = self.landing.read_all(self.dataset).groupBy(
            col(LOADED_AT).alias(BATCH_AT)
        )
        appended_df = self.table.read_with_part().groupBy("part").count()
        counts_df = input_by_batch.agg(count("*").alias("offered_rows")).join(
            appended_df.select(parse_key_time("part").alias(BATCH_AT), "count"),
            BATCH_AT,
            "left",
        )
        return runs_df.join(counts_df.fillna({"count": 0}), BATCH_AT).select(
            lit(self.dataset.name).alias("dataset"),
            *runs_df.columns,
            "offered_rows",
            col("count").alias("appended_rows"),
            F.sum("count").over(Window.orderBy(BATCH_AT)).alias("total_rows"),
        )


def _parse_timestamp(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)
