"""Daily counts that are final once the watermark passes, with a side table for late events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.datasets import AD_EVENTS, LOADED_AT
from tallyhouse.functions.columns import coalesce_false
from tallyhouse.functions.events import is_click, is_impression
from tallyhouse.functions.times import as_date
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import AppendTable
from tallyhouse.streaming.job import StreamingJob

ALLOWED_LATENESS = timedelta(hours=24)


class LateEventRouter(StreamingJob):
    """Counts ad events per campaign and date, and routes events for closed days to `late_events`.

    A day is closed for a load batch if any earlier one had an event time at least
    `ALLOWED_LATENESS` past the end of that day. This watermark is tracked per load batch because
    Spark's discards late rows and advances per micro-batch, which would make the result depend on
    micro-batch boundaries. Rows with a null timestamp are always late.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.late_events = AppendTable(folder / "late_events", AD_EVENTS.raw_schema)
        self.batches = KeyedTable(
            folder / "batches",
            f"{LOADED_AT} timestamp_ntz, arrived_in string, newest timestamp_ntz",
            [LOADED_AT],
        )
        self.counts = KeyedTable(
            folder / "daily_counts",
            "campaign_id string, date date, impressions bigint, clicks bigint, "
            "on_time_rows bigint, late_rows bigint, all_rows bigint",
            ["campaign_id", "date"],
        )

    def apply(self, df: DataFrame, batch_id: str) -> None:
        self._record_batches(df, batch_id)
        events = skew_join(df, self._open_days(), LOADED_AT, spread_by="event_id")
        event_date = as_date("timestamp")
        is_late = event_date.isNull() | coalesce_false(
            event_date < col("first_open_day")
        )
        self.late_events.append(events.filter(is_late), batch_id)
        conditions = {
            "impressions": ~is_late & is_impression(),
            "clicks": ~is_late & is_click(),
            "on_time_rows": ~is_late,
            "late_rows": is_late,
            "all_rows": lit(True),
        }
        deltas = events.withColumns(
            {name: cond.cast("long") for name, cond in conditions.items()}
        )
        self.counts.accumulate(
            deltas.withColumn("date", event_date), batch_id, count="all_rows"
        )

    def read(self) -> DataFrame:
        return self.counts.read().drop("all_rows")

    def _record_batches(self, df: DataFrame, batch_id: str) -> None:
        """Record each load batch's max event time. A multi-file load may span micro-batches."""
        partial_stats = df.groupBy(LOADED_AT).agg(
            lit(batch_id).alias("arrived_in"), F.max("timestamp").alias("newest")
        )
        load_stats = (
            union_by_name([self.batches.read(), partial_stats])
            .groupBy(LOADED_AT)
            .agg(
                F.min("arrived_in").alias("arrived_in"),
                F.max("newest").alias("newest"),
                (F.max("arrived_in") == batch_id).alias("has_grown"),
            )
        )
        self.batches.upsert(load_stats.filter("has_grown"), batch_id)

    def _open_days(self) -> DataFrame:
        """Return each load batch's `first_open_day`. A late load cannot reopen a closed day."""
        prior_loads = Window.orderBy("arrived_in", LOADED_AT).rowsBetween(
            Window.unboundedPreceding, -1
        )
        watermark = F.max("newest").over(prior_loads) - lit(ALLOWED_LATENESS)
        return self.batches.read().select(
            LOADED_AT, as_date(watermark).alias("first_open_day")
        )
