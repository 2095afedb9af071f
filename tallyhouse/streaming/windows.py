"""Sliding-window and session aggregations of ad activity.

Spark's built-in window operators evict state at the watermark and drop later rows. Here, rows can
arrive weeks late and must still be counted, so windows are stored in tables and remain updatable.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.events import count_touches, is_click, is_touch
from tallyhouse.functions.times import time_bucket_index, time_bucket_start
from tallyhouse.models.measures import click_through_rate
from tallyhouse.operators.intervals import merge_intervals
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.workspace import materialized
from tallyhouse.streaming.job import StreamingJob, deduplicate_stream

WINDOW_LENGTH = timedelta(hours=24)
WINDOW_SLIDE = timedelta(hours=6)
SESSION_GAP = timedelta(minutes=30)


class ChannelActivity(StreamingJob):
    """Maintains deduplicated impression and click counts per channel and sliding window."""

    def __init__(self, folder: Folder, campaigns: DataFrame):
        super().__init__(folder)
        self.channels = campaigns.select("campaign_id", "channel")
        self.windows = KeyedTable(
            folder / "windows",
            "window_start timestamp_ntz, channel string, "
            "touches bigint, impressions bigint, clicks bigint",
            ["window_start", "channel"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        touches = stream.filter(is_touch() & all_not_null("timestamp"))
        return deduplicate_stream(
            touches, ["event_id", "campaign_id", "event_type", "timestamp"]
        )

    def apply(self, df: DataFrame, batch_id: str) -> None:
        bucket = col("slot")
        by_bucket = df.groupBy(
            "campaign_id", time_bucket_index("timestamp", WINDOW_SLIDE).alias("slot")
        )
        with materialized(self.spark, by_bucket.agg(*count_touches())) as counts:
            window_start_buckets = sequence(
                bucket - (WINDOW_LENGTH // WINDOW_SLIDE - 1), bucket
            )
            deltas = (
                counts.join(self.channels, "campaign_id", "left")
                .withColumn("first_slot", explode(window_start_buckets))
                .withColumn(
                    "window_start", time_bucket_start("first_slot", WINDOW_SLIDE)
                )
                .withColumn("touches", col("impressions") + col("clicks"))
            )
            self.windows.accumulate(deltas, batch_id, count="touches")

    def read(self) -> DataFrame:
        return (
            self.windows.read().drop("touches").withColumn("ctr", click_through_rate())
        )


class UserSessions(StreamingJob):
    """Maintains user sessions, which end after more than `SESSION_GAP` without an ad event.

    A late event may extend a session at either end or merge two sessions. Duplicates count once.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.sessions = KeyedTable(
            folder / "sessions",
            "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "events bigint, clicks bigint",
            ["user_id", "session_start"],
            id_column="user_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(all_not_null("user_id", "timestamp"))
        return deduplicate_stream(
            valid_df, ["event_id", "user_id", "event_type", "timestamp"]
        )

    def apply(self, df: DataFrame, batch_id: str) -> None:
        by_bucket = df.groupBy(
            "user_id", time_bucket_index("timestamp", SESSION_GAP).alias("slot")
        ).agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            count("*").alias("events"),
            count_if(is_click()).alias("clicks"),
        )
        with materialized(self.spark, by_bucket.drop("slot")) as partial_sessions:
            existing_df = self.sessions.read(only=partial_sessions.select("user_id"))
            merged_df = merge_intervals(
                union_by_name(
                    [existing_df, partial_sessions.withColumn("new_bursts", lit(1))]
                ),
                "user_id",
                "session_start",
                "session_end",
                SESSION_GAP,
                ["events", "clicks", "new_bursts"],
            )
            stale_df = existing_df.join(merged_df, self.sessions.keys, "left_anti")
            self.sessions.upsert(
                merged_df.filter(all_not_null("new_bursts")),
                batch_id,
                removing=stale_df,
            )

    def read(self) -> DataFrame:
        return self.sessions.read()
