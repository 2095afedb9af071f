"""Detect invalid traffic: ad events outside a campaign's flight dates, and repeat clicks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, when

from tallyhouse.functions.columns import coalesce_false, coalesce_zero, all_not_null
from tallyhouse.functions.events import count_touches, is_click
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.functions.times import as_date, time_bucket_index
from tallyhouse.operators.joins import union_by_name

REPEAT_WINDOW = timedelta(seconds=30)


def find_out_of_flight_campaigns(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return campaigns with ad events before their start date or after their end date."""
    daily_counts = (
        events.filter(all_not_null("campaign_id", "timestamp"))
        .groupBy("campaign_id", as_date("timestamp").alias("date"))
        .count()
    )
    is_early = coalesce_false(col("date") < col("start_date"))
    is_late = ~is_early & (col("date") > col("end_date"))
    early_count, late_count = (
        F.sum(when(condition, col("count")).otherwise(0))
        for condition in (is_early, is_late)
    )
    return (
        daily_counts.join(campaigns, "campaign_id")
        .groupBy("campaign_id", "channel", "start_date", "end_date")
        .agg(
            F.sum("count").alias("events"),
            early_count.alias("early_events"),
            late_count.alias("late_events"),
            ((early_count + late_count) / F.sum("count")).alias("outside_share"),
            F.min("date").alias("first_event_date"),
            F.max("date").alias("last_event_date"),
        )
        .filter(col("outside_share") > 0)
    )


def valid_clicks(events: DataFrame, window: timedelta = REPEAT_WINDOW) -> DataFrame:
    """Count clicks per campaign, excluding those within `window` of the user's previous click."""
    campaign_events = events.filter(all_not_null("campaign_id"))
    valid_count = col("clicks") - col("repeat_clicks")
    return (
        union_by_name(
            [
                campaign_events.select("campaign_id", "event_type"),
                _count_repeat_clicks(campaign_events, window),
            ]
        )
        .groupBy("campaign_id")
        .agg(*count_touches(), coalesce_zero(F.sum("repeats")).alias("repeat_clicks"))
        .filter(col("clicks") > 0)
        .withColumns(
            {
                "valid_clicks": valid_count,
                "valid_ctr": safe_divide(valid_count, "impressions"),
            }
        )
    )


def _count_repeat_clicks(events: DataFrame, window: timedelta) -> DataFrame:
    """Count repeat clicks per user, campaign and time bucket of length `window`.

    Every click after the first in a bucket is a repeat. The first is also a repeat if it is within
    `window` of the previous bucket's last click. Replicating each click into the next bucket allows
    this comparison without sorting a user's clicks.
    """
    bucket = time_bucket_index("timestamp", window)
    bucketed_clicks = events.filter(
        is_click() & all_not_null("user_id", "timestamp")
    ).select(
        "user_id",
        "campaign_id",
        "timestamp",
        posexplode(array(bucket, bucket + 1)).alias("slots_ahead", "slot"),
    )
    is_current_bucket = col("slots_ahead") == 0
    first_click_time = F.min(when(is_current_bucket, col("timestamp")))
    previous_click_time = F.max(when(~is_current_bucket, col("timestamp")))
    valid_count = when(
        first_click_time - previous_click_time <= lit(window), 0
    ).otherwise(1)
    return (
        bucketed_clicks.groupBy("user_id", "campaign_id", "slot")
        .agg((count_if(is_current_bucket) - valid_count).alias("repeats"))
        .filter(col("repeats") > 0)
        .select("campaign_id", "repeats")
    )
