"""Entry points that run each streaming job over all available files in a data directory.

Tables and checkpoints are stored under `out_dir`, which defaults to a new directory in the
session's shared directory. Rerunning with the same `out_dir` processes only newly added files.
`files_per_trigger` limits the micro-batch size; by default one batch reads all available files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import (
    ACTIVITY_DATASETS,
    AD_EVENTS,
    CAMPAIGNS,
    CONVERSIONS,
    PRODUCTS,
)
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.plans.publishing import publish
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.workspace import output_folder
from tallyhouse.streaming.corrections import (
    StreamingCampaignDays,
    StreamingCategorySales,
)
from tallyhouse.streaming.ingest import DeduplicatingIngest, RawIngest
from tallyhouse.streaming.late_events import LateEventRouter
from tallyhouse.streaming.matching import ClickMatcher
from tallyhouse.streaming.windows import ChannelActivity, UserSessions


def stream_raw_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream pending ad-event files into raw and staging, and return the staging table."""
    snapshot = Snapshot(spark, data_dir)
    job_dir = output_folder(spark, out_dir, "ingest")
    job = RawIngest(Warehouse(job_dir / "warehouse"), AD_EVENTS)
    if not job.staging.exists():
        job.raw.import_history(snapshot.raw(AD_EVENTS))
        job.staging.replace(snapshot.current_in_buckets(AD_EVENTS))
    landing = publish(snapshot, job_dir / "landing", [AD_EVENTS])
    return job.catch_up(landing.stream(AD_EVENTS, files_per_trigger))


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Deduplicate ad events, keeping the first delivery of each."""
    job = DeduplicatingIngest(
        output_folder(spark, out_dir, "first-deliveries"), AD_EVENTS
    )
    stream = Snapshot(spark, data_dir).stream(
        AD_EVENTS, files_per_trigger=files_per_trigger
    )
    return job.catch_up(stream)


def stream_daily_campaign(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Update daily campaign aggregates, accounting for late rows and corrections."""
    job = StreamingCampaignDays(output_folder(spark, out_dir, "live-campaign-days"))
    stream = Snapshot(spark, data_dir).stream(
        *ACTIVITY_DATASETS, files_per_trigger=files_per_trigger
    )
    return job.catch_up(stream)


def stream_category_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Aggregate conversions, distinct buyers and revenue per product category and date."""
    snapshot = Snapshot(spark, data_dir)
    job_dir = output_folder(spark, out_dir, "category-sales")
    stream = snapshot.stream(CONVERSIONS, files_per_trigger=files_per_trigger)
    return StreamingCategorySales(job_dir, snapshot.current(PRODUCTS)).catch_up(stream)


def stream_late_event_routing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Count pending ad events per campaign and date, routing late events to a side table."""
    job_dir = output_folder(spark, out_dir, "late-events")
    landing = publish(Snapshot(spark, data_dir), job_dir / "landing", [AD_EVENTS])
    return LateEventRouter(job_dir).catch_up(
        landing.stream(AD_EVENTS, files_per_trigger)
    )


def stream_click_conversion_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Join each conversion to clicks with the same user and campaign in the previous 24 hours."""
    job = ClickMatcher(output_folder(spark, out_dir, "click-matches"))
    stream = Snapshot(spark, data_dir).stream(
        *ACTIVITY_DATASETS, files_per_trigger=files_per_trigger
    )
    return job.catch_up(stream)


def stream_channel_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Compute impressions, clicks and CTR per channel in 24-hour windows sliding every 6 hours."""
    snapshot = Snapshot(spark, data_dir)
    job_dir = output_folder(spark, out_dir, "channel-activity")
    stream = snapshot.stream(AD_EVENTS, files_per_trigger=files_per_trigger)
    return ChannelActivity(job_dir, snapshot.current(CAMPAIGNS)).catch_up(stream)


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Sessionize each user's ad events with a 30-minute inactivity gap."""
    job = UserSessions(output_folder(spark, out_dir, "sessions"))
    stream = Snapshot(spark, data_dir).stream(
        AD_EVENTS, files_per_trigger=files_per_trigger
    )
    return job.catch_up(stream)
