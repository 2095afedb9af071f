"""Entry points that run the data quality jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import (
    ACTIVITY_DATASETS,
    AD_EVENTS,
    CAMPAIGNS,
    CONVERSIONS,
    DATASETS,
    PRODUCTS,
)
from tallyhouse.quality import checks, loads, reconciliation, traffic
from tallyhouse.quality.quarantine import quarantine
from tallyhouse.sources.snapshot import Snapshot, current
from tallyhouse.sources.workspace import output_folder


def source_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per check: duplicate ids, nulls, orphaned foreign keys and invalid values."""
    return checks.run_checks(Snapshot(spark, data_dir).logs(DATASETS))


def quarantine_conversions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected conversions under `out_dir`; return rejected rows with reasons."""
    snapshot = Snapshot(spark, data_dir)
    dimensions = snapshot.logs(checks.FOREIGN_KEYS[CONVERSIONS])
    folder = output_folder(spark, out_dir, "quarantine")
    return quarantine(snapshot.current(CONVERSIONS), dimensions, folder)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, corrected and redelivered rows and the longest load gap per dataset and day."""
    return loads.audit(Snapshot(spark, data_dir).logs(DATASETS))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays, in days, for ad events and conversions."""
    return loads.compute_arrival_delays(
        Snapshot(spark, data_dir).logs(ACTIVITY_DATASETS)
    )


def unattributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions that same-day attribution excludes from campaign marts, with reasons."""
    return reconciliation.unattributed(*current(spark, data_dir, *ACTIVITY_DATASETS))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue included in and excluded from the product and campaign marts."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_revenue(
        *current(spark, data_dir, *ACTIVITY_DATASETS),
        snapshot.raw(CAMPAIGNS),
        snapshot.raw(PRODUCTS),
    )


def out_of_flight_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns whose ads ran before their start date or after their end date."""
    return traffic.find_out_of_flight_campaigns(
        *current(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    )


def repeated_click_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much rapid repeat clicks inflate each campaign's clicks and click-through rate."""
    return traffic.valid_clicks(*current(spark, data_dir, AD_EVENTS))
