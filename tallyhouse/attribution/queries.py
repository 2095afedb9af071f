"""Attribution queries over the current snapshot of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.attribution import credit, markov, paths, response, shapley
from tallyhouse.datasets import ACTIVITY_DATASETS, CAMPAIGNS
from tallyhouse.sources.snapshot import current


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the user's last ad click in the preceding 30 days."""
    return credit.last_click(*current(spark, data_dir, *ACTIVITY_DATASETS))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch, linear and position-based revenue per campaign."""
    return credit.attribute_multi_touch(*current(spark, data_dir, *ACTIVITY_DATASETS))


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each conversion across its journey's campaigns, weighting recent touches higher."""
    return credit.attribute_time_decay(*current(spark, data_dir, *ACTIVITY_DATASETS))


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed, view-through and assisted conversions per channel."""
    return paths.count_assists(*current(spark, data_dir, *ACTIVITY_DATASETS, CAMPAIGNS))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversions and revenue per channel path."""
    return paths.aggregate_conversion_paths(
        *current(spark, data_dir, *ACTIVITY_DATASETS, CAMPAIGNS)
    )


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from a user's first touch on a campaign to conversion, per channel."""
    return response.compute_conversion_lags(
        *current(spark, data_dir, *ACTIVITY_DATASETS, CAMPAIGNS)
    )


def ordered_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per campaign who viewed an ad, then clicked, then converted."""
    return response.build_ordered_funnel(*current(spark, data_dir, *ACTIVITY_DATASETS))


def campaign_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reached and converted users per campaign and impression frequency."""
    return response.compute_reach_by_frequency(
        *current(spark, data_dir, *ACTIVITY_DATASETS)
    )


def shapley_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's average marginal contribution to the conversion rate."""
    return shapley.compute_shapley_values(
        *current(spark, data_dir, *ACTIVITY_DATASETS, CAMPAIGNS)
    )


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of conversions that would be lost without each channel."""
    return markov.compute_removal_effects(
        *current(spark, data_dir, *ACTIVITY_DATASETS, CAMPAIGNS)
    )
