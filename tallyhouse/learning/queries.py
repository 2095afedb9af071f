"""Queries that train each model on a data directory.

Models with a `cutoff` are trained only on data before that date, so that later data can be used
for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import (
    ACTIVITY_DATASETS,
    AD_EVENTS,
    CAMPAIGNS,
    CONVERSIONS,
    PRODUCTS,
    USERS,
)
from tallyhouse.learning.clicks import predict_click_probabilities
from tallyhouse.learning.clustering import cluster_buyers
from tallyhouse.learning.experiments import compute_holdout_lift
from tallyhouse.learning.forecast import forecast_revenue
from tallyhouse.learning.lift import estimate_incremental_lift
from tallyhouse.learning.media_mix import fit_media_mix
from tallyhouse.learning.propensity import predict_purchase_probabilities
from tallyhouse.learning.recommendations import recommend
from tallyhouse.reports.queries import SCORING_DATE
from tallyhouse.sources.snapshot import Snapshot, current

TRAINING_CUTOFF = date(2024, 4, 1)


def click_rate_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the click probability and actual outcome of each impression from `cutoff` onward."""
    return predict_click_probabilities(
        *current(spark, data_dir, AD_EVENTS, CAMPAIGNS, USERS), cutoff
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each user's purchase probability and actual outcome for the month from `cutoff`."""
    return predict_purchase_probabilities(
        *current(spark, data_dir, USERS, *ACTIVITY_DATASETS), cutoff
    )


def buyer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Group buyers into five clusters, as an alternative to the declared segments."""
    return cluster_buyers(*current(spark, data_dir, CONVERSIONS), as_of)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten products to each buyer, excluding those already purchased."""
    return recommend(*current(spark, data_dir, CONVERSIONS, PRODUCTS), cutoff)


def channel_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each channel's daily revenue four weeks ahead, alongside the actual revenue."""
    return forecast_revenue(*current(spark, data_dir, CONVERSIONS, CAMPAIGNS), cutoff)


def media_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue driven by each channel's clicks, including carryover to later days."""
    return fit_media_mix(*current(spark, data_dir, *ACTIVITY_DATASETS, CAMPAIGNS))


def campaign_incremental_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental conversions against matched unexposed users."""
    return estimate_incremental_lift(
        *current(spark, data_dir, *ACTIVITY_DATASETS, CAMPAIGNS, USERS)
    )


def campaign_holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tested campaign's incremental conversions against its holdout group."""
    snapshot = Snapshot(spark, data_dir)
    return compute_holdout_lift(snapshot.holdouts(), snapshot.current(CONVERSIONS))
