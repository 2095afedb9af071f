"""Entry points for running each report against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import (
    ACTIVITY_DATASETS,
    AD_EVENTS,
    CAMPAIGNS,
    CONVERSIONS,
    USERS,
)
from tallyhouse.models.graph import CAMPAIGN_DAYS, CAMPAIGN_DIMENSION
from tallyhouse.models.warehouse import compute_model_from_raw
from tallyhouse.reports import campaigns, catalogue, customers, identity
from tallyhouse.sources.snapshot import Snapshot, current

SCORING_DATE = date(2024, 5, 1)


def marketing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate campaign performance by channel, platform and month, with all subtotals."""
    campaign_dim = _compute_model(CAMPAIGN_DIMENSION, spark, data_dir)
    return campaigns.build_performance_cube(
        campaign_dim, _compute_model(CAMPAIGN_DAYS, spark, data_dir)
    )


def top_campaigns_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's monthly top ten campaigns by revenue, with the prior month's rank."""
    campaign_days = _compute_model(CAMPAIGN_DAYS, spark, data_dir)
    return campaigns.get_monthly_top_campaigns(
        *current(spark, data_dir, CAMPAIGNS), campaign_days
    )


def campaign_calendar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per campaign with 7- and 30-day sums and revenue to date."""
    return campaigns.build_calendar_series(
        _compute_model(CAMPAIGN_DAYS, spark, data_dir)
    )


def channel_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily impressions per channel, flagging outliers against the previous 28 days."""
    return campaigns.detect_channel_anomalies(
        *current(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response metrics by customer segment and channel."""
    return customers.compute_segment_response(
        *current(spark, data_dir, *ACTIVITY_DATASETS, CAMPAIGNS, USERS)
    )


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buyer share and cumulative revenue per user for each monthly signup cohort."""
    return customers.compute_cohort_revenue(
        *current(spark, data_dir, USERS, CONVERSIONS)
    )


def user_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(*current(spark, data_dir, CONVERSIONS), as_of)


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into identities by the email addresses they have ever shared."""
    return identity.resolve_identities(Snapshot(spark, data_dir).raw(USERS))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and classify products with revenue: A covers the first 80% of it, B the next 15%."""
    return catalogue.assign_abc_classes(
        _compute_model("int_product_performance", spark, data_dir)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products bought by the same users, for cross-selling."""
    return catalogue.find_copurchased_products(*current(spark, data_dir, CONVERSIONS))


def _compute_model(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_model_from_raw(Snapshot(spark, data_dir), name)
