"""Campaign response metrics: time to conversion, ordered funnels, and reach and frequency."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when

from tallyhouse.attribution import journeys
from tallyhouse.functions.columns import named, all_not_null
from tallyhouse.functions.events import is_click, is_impression
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.functions.times import MICROS_PER_SECOND, micros_between
from tallyhouse.models.intermediate import with_channel
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.workspace import materialize

# The top frequency bucket holds users with this many impressions or more.
MAX_FREQUENCY_BUCKET = 10

_CAMPAIGN_USER_KEYS = ("campaign_id", "user_id")


def compute_conversion_lags(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute conversion lag statistics per channel, in seconds.

    The lag runs from the journey's first touch on the recorded campaign to the conversion. The
    median and 90th percentile are exact observed values, not interpolated or approximate.
    """
    valid_conversions = conversions.filter(
        all_not_null(*_CAMPAIGN_USER_KEYS, "timestamp")
    )
    with_first_touch = as_of_join(
        valid_conversions.select("conversion_id", *_CAMPAIGN_USER_KEYS, "timestamp"),
        journeys.select_touches(events).drop("event_type"),
        _CAMPAIGN_USER_KEYS,
        at=journeys.window_start(),
        candidate_time="timestamp",
        name="first",
        forward=True,
        within=journeys.LOOKBACK,
    )
    lags = materialize(
        with_first_touch.filter(all_not_null("first")).select(
            "conversion_id",
            "campaign_id",
            micros_between("first.timestamp", "timestamp").alias("micros"),
        )
    )
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    channel_lags = with_channel(lags, campaigns, "conversion_id")
    stats_in_seconds = {
        f"{name}_seconds": col(name) / MICROS_PER_SECOND
        for name in ("mean", *quantiles)
    }
    return exact_quantiles(channel_lags, ["channel"], "micros", quantiles).select(
        "channel", col("count").alias("conversions"), *named(stats_in_seconds)
    )


def build_ordered_funnel(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count the users per campaign who viewed an ad, clicked and converted, in that order.

    A user counts as clicked if their last click is at or after their first impression, and as
    converted if any click falls between their first impression and last conversion. This avoids
    sorting each user's events.
    """

    def timestamp_if(condition: Column) -> Column:
        return when(condition, col("timestamp"))

    touches = materialize(journeys.select_touches(events))
    valid_conversions = conversions.filter(
        all_not_null(*_CAMPAIGN_USER_KEYS, "timestamp")
    ).select(*_CAMPAIGN_USER_KEYS, "timestamp")
    viewers = materialize(
        union_by_name([touches, valid_conversions])
        .groupBy(*_CAMPAIGN_USER_KEYS)
        .agg(
            F.min(timestamp_if(is_impression())).alias("first_view"),
            F.max(timestamp_if(is_click())).alias("last_click"),
            F.max(timestamp_if(col("event_type").isNull())).alias("last_sale"),
        )
        .filter(all_not_null("first_view"))
    )
    candidate_users = viewers.filter(
        "last_click >= first_view AND last_sale >= first_view"
    )
    converted_users = (
        skew_join(
            touches.filter(is_click()),
            candidate_users,
            _CAMPAIGN_USER_KEYS,
            spread_by="event_id",
            how="inner",
        )
        .filter("timestamp BETWEEN first_view AND last_sale")
        .select(*_CAMPAIGN_USER_KEYS, lit(True).alias("converted"))
        .distinct()
    )
    return (
        union_by_name([viewers, converted_users])
        .groupBy("campaign_id")
        .agg(
            count("first_view").alias("viewed_users"),
            count_if(col("last_click") >= col("first_view")).alias("clicked_users"),
            count("converted").alias("converted_users"),
        )
        .withColumn("click_rate", safe_divide("clicked_users", "viewed_users"))
        .withColumn("conversion_rate", safe_divide("converted_users", "clicked_users"))
    )


def compute_reach_by_frequency(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count users, and those who ever converted, per campaign and impression frequency."""
    impression_flags = events.filter(is_impression()).select(
        *_CAMPAIGN_USER_KEYS, lit(True).alias("seen")
    )
    conversion_flags = conversions.select(
        *_CAMPAIGN_USER_KEYS, lit(True).alias("bought")
    )
    frequency = least("impressions", lit(MAX_FREQUENCY_BUCKET)).cast("int")
    return (
        union_by_name([impression_flags, conversion_flags])
        .filter(all_not_null(*_CAMPAIGN_USER_KEYS))
        .groupBy(*_CAMPAIGN_USER_KEYS)
        .agg(count("seen").alias("impressions"), F.max("bought").alias("bought"))
        .filter(col("impressions") > 0)
        .groupBy("campaign_id", frequency.alias("frequency"))
        .agg(
            count("*").alias("users"),
            F.sum("impressions").alias("impressions"),
            count("bought").alias("converted_users"),
        )
        .withColumn(
            "campaign_reach", F.sum("users").over(Window.partitionBy("campaign_id"))
        )
    )
