"""Media mix model: estimate the revenue driven by each channel's clicks from daily totals.

The model needs no link between ads and buyers, so it also captures effects that tracking misses.
Spark aggregates the activity to one row per date, which keeps the regression input small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, unix_date, when

from tallyhouse.datasets import CHANNELS
from tallyhouse.functions.columns import coalesce_zero, all_not_null
from tallyhouse.functions.events import is_click
from tallyhouse.functions.money import from_cents, sum_cents
from tallyhouse.functions.times import as_date
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.workspace import create_small_dataframe

BASELINE = "baseline"

# Fraction of a day's click adstock that carries over to the next day.
ADSTOCK_DECAY = 0.5
RIDGE_PENALTY = 1.0


def fit_media_mix(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Fit a ridge regression of daily revenue on each channel's click adstock, plus a baseline.

    A term's `coefficient` is revenue per unit of adstock, or per day for the baseline.
    Contributions sum to the revenue from the first to the last date with an ad event.
    """
    daily_totals = aggregate_daily_totals(events, conversions, campaigns).collect()
    schema = "term string, coefficient double, contribution double"
    return create_small_dataframe(
        events.sparkSession, _fit_ridge_regression(daily_totals), schema
    )


def aggregate_daily_totals(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return `has_ads`, `revenue` and a `clicks` array in `CHANNELS` order for each epoch `day`."""
    day = unix_date(as_date("timestamp")).alias("day")
    campaign_clicks = (
        events.groupBy("campaign_id", day)
        .agg(count_if(is_click()).alias("clicks"))
        .join(campaigns.select("campaign_id", "channel"), "campaign_id", "left")
    )
    channel_clicks = (
        when(col("channel") == channel, col("clicks")) for channel in CHANNELS
    )
    return (
        union_by_name([campaign_clicks, conversions.select(day, "revenue")])
        .filter(all_not_null("day"))
        .groupBy("day")
        .agg(
            (count("clicks") > 0).alias("has_ads"),
            from_cents(sum_cents("revenue")).alias("revenue"),
            array(*(coalesce_zero(F.sum(clicks)) for clicks in channel_clicks)).alias(
                "clicks"
            ),
        )
    )


def _fit_ridge_regression(daily_totals: Sequence[Row]) -> list[tuple]:
    ad_days = [row.day for row in daily_totals if row.has_ads]
    if not ad_days:
        return []
    day_range = range(min(ad_days), max(ad_days) + 1)
    revenue = np.zeros(len(day_range))
    adstock = np.zeros((len(day_range), len(CHANNELS)))
    for row in daily_totals:
        if row.day in day_range:
            revenue[day_range.index(row.day)], adstock[day_range.index(row.day)] = (
                row.revenue,
                row.clicks,
            )
    for i in range(1, len(day_range)):
        adstock[i] += ADSTOCK_DECAY * adstock[i - 1]

    # Centring leaves the baseline unpenalized. The penalty is added as one extra row per channel.
    design = np.vstack(
        [adstock - adstock.mean(axis=0), RIDGE_PENALTY**0.5 * np.eye(len(CHANNELS))]
    )
    target = np.concatenate([revenue - revenue.mean(), np.zeros(len(CHANNELS))])
    coefficients = np.linalg.lstsq(design, target, rcond=None)[0]
    contributions = coefficients * adstock.sum(axis=0)
    baseline_revenue = float(revenue.sum() - contributions.sum())
    channel_terms = zip(CHANNELS, coefficients.tolist(), contributions.tolist())
    return [
        (BASELINE, baseline_revenue / len(day_range), baseline_revenue),
        *channel_terms,
    ]
