"""Click probability prediction for impressions.

A logistic regression models the effects of channel, segment and platform. Campaign and user ids
have too high a cardinality for a single coefficient vector, so their log-odds corrections are
stored in tables and shrunk towards zero for ids with little history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, lit, log, when

from tallyhouse.functions.columns import coalesce_false, coalesce_zero, all_not_null
from tallyhouse.functions.events import is_click, is_impression
from tallyhouse.functions.ids import unpack_id, with_packed_ids
from tallyhouse.functions.times import as_date
from tallyhouse.learning.classifier import fit_classifier, with_probability
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.sources.workspace import materialize

MAX_CLICK_DELAY = timedelta(minutes=2)
FEATURES = ["channel", "segment", "platform"]

# Prior standard deviation of the per-campaign and per-user log-odds corrections.
CORRECTION_PRIOR_STDDEV = 0.3

_CAMPAIGN_USER_KEYS = ("campaign_id", "user_id")
_ID_COLUMNS = ("event_id", *_CAMPAIGN_USER_KEYS)


def predict_click_probabilities(
    events: DataFrame, campaigns: DataFrame, users: DataFrame, cutoff: date
) -> DataFrame:
    """Train only on events before `cutoff` and score the impressions on or after it."""
    examples = impressions = materialize(_with_next_click(events, cutoff))
    feature_sources = {
        "campaign_id": (campaigns, "channel"),
        "user_id": (users, "segment"),
    }
    for key, (dimension, feature) in feature_sources.items():
        lookup = materialize(with_packed_ids(dimension.select(key, feature), key))
        examples = skew_join(
            examples, lookup, key, spread_by="id_hash", census=impressions
        )
    examples = materialize(examples)
    clicked_before_cutoff = coalesce_false(col("clicked_on") < cutoff)
    train_df = examples.filter(col("shown_on") < cutoff).withColumn(
        "clicked", clicked_before_cutoff
    )
    model = fit_classifier(train_df, FEATURES, "clicked")

    train_predictions = with_probability(train_df, model, "chance")
    test_df = examples.filter(col("shown_on") >= cutoff)
    scored = with_probability(test_df, model, "chance")
    odds_factor = lit(1.0)
    for key in _CAMPAIGN_USER_KEYS:
        corrections = materialize(_fit_log_odds_corrections(train_predictions, key))
        scored = skew_join(
            scored, corrections, key, spread_by="id_hash", census=test_df
        )
        odds_factor *= exp(coalesce_zero(f"{key}_correction"))
    click_weight = col("chance") * odds_factor
    no_click_weight = 1 - col("chance")
    return scored.select(
        unpack_id("event_id").alias("event_id"),
        all_not_null("clicked_on").alias("clicked"),
        (click_weight / (click_weight + no_click_weight)).alias("click_probability"),
    )


def _with_next_click(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each impression with the date of the next matching click within `MAX_CLICK_DELAY`.

    Clicks are matched on campaign and user. Only impressions to be scored keep their id; a compact
    `id_hash` is enough to salt hot keys. A Bloom filter lets almost all impressions skip the
    shuffle if the user never clicked on the campaign.
    """
    valid_events = events.filter(
        all_not_null(*_CAMPAIGN_USER_KEYS, "timestamp")
    ).withColumn("id_hash", F.hash("event_id"))
    scored_id = when(as_date("timestamp") >= cutoff, col("event_id")).alias("event_id")
    common_cols = ["id_hash", *_CAMPAIGN_USER_KEYS, "timestamp"]
    impressions = valid_events.filter(is_impression()).select(
        scored_id, *common_cols, "platform"
    )
    clicks = valid_events.filter(is_click()).select(*common_cols)
    key_expr = ", ".join(_CAMPAIGN_USER_KEYS)
    click_filter = BloomFilter.of(clicks, key_expr).stored()
    never_clicked = with_packed_ids(
        click_filter.failing(impressions, key_expr), *_ID_COLUMNS
    )
    joined = as_of_join(
        with_packed_ids(click_filter.passing(impressions, key_expr), *_ID_COLUMNS),
        with_packed_ids(clicks, *_CAMPAIGN_USER_KEYS),
        _CAMPAIGN_USER_KEYS,
        at=col("timestamp"),
        candidate_time="timestamp",
        name="click",
        forward=True,
        within=MAX_CLICK_DELAY,
    )
    date_cols = {
        "shown_on": as_date("timestamp"),
        "clicked_on": as_date("click.timestamp"),
    }
    return (
        union_by_name([joined, never_clicked])
        .withColumns(date_cols)
        .drop("timestamp", "click")
    )


def _fit_log_odds_corrections(predictions: DataFrame, key: str) -> DataFrame:
    """Return the log-odds difference between the smoothed and predicted click rates per key."""
    impression_count = count("*")
    expected_ctr = avg("chance")
    prior_weight = 1 / (CORRECTION_PRIOR_STDDEV**2 * expected_ctr * (1 - expected_ctr))
    smoothed_ctr = (count_if("clicked") + prior_weight * expected_ctr) / (
        impression_count + prior_weight
    )
    correction = log(smoothed_ctr / (1 - smoothed_ctr)) - log(
        expected_ctr / (1 - expected_ctr)
    )
    return predictions.groupBy(key).agg(correction.alias(f"{key}_correction"))
