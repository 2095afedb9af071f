"""Tests for attribution: lookback window boundaries, long journeys and brute-force comparisons."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.attribution import credit, markov, paths, queries
from tallyhouse.datasets import AD_EVENTS, CAMPAIGNS, CONVERSIONS
from tests.support import assert_rows, at, make_dataframe, run_reference_sql

CONVERSION_TIME = at("2024-03-15 12:00")
ONE_MICROSECOND = timedelta(microseconds=1)


def make_journey(
    spark: SparkSession, clicks: list[tuple[str, timedelta]]
) -> tuple[DataFrame, DataFrame]:
    """Build clicks from (campaign, time before conversion) pairs, and one conversion worth 100."""
    events = [
        (f"e{n:05d}", "u", campaign, "click", CONVERSION_TIME - age, None)
        for n, (campaign, age) in enumerate(clicks)
    ]
    conversion = ("v", "u", "p", "recorded", CONVERSION_TIME, 100.0)
    return make_dataframe(spark, AD_EVENTS, events), make_dataframe(
        spark, CONVERSIONS, [conversion]
    )


def channels(spark: SparkSession, *names: str) -> DataFrame:
    return make_dataframe(
        spark, CAMPAIGNS, [(name, None, name, None, None) for name in names]
    )


BOUNDARY_CLICKS = [
    ("too early", timedelta(days=30) + ONE_MICROSECOND),
    ("first", timedelta(days=30)),
    ("middle", timedelta(days=7)),
    ("middle", timedelta(0)),
    ("last", timedelta(0)),
    ("too late", -ONE_MICROSECOND),
]


def test_lookback_window_bounds_are_inclusive(spark):
    assert_rows(
        credit.attribute_multi_touch(*make_journey(spark, BOUNDARY_CLICKS)),
        [
            ("first", 100.0, 0.0, 25.0, 40.0, 0.25),
            ("middle", 0.0, 0.0, 50.0, 20.0, 0.5),
            ("last", 0.0, 100.0, 25.0, 40.0, 0.25),
        ],
    )


def test_time_decay_half_life_is_one_week(spark):
    weights = {"first": 0.5 ** (30 / 7), "middle": 1.5, "last": 1.0}
    assert_rows(
        credit.attribute_time_decay(*make_journey(spark, BOUNDARY_CLICKS)).select(
            "campaign_id", "credit"
        ),
        [(name, weight / sum(weights.values())) for name, weight in weights.items()],
    )


def test_long_conversion_path_is_not_truncated(at_scale):
    campaigns = [("a", "a", "", "b")[n % 4] for n in range(1_200)]
    clicks = [
        (name, timedelta(minutes=len(campaigns) - n))
        for n, name in enumerate(campaigns)
    ]
    result_df = paths.aggregate_conversion_paths(
        *make_journey(at_scale, clicks), channels(at_scale, "a", "")
    )
    assert_rows(result_df, [(" > ".join(["a", "", "unknown"] * 300), 1, 100.0, 1200.0)])


def test_skewed_user_does_not_cause_join_explosion(spark):
    """Joining these conversions to their touches would produce five billion rows."""
    base_df = spark.range(100_000).selectExpr(
        "string(id) AS id",
        "'u' AS user_id",
        "'c' AS campaign_id",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND AS timestamp",
    )
    events_df = base_df.withColumns(
        {"event_id": col("id"), "event_type": lit("impression")}
    )
    conversions_df = base_df.withColumns(
        {"conversion_id": col("id"), "revenue": lit(2.0)}
    )
    assert_rows(
        credit.attribute_multi_touch(events_df, conversions_df),
        [("c", *[200_000.0] * 4, 100_000.0)],
    )
    paths_df = paths.aggregate_conversion_paths(
        events_df, conversions_df, channels(spark, "c")
    )
    assert_rows(paths_df, [("c", 100_000, 200_000.0, 50_000.5)])


def test_removal_effects_match_brute_force_markov_chain(at_scale, awkward_dir):
    conversion_times = defaultdict(list)
    journeys = defaultdict(list)
    for conversion in (
        run_reference_sql("stg_conversions", awkward_dir)
        .sort_by("timestamp")
        .to_pylist()
    ):
        if conversion["timestamp"] is not None:
            conversion_times[conversion["user_id"]].append(conversion["timestamp"])
    touches = run_reference_sql("ad_touches", awkward_dir).drop_null().to_pylist()
    for touch in sorted(touches, key=lambda row: (row["touched_at"], row["event_id"])):
        user = touch["user_id"]
        journeys[user, bisect_left(conversion_times[user], touch["touched_at"])].append(
            touch["channel"]
        )
    transition_counts = Counter(
        transition
        for (user, conversion_index), journey in journeys.items()
        for transition in pairwise(
            [None, *journey, conversion_index < len(conversion_times[user])]
        )
    )
    outgoing_counts = Counter(source for source, _ in transition_counts.elements())

    def compute_conversion_probability(*removed_channels: str) -> float:
        probabilities = Counter()
        for _ in range(2_000):
            previous = probabilities
            probabilities = Counter({True: 1})
            for (source, target), count in transition_counts.items():
                if target not in removed_channels:
                    probabilities[source] += (
                        count / outgoing_counts[source] * previous[target]
                    )
        return probabilities[None]

    baseline = compute_conversion_probability()
    effects = {
        name: 1 - compute_conversion_probability(name) / baseline
        for name in outgoing_counts
        if name is not None
    }
    conversions_per_effect = sum(
        n for (_, target), n in transition_counts.items() if target is True
    ) / sum(effects.values())
    assert_rows(
        queries.markov_channel_attribution(at_scale, awkward_dir),
        [
            (name, effect, effect * conversions_per_effect)
            for name, effect in effects.items()
        ],
    )


def test_removal_effects_are_null_if_no_path_converts(spark):
    result_df = markov.compute_removal_effects(
        *make_journey(spark, [("a", -ONE_MICROSECOND)]), channels(spark, "a")
    )
    assert_rows(result_df, [("a", None, None)])


def test_removal_effects_scale_to_many_channels(spark):
    """Each user clicks two adjacent channels in a ring, and every third user converts."""
    num_channels = 1_001
    names = [f"c{n:04d}" for n in range(num_channels)]
    events = [
        (
            f"e{n}-{offset}",
            f"u{n}",
            names[(n + offset) % num_channels],
            "click",
            CONVERSION_TIME + offset * ONE_MICROSECOND,
            None,
        )
        for n in range(num_channels)
        for offset in (-1, 0)
    ]
    conversions = [
        (f"v{n}", f"u{n}", None, None, CONVERSION_TIME, 1.0)
        for n in range(0, num_channels, 3)
    ]

    # Half of a channel's transitions go to the next channel; the rest convert or drop off.
    conversion_probs = sum(
        0.5 ** (k + 1) * np.roll(np.arange(num_channels) % 3 == 0, -k)
        for k in range(60)
    )
    effects = 2 * conversion_probs / conversion_probs.sum()
    input_dfs = make_dataframe(spark, AD_EVENTS, events), make_dataframe(
        spark, CONVERSIONS, conversions
    )
    result_df = markov.compute_removal_effects(*input_dfs, channels(spark, *names))
    assert_rows(
        result_df,
        zip(names, effects.tolist(), (effects * len(conversions) / 2).tolist()),
    )
