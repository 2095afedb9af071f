"""Channel attribution by removal effect in a first-order Markov chain of user paths.

A user's touches are split at each conversion into converting paths; touches after the last
conversion form a non-converting path. Transition counts over all paths give a sparse matrix with
one row and column per channel, which Spark inverts blockwise to support any number of channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    struct,
    try_divide,
    when,
)

from tallyhouse.attribution import journeys
from tallyhouse.functions.columns import coalesce_zero, all_not_null
from tallyhouse.models.intermediate import with_channel
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.matrices import invert_matrix
from tallyhouse.operators.running import with_row_number, with_running_aggregates
from tallyhouse.sources.workspace import materialize

# Reserved state indices. Channel states are numbered after these.
_START, _CONVERTED = 0, 1

_EPSILON = 1e-12


def compute_removal_effects(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute each channel's removal effect: the share of conversions lost if paths ended there.

    `attributed_paths` allocates the converting paths in proportion to the removal effects. Both
    columns are null if there are no converting paths.
    """
    transition_counts = materialize(transitions(events, conversions, campaigns))
    entry_counts = transition_counts.groupBy(col("target").alias("channel")).agg(
        F.sum("steps").alias("entered")
    )
    indexed_channels = with_row_number(
        entry_counts.filter(all_not_null("channel")),
        [],
        order_by=["channel"],
        rank="state",
    )
    channels = materialize(
        indexed_channels.withColumn("state", col("state") + _CONVERTED)
    )
    num_states = channels.count() + 2
    expected_visits = invert_matrix(
        _build_identity_minus_transitions(transition_counts, channels, num_states),
        num_states,
    )

    effects = materialize(
        channels.join(_compute_effects_from_visits(expected_visits), "state")
    )
    converting_paths = entry_counts.filter(isnull("channel")).select("entered").scalar()
    share = try_divide("removal_effect", effects.agg(F.sum("removal_effect")).scalar())
    attributed_paths = (converting_paths * share).alias("attributed_paths")
    return effects.select("channel", "removal_effect", attributed_paths)


def transitions(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Count the transitions (`steps`) from each `source` channel to each `target` channel.

    A null source marks the start of a path and a null target marks a conversion. Non-converting
    paths need no terminal transition: they are implied by a channel's entries minus its exits.
    """
    touches = with_channel(journeys.select_touches(events), campaigns, "event_id")
    channel_touches = touches.filter(all_not_null("channel")).select(
        "user_id", "timestamp", "event_id", "channel"
    )
    timeline = union_by_name(
        [
            channel_touches,
            journeys.filter_attributable_conversions(conversions).drop("revenue"),
        ]
    )
    # Nulls sort first, so a touch precedes a conversion with the same timestamp.
    sort_keys = ["timestamp", "conversion_id", "event_id"]
    with_previous = with_running_aggregates(
        materialize(timeline),
        ["user_id"],
        order_by=sort_keys,
        measures={"previous": (F.max, struct(*sort_keys, "channel"))},
        include_current=False,
    )
    return (
        with_previous.selectExpr("previous.channel AS source", "channel AS target")
        .filter("source IS NOT NULL OR target IS NOT NULL")
        .groupBy("source", "target")
        .agg(count("*").alias("steps"))
    )


def _build_identity_minus_transitions(
    transition_counts: DataFrame, channels: DataFrame, num_states: int
) -> DataFrame:
    """Build I - P, whose inverse (the fundamental matrix) holds expected visits between states."""
    total_paths = (
        transition_counts.filter(isnull("source")).agg(F.sum("steps")).scalar()
    )
    sources = channels.selectExpr("channel AS source", "state AS row", "entered")
    negated_probabilities = (
        transition_counts.join(sources, "source", "left")
        .join(
            channels.selectExpr("channel AS target", "state AS column"),
            "target",
            "left",
        )
        .select(
            "row",
            "column",
            (-col("steps") / coalesce("entered", total_paths)).alias("value"),
        )
        .fillna({"row": _START, "column": _CONVERTED})
    )
    return negated_probabilities.union(
        transition_counts.sparkSession.range(num_states).selectExpr("id", "id", "1D")
    )


def _compute_effects_from_visits(expected_visits: DataFrame) -> DataFrame:
    """Derive all removal effects from the fundamental matrix, so only one inversion is needed.

    Removing a channel loses the probability of ever reaching it times the probability of
    converting from it. Both can be derived from the expected visit counts.
    """
    row, column = col("row"), col("column")
    masks = (row == _START, row == column, column == _CONVERTED)
    visits_from_start, visits_from_self, conversion_prob = (
        coalesce_zero(F.max(when(mask, col("value")))) for mask in masks
    )
    baseline_prob = expected_visits.filter(masks[0] & masks[2]).select("value").scalar()
    effect = try_divide("lost", baseline_prob)
    return (
        expected_visits.filter(masks[0] | masks[1] | masks[2])
        .groupBy(greatest(row, column).alias("state"))
        .agg((visits_from_start / visits_from_self * conversion_prob).alias("lost"))
        .withColumn("removal_effect", when(effect < _EPSILON, 0).otherwise(effect))
    )
