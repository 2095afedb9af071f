"""Assisted conversions and conversion paths by channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.attribution import journeys
from tallyhouse.functions.columns import coalesce_false, all_not_null
from tallyhouse.functions.events import is_click
from tallyhouse.functions.money import from_cents, sum_cents
from tallyhouse.functions.ratios import safe_divide, integer_divide
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.nested import ordered_array
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources.workspace import materialize

DIRECT_PATH = "direct"
PATH_SEPARATOR = " > "

_STEPS_PER_PAGE = 256


def count_assists(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Aggregate closed and assisted conversions and their revenue per channel.

    The last touch's channel closes the conversion, and every other channel in the journey gets
    one assist. A view-through conversion has no clicks in its journey.
    """
    touches, journey_conversions = journeys.find_journeys(
        events, conversions, campaigns
    )
    journey_channels = journeys.join_distinct_touch_values(
        touches, journey_conversions, "channel"
    ).select("channel", "revenue")
    is_closing = all_not_null("has_click")
    closed_count = count_if(is_closing)
    closed_cents = sum_cents(when(is_closing, col("revenue")))
    assisted_count = count_if(~is_closing) - closed_count
    assisted_cents = sum_cents(when(~is_closing, col("revenue"))) - closed_cents
    return (
        union_by_name(
            [journey_channels, _get_closing_touches(touches, journey_conversions)]
        )
        .groupBy("channel")
        .agg(
            closed_count.alias("closed_conversions"),
            from_cents(closed_cents).alias("closed_revenue"),
            count_if(~col("has_click")).alias("view_through_conversions"),
            assisted_count.alias("assisted_conversions"),
            from_cents(assisted_cents).alias("assisted_revenue"),
            safe_divide(assisted_count, closed_count).alias("assist_ratio"),
        )
    )


def _get_closing_touches(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the last-touch `channel`, `revenue` and `has_click` flag of each non-empty journey."""
    timeline = with_running_aggregates(
        union_by_name([touches, journeys.filter_attributable_conversions(conversions)]),
        ["user_id"],
        order_by=["timestamp", asc_nulls_first("conversion_id"), "event_id"],
        measures={
            "last": (F.max, when(all_not_null("event_id"), _sortable_channel_struct())),
            "clicked_at": (F.max, when(is_click(), col("timestamp"))),
        },
    )
    window_start = journeys.window_start()
    return timeline.filter(
        all_not_null("conversion_id") & (col("last.timestamp") >= window_start)
    ).select(
        "last.channel",
        "revenue",
        coalesce_false(col("clicked_at") >= window_start).alias("has_click"),
    )


def aggregate_conversion_paths(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Aggregate conversions, revenue and average touch count per channel path.

    A user's consecutive touches on the same channel collapse into one *step*. Journeys are
    computed as step ranges before the path strings are built, so the cost scales with path length
    rather than touch count.
    """
    journey_data = journeys.find_journeys(events, conversions, campaigns)
    flagged_touches = materialize(_flag_step_starts(journey_data.touches))
    counters = {"step": col("is_new_step")}
    touches, ranges = journeys.index_journeys(
        flagged_touches, journey_data.conversions, counters
    )

    touch_count = col("position_last") - col("position_before")
    aggregates = [
        count("*").alias("conversions"),
        sum_cents("revenue").alias("cents"),
        F.sum(touch_count).alias("touches"),
    ]
    direct_totals = (
        ranges.filter(touch_count == 0)
        .groupBy(lit(DIRECT_PATH).alias("path"))
        .agg(*aggregates)
    )
    spans = (
        ranges.filter(touch_count > 0)
        .groupBy("user_id", "position_before", "step_before", "step_last")
        .agg(*aggregates)
    )
    return (
        union_by_name([direct_totals, _with_path(spans, touches)])
        .groupBy("path")
        .agg(
            F.sum("conversions").alias("conversions"),
            from_cents(F.sum("cents")).alias("revenue"),
            safe_divide(F.sum("touches"), F.sum("conversions")).alias("avg_touches"),
        )
    )


def _flag_step_starts(touches: DataFrame) -> DataFrame:
    """Add `is_new_step`, true when the channel differs from that of the user's previous touch."""
    with_previous = with_running_aggregates(
        touches.select("user_id", "timestamp", "event_id", "channel"),
        ["user_id"],
        order_by=["timestamp", "event_id"],
        measures={"previous": (F.max, _sortable_channel_struct())},
        include_current=False,
    )
    is_new_step = ~col("channel").eqNullSafe(col("previous.channel"))
    return with_previous.withColumn("is_new_step", is_new_step).drop("previous")


def _with_path(spans: DataFrame, touches: DataFrame) -> DataFrame:
    """Add each span's `path`, splitting each user's steps into pages to bound the array size."""

    def page_index(step_column: str) -> Column:
        return integer_divide(step_column, lit(_STEPS_PER_PAGE))

    def is_in_span(step: Column) -> Column:
        return (step.ends_at > col("position_before")) & (step.step <= col("step_last"))

    pages = (
        touches.groupBy("user_id", "step", "channel")
        .agg(F.max("position").alias("ends_at"))
        .groupBy("user_id", page_index("step").alias("page"))
        .agg(
            sort_array(collect_list(struct("step", "ends_at", "channel"))).alias(
                "steps"
            )
        )
    )
    span_pages = spans.withColumn(
        "page", explode(sequence(page_index("step_before"), page_index("step_last")))
    )
    path_segments = ordered_array(array_join("channels", PATH_SEPARATOR), ["page"])
    return (
        skew_join(
            span_pages,
            pages,
            ["user_id", "page"],
            spread_by=["position_before", "step_last"],
        )
        .withColumn("channels", F.filter("steps", is_in_span)["channel"])
        .filter(size("channels") > 0)
        .groupBy(*spans.columns)
        .agg(array_join(path_segments, PATH_SEPARATOR).alias("path"))
    )


def _sortable_channel_struct() -> Column:
    """Wrap a touch's channel in a struct that sorts by timestamp and then event ID."""
    return struct("timestamp", "event_id", "channel")
