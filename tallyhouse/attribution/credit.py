"""Rule-based attribution models that split conversion revenue across a journey's campaigns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    create_map,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.attribution import journeys
from tallyhouse.attribution.journeys import LOOKBACK
from tallyhouse.functions.columns import named, coalesce_zero, all_not_null
from tallyhouse.functions.events import is_click
from tallyhouse.functions.ids import unpack_id, with_packed_ids
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.functions.times import micros_between, time_bucket_start
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.ranges import sum_covering_ranges
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources.workspace import materialize

HALF_LIFE = timedelta(days=7)

# Position-based model: the first and last touch each get END_SHARE; the rest split MIDDLE_SHARE.
END_SHARE, MIDDLE_SHARE = 0.4, 0.2

_CREDIT_COLUMNS = (
    "first_touch_revenue",
    "last_touch_revenue",
    "linear_revenue",
    "position_revenue",
    "linear_conversions",
)


def last_click(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return each conversion with its journey's last click and the campaign recorded at checkout."""
    attributed = as_of_join(
        conversions.select(
            "conversion_id", "user_id", "timestamp", "campaign_id", "revenue"
        ),
        journeys.select_touches(events).filter(is_click()).drop("event_type"),
        ["user_id"],
        at=col("timestamp"),
        candidate_time="timestamp",
        name="click",
        within=LOOKBACK,
    )
    return attributed.selectExpr(
        "conversion_id",
        "campaign_id AS recorded_campaign_id",
        "revenue",
        "click.event_id AS click_event_id",
        "click.campaign_id AS click_campaign_id",
        "click.timestamp AS clicked_at",
    )


def attribute_multi_touch(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch, linear and position-based revenue per campaign.

    Conversions with no touches are attributed to a null campaign.
    """
    touches, ranges = journeys.index_journeys(
        *journeys.find_journeys(events, conversions)
    )
    has_touches = col("position_last") > col("position_before")
    credit_ranges = _build_credit_ranges(ranges.filter(has_touches))
    touch_credits = sum_covering_ranges(
        touches, credit_ranges, "user_id", "position", _CREDIT_COLUMNS
    )
    full_credit = dict.fromkeys(_CREDIT_COLUMNS, coalesce_zero("revenue")) | {
        "linear_conversions": lit(1.0)
    }
    return (
        union_by_name(
            [touch_credits, ranges.filter(~has_touches).select(*named(full_credit))]
        )
        .groupBy("campaign_id")
        .agg(*(F.sum(name).alias(name) for name in _CREDIT_COLUMNS))
    )


def _build_credit_ranges(ranges: DataFrame) -> DataFrame:
    """Expand each conversion into position ranges (`start` to `end`) with the credit per touch."""
    first = col("position_before") + 1
    last = col("position_last")
    touch_count = last - first + 1
    revenue = coalesce_zero("revenue")
    endpoint_revenue = revenue * when(touch_count > 2, END_SHARE).otherwise(0.5)

    def credit_range(start: Column, end: Column, **amounts: Column) -> Column:
        zero_credit = dict.fromkeys(_CREDIT_COLUMNS, lit(0.0))
        return struct(
            start.alias("start"), end.alias("end"), *named(zero_credit | amounts)
        )

    credit_ranges = array(
        credit_range(
            first, first, first_touch_revenue=revenue, position_revenue=endpoint_revenue
        ),
        credit_range(
            last, last, last_touch_revenue=revenue, position_revenue=endpoint_revenue
        ),
        credit_range(
            first + 1,
            last - 1,
            position_revenue=safe_divide(revenue * MIDDLE_SHARE, touch_count - 2),
        ),
        credit_range(
            first,
            last,
            linear_revenue=revenue / touch_count,
            linear_conversions=1 / touch_count,
        ),
    )
    return ranges.select("user_id", inline(credit_ranges))


def attribute_time_decay(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute time-decay credit per conversion and campaign, using a 7-day half-life."""
    # Shrink the long IDs. Event IDs only salt skewed keys, so a hash is enough, and conversions
    # get a numeric surrogate key.
    packed_events = with_packed_ids(events, "user_id", "campaign_id")
    packed_events = packed_events.withColumn("event_id", F.hash("event_id"))
    id_columns = {
        "given_id": col("conversion_id"),
        "conversion_id": monotonically_increasing_id(),
    }
    keyed_conversions = materialize(
        with_packed_ids(
            journeys.filter_attributable_conversions(conversions), "user_id"
        ).withColumns(id_columns)
    )
    touches, journey_conversions = journeys.find_journeys(
        packed_events, keyed_conversions
    )
    conversion_campaigns = materialize(
        journeys.join_distinct_touch_values(
            touches, journey_conversions, "campaign_id"
        ).drop("revenue")
    )
    weights = materialize(_sum_decayed_weights(conversion_campaigns, touches))
    totals = weights.groupBy("conversion_id").agg(F.sum("weight").alias("total"))
    totals = totals.join(
        keyed_conversions.select(*id_columns, "revenue"), "conversion_id"
    )
    credit = col("weight") / col("total")
    return skew_join(weights, totals, "conversion_id", spread_by="campaign_id").select(
        col("given_id").alias("conversion_id"),
        unpack_id("campaign_id").alias("campaign_id"),
        "touches",
        credit.alias("credit"),
        (credit * col("revenue")).alias("credited_revenue"),
    )


def _sum_decayed_weights(
    conversion_campaigns: DataFrame, touches: DataFrame
) -> DataFrame:
    """Count touches and sum their decayed `weight` per conversion and campaign.

    A lookback window spans the head of one time block and the tail of the previous one. Running
    sums per user and campaign go forward over heads and backward over tails, and each conversion
    looks up both. Weights are relative to the start of the conversion's block; this constant
    factor cancels out when they are normalized.
    """
    block = journeys.block()

    def explode_head_and_tail(head: Column, tail: Column, name: str) -> Column:
        return explode(create_map(lit(False), head, lit(True), tail)).alias(
            "is_tail", name
        )

    offset = micros_between(time_bucket_start("block", LOOKBACK), "at")
    weighted_touches = touches.select(
        "user_id",
        "campaign_id",
        "event_id",
        col("timestamp").alias("at"),
        explode_head_and_tail(block, block + 1, "block"),
    ).withColumn("weight", F.pow(2.0, offset / (HALF_LIFE / timedelta.resolution)))
    window_bounds = conversion_campaigns.withColumn("block", block).select(
        "*", explode_head_and_tail(col("timestamp"), journeys.window_start(), "at")
    )
    sort_key = when(col("is_tail"), -offset).otherwise(offset)
    running_sums = with_running_aggregates(
        union_by_name([weighted_touches, window_bounds]).withColumn("along", sort_key),
        ["user_id", "campaign_id", "block", "is_tail"],
        order_by=["along", asc_nulls_first("conversion_id"), "event_id"],
        measures={
            "touches": (F.sum, when(all_not_null("weight"), 1)),
            "weight": (F.sum, col("weight")),
        },
    )
    return (
        running_sums.filter(all_not_null("conversion_id", "weight"))
        .groupBy("conversion_id", "campaign_id")
        .agg(F.sum("touches").alias("touches"), F.sum("weight").alias("weight"))
    )
