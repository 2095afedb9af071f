"""Channel attribution by Shapley value, based on the conversion rate of each channel coalition."""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    getbit,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.attribution import journeys
from tallyhouse.datasets import CHANNELS
from tallyhouse.functions.columns import coalesce_zero, all_not_null
from tallyhouse.functions.times import month_of
from tallyhouse.operators.joins import skew_join, union_by_name


def compute_shapley_values(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return one row per channel in `CHANNELS` with its average marginal contribution.

    A *unit* is a user-month with touches on these channels. It converts if the user has a
    conversion in that month, at or after the unit's first touch. The worth of a coalition (a set
    of channels) is the conversion rate of the units exposed to exactly that set.
    """
    num_channels = len(CHANNELS)
    # By coalition size: the fraction of permutations in which exactly that coalition precedes a channel.
    shapley_weights = lit(
        [
            1 / (num_channels * comb(num_channels - 1, size))
            for size in range(num_channels)
        ]
    )
    coalition_size = bit_count("channels")

    def aggregate_channel(bit_index: int, channel: str) -> Column:
        is_member = getbit("channels", lit(bit_index)) == 1
        weight = when(is_member, get(shapley_weights, coalition_size - 1)).otherwise(
            -get(shapley_weights, coalition_size)
        )
        return struct(
            lit(channel).alias("channel"),
            coalesce_zero(F.sum(when(is_member, col("units")))).alias("exposed_units"),
            coalesce_zero(F.sum(weight * col("worth"))).alias("shapley_value"),
        )

    results = array(
        *(
            aggregate_channel(bit_index, channel)
            for bit_index, channel in enumerate(CHANNELS)
        )
    )
    coalitions = _aggregate_coalitions(events, conversions, campaigns)
    return coalitions.agg(results.alias("results")).select(inline("results"))


def _aggregate_coalitions(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute `units` and `worth` for each observed coalition, keyed by the `channels` bitmask."""
    channel_bit = coalesce(
        *(
            when(col("channel") == name, 1 << bit_index)
            for bit_index, name in enumerate(CHANNELS)
        )
    )
    campaign_bits = campaigns.select("campaign_id", channel_bit.alias("bit")).filter(
        all_not_null("bit")
    )
    exposures = skew_join(
        journeys.select_touches(events),
        campaign_bits,
        "campaign_id",
        spread_by="event_id",
        how="inner",
    )
    first_touch_at = F.min(when(all_not_null("bit"), col("timestamp")))
    last_conversion_at = F.max(when(all_not_null("conversion_id"), col("timestamp")))
    return (
        union_by_name(
            [exposures, journeys.filter_attributable_conversions(conversions)]
        )
        .groupBy("user_id", month_of("timestamp"))
        .agg(
            bit_or("bit").alias("channels"),
            (last_conversion_at >= first_touch_at).alias("converts"),
        )
        .filter(all_not_null("channels"))
        .groupBy("channels")
        .agg(
            count("*").alias("units"),
            (count_if("converts") / count("*")).alias("worth"),
        )
    )
