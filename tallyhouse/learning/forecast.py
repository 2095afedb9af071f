"""Daily revenue forecast per channel: the recent mean times a day-of-week seasonal factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.models.intermediate import sum_daily_by_channel
from tallyhouse.operators.joins import union_by_name

HORIZON_DAYS = 28
LEVEL_DAYS = 28

# Day-of-week factors are estimated across all channels over this many days, then shrunk slightly
# towards 1, since part of any observed seasonality is noise.
SEASONALITY_DAYS = 112
SEASONALITY_WEIGHT = 0.8


def forecast_revenue(
    conversions: DataFrame,
    campaigns: DataFrame,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily revenue per channel from sales before `cutoff` and return it with actuals."""
    daily = sum_daily_by_channel(
        conversions, campaigns, to_cents("revenue"), "cents"
    ).select("channel", datediff("date", lit(cutoff)).alias("day"), "cents")
    day = col("day")
    day_offsets = explode(sequence(lit(-SEASONALITY_DAYS), lit(horizon - 1))).alias(
        "day"
    )
    channels_with_history = daily.filter(day < 0).select("channel").distinct()
    series = (
        union_by_name(
            [
                daily,
                channels_with_history.select(
                    "channel", day_offsets, lit(True).alias("is_wanted")
                ),
            ]
        )
        .groupBy("channel", "day")
        .agg(
            coalesce_zero(F.sum("cents")).alias("cents"),
            F.max("is_wanted").alias("is_wanted"),
        )
        .filter("is_wanted")
    )

    def trailing_mean(lookback_days: int, *partition_by: Column | str) -> Column:
        recent_cents = when(day.between(-lookback_days, -1), col("cents"))
        return greatest(
            avg(recent_cents).over(Window.partitionBy(*partition_by)), lit(0)
        )

    seasonal_index = safe_divide(
        trailing_mean(SEASONALITY_DAYS, pmod(day, lit(7))),
        trailing_mean(SEASONALITY_DAYS),
    )
    seasonal_factor = 1 + SEASONALITY_WEIGHT * coalesce_zero(seasonal_index - 1)
    return (
        series.withColumn(
            "forecast", trailing_mean(LEVEL_DAYS, "channel") * seasonal_factor
        )
        .filter(day >= 0)
        .select(
            "channel",
            date_add(lit(cutoff), day).alias("date"),
            from_cents("cents").alias("actual_revenue"),
            from_cents("forecast").alias("forecast_revenue"),
        )
    )
