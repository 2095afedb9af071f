"""Customer reports: segment response, signup cohort revenue and RFM scoring."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from tallyhouse.functions.columns import sum_columns, all_not_null
from tallyhouse.functions.events import count_touches
from tallyhouse.functions.money import from_cents, sum_cents, to_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.functions.times import calendar_months_between, as_date, month_of
from tallyhouse.models.intermediate import with_channel
from tallyhouse.models.measures import click_through_rate, conversion_rate
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.workspace import materialize

MAX_RFM_SCORE = 5


def compute_segment_response(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute reach, clicks, buyers and revenue per customer segment and channel.

    Activity is pre-aggregated by user and channel before joining to `users`. This avoids join skew
    from highly active users and lets a plain count replace a distinct count.
    """
    activity = union_by_name(
        [
            events.selectExpr(
                "event_id AS id", "user_id", "campaign_id", "event_type", "1 AS ad"
            ),
            conversions.selectExpr(
                "conversion_id AS id", "user_id", "campaign_id", "revenue"
            ),
        ]
    )
    user_metrics = (
        with_channel(activity, campaigns, "id")
        .groupBy("user_id", "channel")
        .agg(
            count("ad").alias("events"),
            *count_touches(),
            count_if(col("ad").isNull()).alias("conversions"),
            sum_cents("revenue").alias("cents"),
        )
    )

    def count_users_with(measure: str) -> Column:
        return count_if(all_not_null("user_id") & (col(measure) > 0))

    return (
        user_metrics.join(users.select("user_id", "segment"), "user_id", "left")
        .groupBy("segment", "channel")
        .agg(
            count_users_with("events").alias("reached_users"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            count_users_with("conversions").alias("buyers"),
            F.sum("conversions").alias("conversions"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
        .withColumns(
            {"ctr": click_through_rate(), "conversion_rate": conversion_rate()}
        )
    )


def compute_cohort_revenue(users: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute buyers and revenue for each monthly signup cohort, by months since signup."""
    user_cohorts = users.filter(all_not_null("signup_date")).select(
        "user_id", month_of("signup_date").alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_users")
    )
    cohort_metrics = (
        conversions.filter(all_not_null("user_id", "timestamp"))
        .groupBy("user_id", month_of("timestamp").alias("month"))
        .agg(sum_cents("revenue").alias("cents"))
        .join(user_cohorts, "user_id")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(count("*").alias("buyers"), F.sum("cents").alias("cents"))
        .filter(col("months_since") >= 0)
    )
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_metrics.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_users",
        "buyers",
        from_cents("cents").alias("revenue"),
        safe_divide("buyers", "cohort_users").alias("buyer_share"),
        safe_divide(from_cents(cumulative_cents), "cohort_users").alias(
            "cumulative_revenue_per_user"
        ),
    )


def build_buyer_profiles(conversions: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's recency in days, conversion count and revenue before `as_of`."""
    return (
        conversions.filter(all_not_null("user_id") & (as_date("timestamp") < as_of))
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), as_date(F.max("timestamp"))).alias("recency_days"),
            count("*").alias("frequency"),
            from_cents(sum_cents("revenue")).alias("monetary"),
        )
    )


def compute_rfm_scores(conversions: DataFrame, as_of: date) -> DataFrame:
    """Return buyer profiles with a quintile score from 1 (worst) to 5 (best) per RFM measure.

    The score rises by 1 for each 20% of buyers with a strictly worse value, so ties score equally.
    This is equivalent to counting the quintile cutoffs a value exceeds, so twelve cutoffs are
    enough to score all buyers without ranking them.
    """
    profiles = materialize(build_buyer_profiles(conversions, as_of))
    rfm_measures = {
        "recency": -col("recency_days").cast("long"),
        "frequency": col("frequency"),
        "monetary": to_cents("monetary"),
    }
    unpivoted_df = union_by_name(
        profiles.select(lit(name).alias("measure"), expr.alias("merit"))
        for name, expr in rfm_measures.items()
    )
    probabilities = {
        f"cut_{n}": Fraction(n, MAX_RFM_SCORE) for n in range(1, MAX_RFM_SCORE)
    }
    quantiles = exact_quantiles(
        unpivoted_df, ["measure"], "merit", probabilities
    ).collect()
    cutoffs = {row.measure: [row[name] for name in probabilities] for row in quantiles}

    def score_measure(name: str) -> Column:
        return sum_columns(
            [
                lit(1),
                *(
                    (rfm_measures[name] > cutoff).cast("int")
                    for cutoff in cutoffs.get(name, ())
                ),
            ]
        )

    return profiles.withColumns(
        {f"{name}_score": score_measure(name) for name in rfm_measures}
    )
