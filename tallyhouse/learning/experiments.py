"""Incremental campaign lift measured by holdout tests.

A test withholds a campaign's ads from a control group of users it would have reached. Both groups
are observed for the same duration from each user's entry, counting all conversions regardless of
the campaign recorded at checkout. The analysis is intention-to-treat: users stay in their assigned
group regardless of the ads they saw, which preserves randomisation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    sqrt,
    stack,
    var_samp,
    when,
)

from tallyhouse.attribution.journeys import filter_attributable_conversions
from tallyhouse.functions.columns import coalesce_zero, all_not_null
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources.workspace import materialize

FOLLOW_UP_WINDOW = timedelta(days=14)


def compute_holdout_lift(
    assignments: DataFrame,
    conversions: DataFrame,
    follow_up: timedelta = FOLLOW_UP_WINDOW,
) -> DataFrame:
    """Estimate each tested campaign's incremental conversions relative to its control group.

    Assignments are deduplicated to the earliest complete entry per user and test, preferring the
    holdout on ties. `lift` is incremental divided by expected conversions, and `standard_error`
    applies to the incremental conversions. Estimates are null if either group is empty, and the
    standard error is also null if either has only one user.
    """
    valid_assignments = assignments.filter(
        all_not_null("user_id", "held_out", "entered_at")
    )
    entries = top_n_per_key(
        valid_assignments, ["campaign_id", "user_id"], ["entered_at", desc("held_out")]
    )

    def agg_group(held_out: bool, agg_func=F.sum) -> Column:
        return agg_func(when(col("held_out") == held_out, col("conversions")))

    treatment_size = agg_group(False, count)
    expected = treatment_size * agg_group(True, avg)
    treatment_mean_var, control_mean_var = (
        safe_divide(agg_group(g, var_samp), agg_group(g, count)) for g in (False, True)
    )
    return (
        _with_conversions(entries, conversions, follow_up)
        .groupBy("campaign_id")
        .agg(
            treatment_size.alias("shown_users"),
            agg_group(True, count).alias("held_out_users"),
            coalesce_zero(agg_group(False)).alias("shown_conversions"),
            coalesce_zero(agg_group(True)).alias("held_out_conversions"),
            (agg_group(False) - expected).alias("incremental_conversions"),
            (treatment_size * sqrt(treatment_mean_var + control_mean_var)).alias(
                "standard_error"
            ),
            safe_divide(agg_group(False) - expected, expected).alias("lift"),
        )
    )


def _with_conversions(
    entries: DataFrame, conversions: DataFrame, follow_up: timedelta
) -> DataFrame:
    """Count the conversions in each entry's follow-up window.

    Subtracting the user's running count at the start from that at the end avoids a range join.
    """
    start = col("entered_at")
    bounds = stack(lit(2), lit(-1), start, lit(1), start + lit(follow_up))
    boundary_rows = entries.select(
        "campaign_id", "user_id", "held_out", bounds.alias("sign", "timestamp")
    )
    conversion_rows = filter_attributable_conversions(conversions).select(
        "user_id", "timestamp", "conversion_id"
    )
    # Nulls sort first, so the window start is inclusive and the end is exclusive.
    running_counts = with_running_aggregates(
        materialize(union_by_name([boundary_rows, conversion_rows])),
        ["user_id"],
        order_by=["timestamp", "conversion_id", "campaign_id"],
        measures={"so_far": (F.sum, all_not_null("conversion_id").cast("long"))},
    )
    return (
        running_counts.filter(all_not_null("sign"))
        .groupBy("campaign_id", "user_id", "held_out")
        .agg(F.sum(col("sign") * col("so_far")).alias("conversions"))
    )
