"""Predict each user's probability of making a purchase in the next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    datediff,
    explode,
    expr,
    least,
    lit,
    log1p,
)

from tallyhouse.functions.columns import named, coalesce_false, all_not_null
from tallyhouse.functions.events import is_click, is_impression
from tallyhouse.functions.times import as_date
from tallyhouse.learning.classifier import fit_classifier, with_probability
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.workspace import materialize

# Lookback windows for the activity features, in days before the prediction month.
HISTORY_DAYS = (4, 30, 120)


def predict_purchase_probabilities(
    users: DataFrame, events: DataFrame, conversions: DataFrame, cutoff: date
) -> DataFrame:
    """Predict purchase probability in the month from `cutoff` for users who signed up before it.

    The model is trained on the preceding month, whose labels are known by the cutoff. The returned
    `bought` column is the actual outcome and is never used for training.
    """
    months = explode(array(add_months(lit(cutoff), -1), lit(cutoff))).alias("month")
    count_features = _log_activity_counts()
    day = as_date("timestamp").alias("day")
    activity = union_by_name(
        [
            events.select("user_id", day, "event_type"),
            conversions.select("user_id", day, lit(True).alias("is_sale")),
        ]
    )
    is_history = col("days_before").between(1, max(HISTORY_DAYS))
    is_outcome = expr("is_sale AND day >= month AND day < add_months(month, 1)")
    histories = (
        activity.select("*", months)
        .withColumn("days_before", datediff("month", "day"))
        .filter(all_not_null("user_id") & (is_history | is_outcome))
        .groupBy("user_id", "month")
        .agg(F.max(~is_history).alias("bought"), *named(count_features))
    )
    tenure = least(datediff("month", "signup_date"), lit(max(HISTORY_DAYS)))
    examples = materialize(
        users.select("user_id", "segment", "signup_date", months)
        .filter("signup_date < month")
        .join(histories, ["user_id", "month"], "left")
        .withColumns({"bought": coalesce_false("bought"), "tenure": log1p(tenure)})
        .fillna(0.0, list(count_features))
    )
    is_training = col("month") < cutoff
    model = fit_classifier(
        examples.filter(is_training), ["segment", "tenure", *count_features], "bought"
    )
    scored = with_probability(
        examples.filter(~is_training), model, "purchase_probability"
    )
    return scored.select("user_id", "bought", "purchase_probability")


def _log_activity_counts() -> dict[str, Column]:
    """Build activity count aggregates, log-scaled to dampen outliers such as crawlers."""
    conditions = {
        "impressions": is_impression(),
        "clicks": is_click(),
        "sales": col("is_sale"),
    }
    return {
        f"{name}_{days}d": log1p(
            count_if(condition & col("days_before").between(1, days))
        )
        for name, condition in conditions.items()
        for days in HISTORY_DAYS
    }
