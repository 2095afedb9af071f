"""Audience overlap between campaigns."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.similarity import find_similar_sets
from tallyhouse.sources.workspace import materialize

MIN_SIMILARITY = Fraction(1, 5)
MIN_AUDIENCE_SIZE = 10


def find_similar_audiences(
    events: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    min_users: int = MIN_AUDIENCE_SIZE,
) -> DataFrame:
    """Return campaign pairs whose audiences have a Jaccard similarity of at least `threshold`.

    Candidate pruning produces no false negatives, and all counts are exact.
    """
    members = materialize(
        events.filter(all_not_null("campaign_id", "user_id"))
        .selectExpr("campaign_id AS set", "user_id AS member")
        .distinct()
    )
    return find_similar_sets(members, threshold, min_users).selectExpr(
        "set_a AS campaign_a",
        "set_b AS campaign_b",
        "size_a AS users_a",
        "size_b AS users_b",
        "shared AS shared_users",
        "shared / (size_a + size_b - shared) AS similarity",
    )
