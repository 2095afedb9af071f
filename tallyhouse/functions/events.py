"""Predicates and aggregates for impressions, clicks and touches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from tallyhouse.datasets import CLICK, IMPRESSION


def is_impression() -> Column:
    return col("event_type") == IMPRESSION


def is_click() -> Column:
    return col("event_type") == CLICK


def is_touch() -> Column:
    """Match impressions and clicks; other event types and spellings do not count as ad touches."""
    return col("event_type").isin(IMPRESSION, CLICK)


def count_touches() -> list[Column]:
    """Return aggregate expressions that count `impressions` and `clicks`."""
    return [
        count_if(is_impression()).alias("impressions"),
        count_if(is_click()).alias("clicks"),
    ]
