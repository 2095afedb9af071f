"""Monthly product sales, maintained incrementally so corrections need no full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.datasets import CONVERSIONS
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.functions.times import month_of
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import SIGN_COLUMN, KeyedTable

# `priced` counts conversions with non-null revenue, to distinguish a zero total from a null total.
_TOTALS_SCHEMA = (
    "product_id string, month date, conversions bigint, priced bigint, cents bigint"
)


class ProductTotals:
    """Totals per product and month, stored alongside the latest conversions they aggregate."""

    def __init__(self, folder: Folder):
        self.conversions = KeyedTable.of(CONVERSIONS, folder / "conversions")
        self.totals = KeyedTable(
            folder / "totals", _TOTALS_SCHEMA, ["product_id", "month"]
        )

    def apply(self, df: DataFrame, label: str) -> None:
        """Add the latest conversion versions to the totals and retract those they supersede.

        `df` must include load timestamps. Only groups whose totals change are written. Each
        `label` is applied exactly once, even across reruns and partial failures.
        """
        changes_df = self.conversions.keep_greatest(df, CONVERSIONS.precedence, label)
        sign = col(SIGN_COLUMN)
        deltas_df = changes_df.select(
            "product_id",
            month_of("timestamp").alias("month"),
            sign.alias("conversions"),
            when(all_not_null("revenue"), sign).alias("priced"),
            (sign * to_cents("revenue")).alias("cents"),
        )
        self.totals.accumulate(deltas_df, label, count="conversions")

    def read(self) -> DataFrame:
        revenue = when(col("priced") > 0, from_cents("cents")).alias("revenue")
        return self.totals.read().select("product_id", "month", "conversions", revenue)
