"""Streaming aggregates over the latest records: a correction retracts its previous version.

Rows may arrive out of order and arbitrarily late. Streaming aggregations do not support
retractions, so these jobs store the latest record per ID in a table and consume its changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.datasets import ACTIVITY_DATASETS, CONVERSIONS, Dataset
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.functions.times import make_date_filter, as_date
from tallyhouse.models import intermediate
from tallyhouse.operators.calendar import collect_distinct_dates
from tallyhouse.operators.dedup import get_latest_records
from tallyhouse.operators.joins import union_by_name, semi_join_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import SIGN_COLUMN, KeyedTable
from tallyhouse.sources.tables import add_string_field
from tallyhouse.streaming.job import StreamingJob


class StreamingCampaignDays(StreamingJob):
    """Maintains daily campaign aggregates from a unioned stream of ad events and conversions.

    Campaign-days that gain or lose a row in a micro-batch are recomputed, because their latest
    load timestamp cannot be derived from deltas. Only the affected dates are read, and only the
    affected campaign-days are written.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.current = {
            ds: KeyedTable.of(ds, folder / ds.name) for ds in ACTIVITY_DATASETS
        }
        self.days = KeyedTable(
            folder / "campaign_days",
            intermediate.campaign_day_schema(),
            intermediate.CAMPAIGN_DAY_KEYS,
        )

    def apply(self, df: DataFrame, batch_id: str) -> None:
        def upsert_dataset(dataset: Dataset) -> DataFrame:
            dataset_df = df.filter(all_not_null(dataset.key))
            return self.current[dataset].keep_greatest(
                dataset_df, dataset.precedence, batch_id
            )

        changes = union_by_name(
            run_concurrently(self.spark, upsert_dataset, ACTIVITY_DATASETS)
        )
        tables = self.current.values()
        if not self.days.exists():
            self.days.upsert(
                intermediate.campaign_days(*(table.read() for table in tables)),
                batch_id,
            )
        elif dates := collect_distinct_dates(changes):
            affected_dfs = (
                table.read_dates(make_date_filter(dates)) for table in tables
            )
            affected_keys = _with_date(changes).select(*self.days.keys).distinct()
            recomputed_df = semi_join_keys(
                intermediate.campaign_days(*affected_dfs), affected_keys
            )
            self.days.upsert(recomputed_df, batch_id, removing=affected_keys)

    def read(self) -> DataFrame:
        return self.days.read()


class StreamingCategorySales(StreamingJob):
    """Maintains conversions, distinct buyers and revenue per product category and date.

    Changes propagate through three tables: conversions, per-buyer aggregates and totals. A buyer
    is counted while their per-buyer row exists. Each conversion is stored with the category it was
    counted under, so it is retracted from that category even if the catalogue has since changed.
    """

    def __init__(self, folder: Folder, products: DataFrame):
        super().__init__(folder)
        self.products = products
        self.conversions = KeyedTable(
            folder / "conversions",
            add_string_field(CONVERSIONS.raw_schema, "category"),
            [CONVERSIONS.key],
            id_column=CONVERSIONS.key,
        )
        keys_ddl = "category string, date date"
        metrics_ddl = "conversions bigint, cents bigint"
        self.buyers = KeyedTable(
            folder / "buyers",
            f"{keys_ddl}, user_id string, {metrics_ddl}",
            ["category", "date", "user_id"],
        )
        self.totals = KeyedTable(
            folder / "category_sales",
            f"{keys_ddl}, buyers bigint, {metrics_ddl}",
            ["category", "date"],
        )

    def apply(self, df: DataFrame, batch_id: str) -> None:
        sign = col(SIGN_COLUMN)
        enriched_df = intermediate.with_category(
            get_latest_records(df, CONVERSIONS), self.products
        )
        precedence = [*CONVERSIONS.precedence, "category"]
        sales_deltas = _with_date(
            self.conversions.keep_greatest(enriched_df, precedence, batch_id)
        ).withColumns({"conversions": sign, "cents": sign * to_cents("revenue")})
        buyer_deltas = self.buyers.accumulate(
            sales_deltas, batch_id, count="conversions"
        ).withColumns(
            {
                "buyers": when(all_not_null("user_id"), sign),
                "conversions": sign * col("conversions"),
                "cents": sign * col("cents"),
            }
        )
        self.totals.accumulate(buyer_deltas, batch_id, count="conversions")

    def read(self) -> DataFrame:
        revenue = from_cents("cents").alias("revenue")
        return self.totals.read().select(
            "category", "date", "conversions", "buyers", revenue
        )


def _with_date(activity: DataFrame) -> DataFrame:
    return activity.withColumn("date", as_date("timestamp"))
