"""Schemas, keys and constants for the shop's five datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOADED_AT = "_loaded_at"
BATCH_AT = "batch_at"

# The two event types that count as ad activity. Values must match exactly.
IMPRESSION = "impression"
CLICK = "click"

# Marketing channels used for budget planning.
CHANNELS = ("Display", "Newsletter", "Paid Listings", "Affiliate", "Video", "Podcast")

_TEXT = StringType()
_AMOUNT = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Dataset:
    """A dataset's name and business columns; the first column is its primary key."""

    name: str
    fields: tuple[StructField, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def ids(self) -> list[str]:
        """The primary key and foreign key columns."""
        return [name for name in self.columns if name.endswith("_id")]

    @property
    def precedence(self) -> list[str]:
        """Ordering columns for deduplication: the greatest row is kept, and nulls rank lowest."""
        return [LOADED_AT, *self.attributes]

    @property
    def batch_schema(self) -> StructType:
        """The schema of a batch file."""
        return StructType(list(self.fields))

    @property
    def landing_schema(self) -> StructType:
        """The batch schema plus the batch timestamp, for rows from multiple batches."""
        return self.batch_schema.add(BATCH_AT, _TIMESTAMP)

    @property
    def raw_schema(self) -> StructType:
        """The batch schema plus the load timestamp, for loaded rows."""
        return self.batch_schema.add(LOADED_AT, _TIMESTAMP)


def _define_dataset(name: str, /, **columns: DataType) -> Dataset:
    return Dataset(
        name, tuple(StructField(column, dtype) for column, dtype in columns.items())
    )


USERS = _define_dataset(
    "users", user_id=_TEXT, name=_TEXT, email=_TEXT, segment=_TEXT, signup_date=_DATE
)
PRODUCTS = _define_dataset(
    "products", product_id=_TEXT, name=_TEXT, category=_TEXT, price=_AMOUNT
)
CAMPAIGNS = _define_dataset(
    "campaigns",
    campaign_id=_TEXT,
    name=_TEXT,
    channel=_TEXT,
    start_date=_DATE,
    end_date=_DATE,
)
AD_EVENTS = _define_dataset(
    "ad_events",
    event_id=_TEXT,
    user_id=_TEXT,
    campaign_id=_TEXT,
    event_type=_TEXT,
    timestamp=_TIMESTAMP,
    platform=_TEXT,
)
CONVERSIONS = _define_dataset(
    "conversions",
    conversion_id=_TEXT,
    user_id=_TEXT,
    product_id=_TEXT,
    campaign_id=_TEXT,
    timestamp=_TIMESTAMP,
    revenue=_AMOUNT,
)

DATASETS = (USERS, PRODUCTS, CAMPAIGNS, AD_EVENTS, CONVERSIONS)
ACTIVITY_DATASETS = (AD_EVENTS, CONVERSIONS)
DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}
