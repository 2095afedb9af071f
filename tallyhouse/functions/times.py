"""Date and time arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc`, `date_format` and `unix_micros` interpret such timestamps in the session time
zone, which shifts values around DST transitions. These helpers are independent of that time zone.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    month,
    substring,
    to_timestamp_ntz,
    translate,
    trunc,
    unix_date,
    year,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

# Timestamp format used in batch keys, in Python and Spark syntax.
KEY_TIME_FORMAT = "%Y%m%d_%H%M%S"
KEY_TIME_PATTERN = "yyyyMMdd_HHmmss"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# A predicate on a date column.
DateFilter = Callable[[Column], Column]


def time_literal(value: datetime) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")


def as_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Truncate to the Monday of the week."""
    return trunc(as_date(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return trunc(as_date(time), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from date `start` to date `end`."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def make_date_filter(dates: Collection[date | None]) -> DateFilter:
    """Build a predicate that matches `dates`; include None to match null dates."""
    non_null = sorted(value for value in dates if value is not None)
    return lambda col: (
        col.isin(non_null) | col.isNull() if None in dates else col.isin(non_null)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def time_bucket_index(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing `time`; sizes are whole seconds."""
    day = as_date(time)
    second_of_day = (as_column(time) - day.cast("timestamp_ntz")).cast("long")
    epoch_seconds = unix_date(day).cast("long") * SECONDS_PER_DAY + second_of_day
    return floor(epoch_seconds / int(bucket_size.total_seconds()))


def time_bucket_start(bucket_index: ColumnOrName, bucket_size: timedelta) -> Column:
    return time_literal(datetime(1970, 1, 1)) + lit(bucket_size) * as_column(
        bucket_index
    )


def format_key_time(time: ColumnOrName) -> Column:
    """Format a timestamp for use in a batch key."""
    return translate(substring(as_column(time).cast("string"), 1, 19), " -:", "_")


def parse_key_time(text: ColumnOrName) -> Column:
    return to_timestamp_ntz(text, lit(KEY_TIME_PATTERN))
