"""Incremental refresh of staging tables, campaign-days and platform counts.

Watermark-based loads only add data newer than anything stored. This is cheap and keeps stored
metrics stable, but misses late-arriving rows and corrections until `restating` applies them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhouse.datasets import ACTIVITY_DATASETS, AD_EVENTS, LOADED_AT, Dataset
from tallyhouse.functions.times import DateFilter, make_date_filter, as_date, month_of
from tallyhouse.models.intermediate import campaign_days, platform_votes
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.operators.calendar import collect_distinct_dates
from tallyhouse.operators.dedup import (
    get_latest_records,
    current_rows_in_buckets,
    get_latest_records_where,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.keyed import SIGN_COLUMN
from tallyhouse.sources.tables import DatePartitionedTable

Logs = Mapping[Dataset, DataFrame]

# Returns a dataset's latest records that match the date filter, or all of them if it is None.
LatestRecordsReader = Callable[[Dataset, DateFilter | None], DataFrame]


def make_log_reader(logs: Logs) -> LatestRecordsReader:
    def read_latest(dataset: Dataset, date_filter: DateFilter | None) -> DataFrame:
        if date_filter is None:
            return get_latest_records(logs[dataset], dataset)
        return get_latest_records_where(
            logs[dataset], dataset, date_filter(as_date("timestamp"))
        )

    return read_latest


def make_staging_reader(warehouse: Warehouse) -> LatestRecordsReader:
    def read_latest(dataset: Dataset, date_filter: DateFilter | None) -> DataFrame:
        staging = warehouse.staging(dataset)
        return (
            staging.read() if date_filter is None else staging.read_dates(date_filter)
        )

    return read_latest


def refresh_staging(
    warehouse: Warehouse, dataset: Dataset, *, inclusive: bool = False
) -> None:
    """Upsert the raw rows whose load timestamp is after the staging table's watermark.

    The log is filtered before deduplication, so only new loads are read. An empty table has no
    watermark and is built in full. With `inclusive`, rows at the watermark are reprocessed.
    Activity datasets use a merge that records replaced rows as a change feed for downstream tables.
    """
    raw = warehouse.raw(dataset)
    staging = warehouse.staging(dataset)
    watermark = staging.high_water_mark()
    new_df = raw.read(
        since=(
            watermark
            if inclusive or watermark is None
            else watermark + timedelta.resolution
        )
    )
    if staging.exists() and new_df.isEmpty():
        return
    if watermark is None:
        staging.replace(current_rows_in_buckets(new_df, dataset))
    elif dataset in ACTIVITY_DATASETS:
        staging.keep_greatest(new_df, dataset.precedence)
    else:
        staging.upsert(get_latest_records(new_df, dataset))


def refresh_platform_counts(warehouse: Warehouse) -> DataFrame:
    """Sync the ad event counts per campaign and platform with staging, and return them.

    Each update is labelled with the staging version it reflects and reads only the changes since
    the previous update. All events are recounted only if staging was rebuilt in between.
    """
    staging = warehouse.staging(AD_EVENTS)
    counts_table = warehouse.platform_votes
    version = str(staging.version())
    synced_version = counts_table.last_label()
    if synced_version != version:
        changes_df = (
            staging.changes_since(int(synced_version)) if synced_version else None
        )
        if changes_df is None:
            counts_table.replace(platform_votes(staging.read()), version)
        else:
            counts_table.accumulate(
                platform_votes(changes_df, SIGN_COLUMN), version, count="count"
            )
    return counts_table.read()


def extend_campaign_days(
    table: DatePartitionedTable,
    read_latest: LatestRecordsReader,
    *,
    inclusive: bool = False,
) -> None:
    """Append campaign-days after the latest stored date, or build the table in full if there is none.

    With `inclusive`, the latest date is recomputed, since it may have been stored as a partial day.
    """
    with table.extending() as latest_date:
        if latest_date is None:
            table.replace(_compute_campaign_days(read_latest, None))
        else:
            is_new = (
                (lambda day: day >= latest_date)
                if inclusive
                else (lambda day: day > latest_date)
            )
            table.write_dates(_compute_campaign_days(read_latest, is_new))


def replay_monthly_runs(table: DatePartitionedTable, logs: Logs) -> None:
    """Replay one incremental run per load month, using the rows loaded by the end of that month."""
    load_month = month_of(LOADED_AT)
    months_df = union_by_name(
        df.select(load_month.alias("month")) for df in logs.values()
    ).distinct()
    for month in sorted(row.month for row in months_df.collect()):
        logs_as_of_month = {
            dataset: df.filter(load_month <= month) for dataset, df in logs.items()
        }
        extend_campaign_days(table, make_log_reader(logs_as_of_month))


def restate_dates_of(warehouse: Warehouse, changes: list[DataFrame | None]) -> None:
    """Recompute campaign-days from staging for the dates in `changes`, or all if any entry is None."""
    staging_reader = make_staging_reader(warehouse)
    if any(df is None for df in changes):
        warehouse.campaign_days.replace(_compute_campaign_days(staging_reader, None))
    elif dates := collect_distinct_dates(*changes):
        warehouse.campaign_days.rewrite_dates(
            dates, _compute_campaign_days(staging_reader, make_date_filter(dates))
        )


def _compute_campaign_days(
    read_latest: LatestRecordsReader, date_filter: DateFilter | None
) -> DataFrame:
    return campaign_days(
        *(read_latest(dataset, date_filter) for dataset in ACTIVITY_DATASETS)
    )
