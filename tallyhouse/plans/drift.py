"""Detect rows that incremental loads missed or left stale, by comparing with a full refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallyhouse.datasets import DATASETS
from tallyhouse.functions.columns import matching_labels, coalesce_zero
from tallyhouse.functions.ids import unpack_id, with_packed_ids
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.models import graph
from tallyhouse.models.intermediate import CAMPAIGN_DAY_KEYS
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.dedup import get_latest_records_without_repartition
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.workspace import materialize


def audit_drift(warehouse: Warehouse) -> DataFrame:
    """Return one row for each key of an incremental model that a full refresh would change.

    `drift` is `missing` (absent from the stored table), `extra` (only in the stored table) or
    `changed` (see `changed_columns`). `revenue_gap` is refreshed minus stored revenue. Nothing is
    written to the warehouse.

    Stored and refreshed staging rows are first matched on a 64-bit hash of all columns, so only
    unmatched rows are shuffled in full.
    """
    fresh_tables, diffs = {}, []
    for dataset in DATASETS:
        name = graph.staging_name(dataset)
        fresh_tables[name] = get_latest_records_without_repartition(
            warehouse.raw(dataset).read(), dataset
        )
        unmatched = _prefilter_matching_rows(warehouse.table(name), fresh_tables[name])
        diffs.append(_diff_tables(name, *unmatched, [dataset.key]))
    name = graph.CAMPAIGN_DAYS
    days_df = graph.compute_model(name, fresh_tables.__getitem__)
    return union_by_name(
        [*diffs, _diff_tables(name, warehouse.table(name), days_df, CAMPAIGN_DAY_KEYS)]
    )


def _prefilter_matching_rows(
    stored_df: DataFrame, fresh_df: DataFrame
) -> list[DataFrame]:
    """Return each side's unmatched rows. Bloom filter false positives appear on both sides."""
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = f"xxhash64({', '.join(f'{name}, isnull({name})' for name in stored_df.columns)})"
    hashes_df = union_by_name(
        df.selectExpr(f"{row_hash} AS row_hash", f"{sign} AS sign")
        for df, sign in ((stored_df, -1), (fresh_df, 1))
    )
    unmatched_df = (
        hashes_df.groupBy("row_hash")
        .agg(F.sum("sign").alias("balance"))
        .filter("balance != 0")
    )
    bloom_filter = BloomFilter.of(materialize(unmatched_df), "row_hash")
    return [bloom_filter.passing(df, row_hash) for df in (stored_df, fresh_df)]


def _diff_tables(
    name: str, stored_df: DataFrame, fresh_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two tables by key in a single aggregation, treating null keys as equal."""
    value_types = {
        column: dtype for column, dtype in stored_df.dtypes if column not in keys
    }
    sides = {"stored": stored_df, "fresh": fresh_df}
    union_df = union_by_name(
        df.select(*keys, struct(*value_types).alias(side)) for side, df in sides.items()
    )
    by_key = with_packed_ids(union_df, keys[0]).groupBy(*keys)
    paired_df = by_key.agg(*(F.max(side).alias(side) for side in sides))

    def get_comparable_value(side: str, column: str) -> Column:
        value = col(side)[column]
        return to_cents(value) if value_types[column] == "double" else value

    def get_revenue_cents(side: str) -> Column:
        return (
            coalesce_zero(get_comparable_value(side, "revenue"))
            if "revenue" in value_types
            else lit(0)
        )

    drift = when(isnull("stored"), "missing").when(isnull("fresh"), "extra")
    changed_flags = {
        column: drift.isNull()
        & ~get_comparable_value("stored", column).eqNullSafe(
            get_comparable_value("fresh", column)
        )
        for column in value_types
    }
    return paired_df.select(
        lit(name).alias("model"),
        unpack_id(keys[0]).alias("id"),
        (col("date") if "date" in keys else lit(None).cast("date")).alias("date"),
        drift.otherwise("changed").alias("drift"),
        matching_labels(changed_flags).alias("changed_columns"),
        from_cents(get_revenue_cents("fresh") - get_revenue_cents("stored")).alias(
            "revenue_gap"
        ),
    ).filter("drift != 'changed' OR size(changed_columns) > 0")
