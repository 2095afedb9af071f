"""Test the tables that the data quality and history jobs write as side effects."""

from __future__ import annotations

from tallyhouse.datasets import AD_EVENTS, CONVERSIONS
from tallyhouse.history.compaction import compact
from tallyhouse.operators.dedup import get_latest_records
from tallyhouse.quality.queries import quarantine_conversions
from tallyhouse.sources.snapshot import Snapshot
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows


def test_every_conversion_is_either_clean_or_quarantined(spark, tmp_path, awkward_dir):
    quarantine_conversions(spark, awkward_dir, str(tmp_path))
    table_paths = [
        str(tmp_path / f"{kind}_conversions") for kind in ("clean", "quarantined")
    ]
    combined_df = spark.read.schema(CONVERSIONS.raw_schema).parquet(*table_paths)
    assert_matches_sql(combined_df, "stg_conversions", awkward_dir)


def test_compaction_preserves_latest_records_and_is_idempotent(
    spark, folder, awkward_dir
):
    raw_df = Snapshot(spark, awkward_dir).raw(AD_EVENTS)
    compacted_df = compact(raw_df, AD_EVENTS, folder / "once")

    assert compacted_df.count() < raw_df.count()
    assert "month=2024-01-01" in (folder / "once").names()
    assert_matches_sql(
        get_latest_records(compacted_df, AD_EVENTS), "stg_ad_events", awkward_dir
    )
    assert_rows(
        compact(compacted_df, AD_EVENTS, folder / "twice"),
        collect_sorted_rows(compacted_df),
    )
