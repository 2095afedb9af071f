"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, rand

from tallyhouse.estimates import queries, reach
from tallyhouse.estimates.heavy_hitters import find_heavy_hitters
from tests.support import assert_rows, collect_sorted_rows, run_reference_sql


@pytest.fixture(params=["shop", "awkward"])
def data_dir(request, shop_dirs, awkward_dir) -> str:
    return str(shop_dirs / "sf0.1") if request.param == "shop" else awkward_dir


def collect_estimated_and_exact(
    estimates_df: DataFrame, query_name: str, data_dir: str
) -> tuple[dict, dict]:
    """Return the estimated and exact results as dicts keyed by their first two columns."""
    exact = [
        tuple(row.values())
        for row in run_reference_sql(query_name, data_dir).to_pylist()
    ]
    return tuple(
        {row[:2]: row[2:] for row in rows}
        for rows in (collect_sorted_rows(estimates_df), exact)
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.approx_channel_reach, "exact_channel_reach"),
        (queries.approx_rolling_reach, "exact_rolling_reach"),
    ],
)
def test_reach_is_within_five_percent(spark, data_dir, query, name):
    estimated, exact = collect_estimated_and_exact(
        query(spark, data_dir), name, data_dir
    )
    assert estimated.keys() == exact.keys()
    for key, (event_count, *user_counts) in exact.items():
        assert estimated[key][0] == event_count
        assert estimated[key][1:] == pytest.approx(user_counts, rel=0.05, abs=2)


def test_reach_can_be_computed_from_stored_sketches_alone(spark, tmp_path, awkward_dir):
    result_df = queries.approx_channel_reach(spark, awkward_dir, str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path / "daily_channel_sketches"))
    assert_rows(
        reach.monthly_reach(sketches_df, "channel"), collect_sorted_rows(result_df)
    )


def test_reach_is_independent_of_input_order_and_partitioning(spark):
    def estimate_reach(num_partitions: int) -> list[tuple]:
        events_df = spark.range(0, 30_000, numPartitions=num_partitions).selectExpr(
            "string(id * 7919 % 30000) AS user_id",
            "IF(id < 3000, 'browser', NULL) AS platform",
            "TIMESTAMP_NTZ '2024-01-01' + id % 3 * INTERVAL 1 DAY AS timestamp",
        )
        sketches_df = reach.build_daily_sketches(
            events_df.sortWithinPartitions(rand(num_partitions)), "platform"
        )
        reach_fns = (reach.monthly_reach, reach.rolling_reach)
        return [
            row
            for reach_fn in reach_fns
            for row in collect_sorted_rows(reach_fn(sketches_df, "platform"))
        ]

    assert estimate_reach(1) == estimate_reach(23)


def test_percentiles_are_input_values_within_rank_error(spark, data_dir):
    result_df = queries.approx_order_value_quantiles(spark, data_dir)
    estimated, exact = collect_estimated_and_exact(
        result_df, "sorted_order_values", data_dir
    )
    assert estimated.keys() == exact.keys()
    for key, (revenues,) in exact.items():
        count, *values = estimated[key]
        assert count == len(revenues)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                value in revenues[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )


def test_heavy_hitters_are_complete_and_within_error_bound(spark, data_dir):
    result_df = queries.approx_heavy_hitters(spark, data_dir)
    estimated, exact = collect_estimated_and_exact(
        result_df, "exact_value_counts", data_dir
    )
    assert {
        key for key, (count, total) in exact.items() if count >= total / 500
    } <= estimated.keys()
    for key, (estimated_count, total) in estimated.items():
        exact_count, exact_total = exact[key]
        assert total == exact_total
        assert exact_count >= total / 1000 >= abs(estimated_count - exact_count)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    frequent_value = expr(
        "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' END"
    )
    visitors_df = spark.range(0, 600_000, numPartitions=12).select(
        coalesce(frequent_value, col("id").cast("string")).alias("visitor")
    )
    (heavy_hitter,) = find_heavy_hitters(visitors_df, "visitor").collect()
    assert (heavy_hitter.value, heavy_hitter.total_rows) == ("heavy", 600_000)
    assert abs(heavy_hitter.estimated_rows - 1_200) <= 300
