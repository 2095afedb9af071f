"""Tests for the warehouse models' business rules, on a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.models import queries
from tallyhouse.models.graph import MODELS
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.plans.build import full_refresh
from tallyhouse.sources.files import Folder
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.workspace import materialize
from tests.support import assert_rows, at, run_reference_sql, write_tables

OLD, NEW = at("2024-02-01"), at("2024-02-02")
SUNDAY = at("2023-12-31 23:59:59")
MONDAY = at("2024-01-01")
LATER = at("2024-01-20")

SHOP_TABLES = {
    "raw_campaigns": [
        ("main", "Sale", "Display", None, None, OLD),
        ("main", "Sale", "Video", None, None, NEW),
        ("idle", "Sale", "Podcast", None, None, OLD),
    ],
    "raw_products": [
        ("tent", "Tent", "Camping", 99.0, OLD),
        ("tent", "Tent", "Camping", None, NEW),
        ("tent", None, "Footwear", 500.0, NEW),
        *((f"peg{n}", "Peg", "Camping", 1.0, OLD) for n in range(6)),
    ],
    "raw_ad_events": [
        ("e1", "u", "main", "impression", SUNDAY, "browser", OLD),
        ("e1", "u", "main", "impression", SUNDAY, "browser", OLD),
        ("e2", "u", "main", "click", MONDAY, "phone_app", OLD),
        ("e3", "u", "main", "Click", MONDAY, None, OLD),
        ("e4", "u", "stranger", "impression", LATER, "browser", OLD),
        ("e5", "u", None, "click", MONDAY, "browser", OLD),
    ],
    "raw_conversions": [
        ("v1", "u", "tent", "main", MONDAY, 50.0, OLD),
        ("v1", "u", "tent", "main", MONDAY, 2.01, NEW),
        ("v2", "u", "peg5", "main", MONDAY, None, OLD),
        ("v3", "u", "peg4", "main", LATER, 7.0, OLD),
        ("v4", "u", "peg3", None, MONDAY, 7.0, OLD),
    ],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    shop_warehouse = Warehouse(Folder(spark, str(tmp_path_factory.mktemp("warehouse"))))
    full_refresh(
        Snapshot(spark, write_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)),
        shop_warehouse,
    )
    return shop_warehouse


def test_deduplication_keeps_whole_latest_row_and_breaks_ties_by_greatest_value(
    warehouse,
):
    tent_df = warehouse.read("stg_products").filter("product_id = 'tent'")
    assert_rows(tent_df, [("tent", "Tent", "Camping", None, NEW)])


def test_conversions_count_only_on_days_with_campaign_ad_events(warehouse):
    assert_rows(
        warehouse.read("int_campaign_performance"),
        [
            ("main", SUNDAY.date(), 1, 0, 0, 0.0, OLD),
            ("main", MONDAY.date(), 0, 1, 2, 2.01, NEW),
            ("stranger", LATER.date(), 1, 0, 0, 0.0, OLD),
            (None, MONDAY.date(), 0, 1, 0, 0.0, OLD),
        ],
    )


def test_scorecard_keeps_inactive_campaigns_and_breaks_ties_by_greatest_platform(
    warehouse,
):
    scorecard_df = warehouse.read("fct_campaign")
    assert_rows(
        scorecard_df.select(
            "campaign_id", "platform", "total_revenue", "conversion_rate", "rpm"
        ),
        [("main", "phone_app", 2.01, 2.0, 2010.0), ("idle", None, None, None, None)],
    )


def test_insights_use_percentages_and_round_half_up(warehouse):
    monday_df = warehouse.read("mart_campaign_insights").filter("conversions = 2")
    rates_df = monday_df.select("ctr", "conversion_rate", "revenue_per_conversion")
    assert_rows(rates_df, [(None, 200.0, 1.01)])


def test_only_the_overall_funnel_counts_unknown_campaigns(warehouse):
    assert_rows(
        warehouse.read("fct_conversion_funnel").select(
            "segment", "impressions", "clicks"
        ),
        [
            ("All Campaigns", 2, 2),
            ("Channel: Video", 1, 1),
            ("Platform: phone_app", 1, 1),
        ],
    )


def test_moving_averages_use_row_based_windows_and_weeks_start_on_monday(warehouse):
    time_series_df = warehouse.read("fct_time_series")
    assert time_series_df.select(
        "week", "impressions_7d_avg", "monthly_clicks"
    ).collect() == [
        (date(2023, 12, 25), 1.0, 0),
        (date(2024, 1, 1), 1 / 2, 2),
        (date(2024, 1, 15), 2 / 3, 2),
    ]


def test_unsold_product_has_one_all_null_struct_in_each_array(warehouse):
    unsold_df = warehouse.read("fct_product_sales").filter("product_id = 'peg0'")
    null_entries = [(None, None, None)]
    assert_rows(
        unsold_df,
        [
            (
                "peg0",
                "Peg",
                "Camping",
                0,
                None,
                null_entries,
                null_entries,
                null_entries,
                None,
            )
        ],
    )


def test_products_are_sorted_by_descending_revenue_with_nulls_last(warehouse):
    revenues = [
        row.total_revenue for row in warehouse.read("fct_product_sales").collect()
    ]
    assert revenues == [7.0, 7.0, 2.01, None, None, None, None]


def test_top_products_break_ties_by_id_and_are_limited_to_five(warehouse):
    (camping,) = warehouse.read("fct_category_performance").collect()
    top_product_ids = [product.product_id for product in camping.top_products]
    assert top_product_ids == ["peg3", "peg4", "tent", "peg0", "peg1"]
    assert camping.product_count == 7
    assert camping.avg_revenue_per_product == pytest.approx(16.01 / 3)


def test_models_can_be_queried_in_sql(spark, warehouse):
    warehouse.register_views()
    channels_df = spark.sql("SELECT channel, conversions FROM int_channel_performance")
    assert_rows(channels_df, [("Video", 2)])


def test_marts_registered_in_catalog_reflect_rebuilds(spark, warehouse):
    warehouse.register_marts()
    assert spark.table("marts_product.fct_product_sales").count() == 7
    scorecard_df = materialize(warehouse.table("fct_campaign"))
    for row_count in (1, 0, 2):
        warehouse.replace("fct_campaign", scorecard_df.limit(row_count))
        assert spark.table("marts_marketing.fct_campaign").count() == row_count


@pytest.mark.parametrize(
    ("flat", "measure", "model", "total"),
    [
        (
            queries.channel_monthly,
            "monthly_impressions",
            "int_channel_performance",
            "impressions",
        ),
        (
            queries.platform_by_channel,
            "impressions",
            "int_platform_performance",
            "impressions",
        ),
        (
            queries.category_monthly,
            "monthly_conversions",
            "int_product_performance",
            "conversions",
        ),
    ],
)
def test_flat_table_totals_match_model_totals(
    spark, shop_dirs, flat, measure, model, total
):
    data_dir = str(shop_dirs / "sf0.01")
    expected = sum(run_reference_sql(model, data_dir)[total].to_pylist())
    assert flat(spark, data_dir).groupBy().sum(measure).first()[0] == expected


@pytest.mark.parametrize("flat", [queries.product_monthly, queries.product_by_channel])
def test_sales_queries_without_platform_do_not_scan_ad_events(spark, awkward_dir, flat):
    assert not [
        path for path in flat(spark, awkward_dir).inputFiles() if "ad_events" in path
    ]
