"""End-to-end CLI tests, from an empty directory to query results."""

from __future__ import annotations

import pytest

from tallyhouse.cli import main
from tallyhouse.datasets import PRODUCTS
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.sources.keyed import KeyedTable
from tests.support import assert_matches_sql, assert_rows, at, write_batch

TENT_PRODUCT_ROW = ("p", "Tent", "Camping", 99.0, at("2024-01-01"))


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def landing(tmp_path):
    write_batch(
        tmp_path / "landing", PRODUCTS, TENT_PRODUCT_ROW[-1], [TENT_PRODUCT_ROW[:-1]]
    )
    return tmp_path / "landing"


def test_adopt_publish_and_hourly_commands_match_reference_sql(
    spark, run, tmp_path, awkward_dir
):
    landing_dir, warehouse_dir, output_dir = (
        tmp_path / name for name in ("landing", "warehouse", "result")
    )
    run("adopt", awkward_dir, warehouse_dir)
    run("publish", awkward_dir, landing_dir)
    run(
        "hourly",
        landing_dir,
        warehouse_dir,
        "--manifest",
        f"{awkward_dir}/batch_manifest.parquet",
    )
    statement = """
        SELECT campaign_id, campaign_name, channel, total_impressions, total_clicks,
            total_conversions, total_revenue, _loaded_at
        FROM fct_campaign
    """
    run("sql", warehouse_dir, statement, "--output", output_dir)
    assert_matches_sql(
        spark.read.parquet(str(output_dir)), "hourly_warehouse_run", awkward_dir
    )


def test_load_and_build_commands_create_warehouse(run, folder, landing):
    run("load", landing, folder / "warehouse")
    run("build", folder / "warehouse")
    sales_df = Warehouse(folder / "warehouse").read("fct_product_sales")
    assert_rows(sales_df.select("product_name", "total_conversions"), [("Tent", 0)])


def test_watch_refresh_and_merge_commands_populate_tables(run, folder, landing):
    run("watch", landing, folder / "warehouse")
    run("refresh", folder / "warehouse")
    run("merge", landing, folder / "tables")
    warehouse = Warehouse(folder / "warehouse")
    assert_rows(warehouse.read("stg_products"), [TENT_PRODUCT_ROW])
    assert warehouse.read("fct_product_sales").count() == 1
    assert_rows(
        KeyedTable.of(PRODUCTS, folder / "tables/products").read(), [TENT_PRODUCT_ROW]
    )


def test_list_and_query_commands_print_results(run, awkward_dir, capsys):
    run("list")
    assert (
        "int_channel_performance: Totals and conversion rate" in capsys.readouterr().out
    )
    run("query", awkward_dir, "int_channel_performance")
    assert "conversion_rate" in capsys.readouterr().out
