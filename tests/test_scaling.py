"""Test that query plans scale: hot keys are spread across tasks and only small tables are broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tallyhouse.datasets import AD_EVENTS
from tallyhouse.models.graph import MODELS
from tallyhouse.models.warehouse import Warehouse, compute_model_from_raw
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.joins import grid_join, skew_join
from tallyhouse.operators.running import with_row_number, with_running_aggregates
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.snapshot import Snapshot
from tests.support import assert_rows, at, settings

ROW_COUNT = 90_000


@pytest.fixture
def cluster(spark) -> SparkSession:
    """Create a session without auto-broadcast or partition coalescing, so task sizes are measurable."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def create_hot_key_df(session: SparkSession, hot_key_expr: str = "-1") -> DataFrame:
    return session.range(ROW_COUNT).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key_expr}, id) AS key"
    )


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_skew_join_distributes_hot_key(cluster, hot):
    df = create_hot_key_df(cluster, hot)
    lookup_df = cluster.range(-1, ROW_COUNT).toDF("key")
    assert get_largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        get_largest_task_share(skew_join(df, lookup_df, "key", spread_by="id")) < 1 / 8
    )


def test_grid_join_distributes_right_side_hot_key(cluster):
    uniform_df = cluster.range(-1, ROW_COUNT).selectExpr("id AS other", "id AS key")
    joined_df = grid_join(
        uniform_df, create_hot_key_df(cluster), ["key"], spread_by=("other", "id")
    )
    assert get_largest_task_share(joined_df) < 1 / 8


def test_running_aggregates_distribute_hot_key(cluster):
    measures = {"total": (F.sum, col("id"))}
    totals = with_running_aggregates(
        create_hot_key_df(cluster), ["key"], order_by=["id"], measures=measures
    )
    assert get_largest_task_share(totals) < 1 / 8


def test_row_numbers_are_consecutive_across_partitions(cluster):
    ranked_df = with_row_number(
        create_hot_key_df(cluster), [], order_by=[desc("id")], rank="rank"
    )
    assert get_largest_task_share(ranked_df) < 1 / 3
    assert ranked_df.where(col("rank") == ROW_COUNT - col("id")).count() == ROW_COUNT


def test_as_of_join_distributes_hot_key_with_identical_timestamps(cluster):
    df = create_hot_key_df(cluster).withColumn(
        "time", expr("TIMESTAMP_NTZ '2024-01-01'")
    )
    joined_df = as_of_join(
        df, df, ["key"], at=col("time"), candidate_time="time", name="last"
    )
    assert get_largest_task_share(joined_df) < 1 / 8


def test_skew_join_broadcasts_only_tables_within_threshold(spark, capsys):
    df = create_hot_key_df(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        small_plan, large_plan = (
            get_query_plan(
                skew_join(df, spark.range(size).toDF("key"), "key", spread_by="id"),
                capsys,
            )
            for size in (10, 1_000)
        )
    assert "_salt" not in small_plan and "BroadcastHashJoin [key" in small_plan
    assert "_salt" in large_plan and "BroadcastHashJoin [key" not in large_plan


@pytest.mark.parametrize("name", MODELS)
def test_models_avoid_python_udfs_and_nested_loop_joins(
    at_scale, awkward_dir, capsys, name
):
    plan = get_query_plan(
        compute_model_from_raw(Snapshot(at_scale, awkward_dir), name), capsys
    )
    assert not [
        operator
        for operator in ("Python", "CartesianProduct", "NestedLoop")
        if operator in plan
    ]


def test_large_staging_table_merges_changes_without_being_shuffled(
    cluster, tmp_path, capsys
):
    special_chars_folder = Folder(cluster, str(tmp_path / "it's 100%"))
    table = KeyedTable(special_chars_folder, "id long, n int", ["id"], id_column="id")
    table.replace(cluster.range(1_000).withColumn("n", lit(0)))
    table.upsert(cluster.range(990, 1_010).withColumn("n", lit(1)))

    assert_rows(table.read().groupBy("n").count(), [(0, 990), (1, 20)])
    assert_rows(table.read(only=cluster.range(989, 991)), [(989, 0), (990, 1)])
    assert "Bucketed: true" in get_query_plan(table.read(), capsys)
    assert "Bucketed: true" in get_query_plan(table.read(only=cluster.range(5)), capsys)
    assert not [
        entry for entry in cluster.catalog.listTables() if not entry.isTemporary
    ]


def test_reading_recent_loads_prunes_older_partitions(folder, awkward_dir, capsys):
    raw_table = Warehouse(folder).raw(AD_EVENTS)
    raw_table.import_history(Snapshot(folder.spark, awkward_dir).raw(AD_EVENTS))
    assert ">= 20240509_000000)], PushedFilters" in get_query_plan(
        raw_table.read(at("2024-05-09")), capsys
    )
