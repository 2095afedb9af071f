"""Test the shuffle volume of large jobs, and that shuffle optimizations preserve results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.attribution import credit
from tallyhouse.datasets import AD_EVENTS, CONVERSIONS, Dataset
from tallyhouse.functions.ids import with_packed_ids, with_unpacked_ids
from tallyhouse.learning import clicks, lift, queries
from tallyhouse.models.graph import MODELS
from tallyhouse.models.intermediate import campaign_days
from tallyhouse.operators.dedup import (
    get_latest_records,
    get_latest_records_without_repartition,
)
from tallyhouse.operators.skew import MIN_PART_ROWS_SETTING
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.workspace import materialize, create_small_dataframe
from tests.support import assert_rows, collect_sorted_rows, measure_shuffle

EVENT_COUNT = 20_000


@pytest.fixture
def cluster(spark) -> SparkSession:
    """Create a session with auto-broadcast disabled, so every table is treated as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


def build_uuid_expr(value: str) -> str:
    return f"regexp_replace(md5(string({value})), '^(.{{8}})(....)(....)(....)', '$1-$2-$3-$4-')"


def generate_log_df(
    session: SparkSession, dataset: Dataset, row_count: int, **overrides: str
) -> DataFrame:
    """Generate synthetic raw rows with unique IDs, unless `overrides` supplies other expressions."""
    column_exprs = {
        **{name: build_uuid_expr(f"'{name}' || id") for name in dataset.ids},
        "event_type": "'impression'",
        "platform": "'web'",
        "revenue": "1d",
        "timestamp": "TIMESTAMP_NTZ '2024-01-10'",
        "_loaded_at": "TIMESTAMP_NTZ '2024-06-01'",
        **overrides,
    }
    select_exprs = (
        f"{column_exprs[name]} AS {name}" for name in dataset.raw_schema.names
    )
    return materialize(session.range(0, row_count, 1, 2).selectExpr(*select_exprs))


def test_id_packing_round_trips_without_collisions(spark):
    # Synthetic IDs. The second has the same bytes as the packed form of the first.
    uuid = "61626364-6566-6768-696a-6b6c6d6e6f70"
    ids = [
        uuid,
        "abcdefghijklmnop",
        "abcdefghijklmnop\0",
        uuid.upper(),
        f"{uuid}\n",
        "é" * 8,
    ]
    ids = [(value,) for value in (*ids, uuid.replace("-", ""), "u1", "", None)]
    packed_df = materialize(
        with_packed_ids(create_small_dataframe(spark, ids, "id string"), "id")
    )
    assert packed_df.distinct().count() == len(ids)
    assert packed_df.where("length(id) = 16").count() == 1
    assert_rows(with_unpacked_ids(packed_df, "id"), ids)


def test_staging_shuffles_far_fewer_bytes_than_string_ids(cluster):
    raw_df = generate_log_df(cluster, AD_EVENTS, EVENT_COUNT)
    volume = measure_shuffle(
        cluster, lambda: materialize(MODELS["stg_ad_events"].build(raw_df))
    )
    assert volume.size < 75 * EVENT_COUNT


def test_staging_deduplicates_hot_id_before_shuffle(cluster):
    cluster.conf.set(MIN_PART_ROWS_SETTING, "100")
    raw_df = generate_log_df(
        cluster,
        AD_EVENTS,
        EVENT_COUNT,
        event_id=build_uuid_expr("least(id DIV 2, 500)"),
    )
    build = MODELS["stg_ad_events"].build
    expected = collect_sorted_rows(get_latest_records(raw_df, AD_EVENTS))
    assert (
        measure_shuffle(cluster, lambda: assert_rows(build(raw_df), expected)).rows
        < EVENT_COUNT / 10
    )


def test_rereading_latest_records_does_not_shuffle(cluster):
    raw_df = generate_log_df(
        cluster, AD_EVENTS, EVENT_COUNT, event_id=build_uuid_expr("id % 15000")
    )
    latest_df = get_latest_records_without_repartition(raw_df, AD_EVENTS)
    expected = collect_sorted_rows(get_latest_records(raw_df, AD_EVENTS))
    assert measure_shuffle(cluster, lambda: assert_rows(latest_df, expected)).rows == 0


def test_lift_does_not_cross_join_user_sales_with_campaigns(cluster):
    events = generate_log_df(cluster, AD_EVENTS, 500, user_id="'u'")
    sales = generate_log_df(cluster, CONVERSIONS, 500, user_id="'u'")
    campaigns = create_small_dataframe(
        cluster, [], "campaign_id string, name string, channel string"
    )
    users = cluster.sql(
        "SELECT 'u' AS user_id, '' AS segment, date(NULL) AS signup_date"
    )

    def estimate_lift() -> None:
        result = lift.estimate_incremental_lift(events, sales, campaigns, users)
        assert materialize(result).where("exposed_units = 1").count() == 500

    assert measure_shuffle(cluster, estimate_lift).rows < 500 * 500 / 5


def test_lift_is_independent_of_skew_threshold(spark, shop_dirs, monkeypatch):
    data_dir = str(shop_dirs / "sf0.01")
    expected = collect_sorted_rows(queries.campaign_incremental_lift(spark, data_dir))
    monkeypatch.setattr(lift, "MANY", 1)
    assert_rows(queries.campaign_incremental_lift(spark, data_dir), expected)


def test_time_decay_does_not_shuffle_touchpoints_of_non_converting_users(cluster):
    events = generate_log_df(cluster, AD_EVENTS, 5 * EVENT_COUNT)
    sales = generate_log_df(cluster, CONVERSIONS, 100)

    def run_attribution() -> None:
        assert_rows(
            credit.attribute_time_decay(events, sales).select("touches", "credit"),
            [(1, 1.0)] * 100,
        )

    assert measure_shuffle(cluster, run_attribution).rows < EVENT_COUNT


def test_bucket_size_stays_bounded_as_input_grows(cluster, tmp_path):
    cluster.conf.set("spark.tallyhouse.bucketBytes", "50000")

    def measure_max_bucket_rows(row_count: int) -> int:
        table = KeyedTable.of(
            AD_EVENTS, Folder(cluster, str(tmp_path / str(row_count)))
        )
        table.replace(
            MODELS["stg_ad_events"].build(
                generate_log_df(cluster, AD_EVENTS, row_count)
            )
        )
        files = table.read().selectExpr("input_file_name() AS file").toPandas().file
        assert len(files) == row_count
        return files.value_counts().max()

    assert measure_max_bucket_rows(EVENT_COUNT) < 1.5 * measure_max_bucket_rows(
        EVENT_COUNT // 4
    )


def test_impressions_without_user_campaign_click_are_not_shuffled(cluster):
    impressions = generate_log_df(cluster, AD_EVENTS, EVENT_COUNT)
    events = impressions.union(
        generate_log_df(cluster, AD_EVENTS, 100, event_type="'click'")
    )

    def label_impressions() -> None:
        click_dates = (
            clicks._with_next_click(events, queries.TRAINING_CUTOFF)
            .toPandas()
            .clicked_on
        )
        assert (len(click_dates), click_dates.count()) == (EVENT_COUNT, 100)

    assert measure_shuffle(cluster, label_impressions).rows < EVENT_COUNT / 10


def test_campaign_days_shuffles_fewer_bytes_than_string_ids(cluster):
    events = generate_log_df(cluster, AD_EVENTS, EVENT_COUNT)
    sales = generate_log_df(cluster, CONVERSIONS, 100)
    assert (
        measure_shuffle(cluster, lambda: materialize(campaign_days(events, sales))).size
        < 30 * EVENT_COUNT
    )
