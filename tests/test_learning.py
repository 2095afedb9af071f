"""Tests for the ML models: holdout accuracy, future data leakage and brute-force comparisons."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.datasets import AD_EVENTS, CAMPAIGNS, CHANNELS, CONVERSIONS, USERS
from tallyhouse.learning import queries, recommendations
from tallyhouse.learning.clustering import FEATURES, cluster_buyers
from tallyhouse.learning.forecast import forecast_revenue
from tallyhouse.learning.lift import estimate_incremental_lift
from tests.awkward import LOAD_TIMES, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_dataframe,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def shop(shop_dirs) -> str:
    return str(shop_dirs / "sf0.1")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_click_model_meets_auc_and_calibration_targets(spark, shop):
    result_df = queries.click_rate_model(spark, shop)
    assert_matches_sql(result_df.drop("click_probability"), "clicked_impressions", shop)
    scored = result_df.toPandas()
    assert area_under_curve(scored.clicked, scored.click_probability) >= 0.62
    assert scored.click_probability.mean() == pytest.approx(
        scored.clicked.mean(), rel=0.1
    )


def test_propensity_model_meets_auc_and_calibration_targets(spark, shop):
    result_df = queries.purchase_propensity(spark, shop)
    assert_matches_sql(result_df.drop("purchase_probability"), "april_buyers", shop)
    scored = result_df.toPandas()
    assert area_under_curve(scored.bought, scored.purchase_probability) >= 0.70
    assert scored.purchase_probability.mean() == pytest.approx(
        scored.bought.mean(), rel=0.3
    )


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with extra activity exactly at the start of the holdout period."""
    tables = generate_edge_case_tables(seed=1)
    cutoff = at("2024-04-01")
    for n in range(200):
        user, campaign = f"u{n % 40}", f"c{n % 7}"
        tables["raw_ad_events"].append(
            (f"x{n}", user, campaign, "click", cutoff, None, LOAD_TIMES[-1])
        )
        tables["raw_conversions"].append(
            (f"x{n}", user, "p5", campaign, cutoff, 9.5, LOAD_TIMES[-1])
        )
    return write_tables(tmp_path_factory.mktemp("other-future"), **tables)


@pytest.mark.parametrize(
    ("query", "outcomes"),
    [
        (queries.click_rate_model, "clicked_impressions"),
        (queries.purchase_propensity, "april_buyers"),
    ],
)
def test_probabilities_are_valid_and_do_not_leak_future_data(
    at_scale, awkward_dir, other_future_dir, query, outcomes
):
    result_df = query(at_scale, awkward_dir)
    key_col, label_col, probability_col = result_df.columns
    assert_matches_sql(result_df.select(key_col, label_col), outcomes, awkward_dir)
    probabilities = dict(collect_sorted_rows(result_df.drop(label_col)))
    assert all(0 <= value <= 1 for value in probabilities.values())
    perturbed_probabilities = dict(
        collect_sorted_rows(query(at_scale, other_future_dir).drop(label_col))
    )
    assert perturbed_probabilities == pytest.approx(probabilities, abs=1e-9)


@pytest.mark.parametrize(
    "query", [queries.product_recommendations, queries.channel_revenue_forecast]
)
def test_predictions_do_not_leak_future_data(
    spark, awkward_dir, other_future_dir, query
):
    expected = collect_sorted_rows(query(spark, awkward_dir).drop("actual_revenue"))
    assert_rows(query(spark, other_future_dir).drop("actual_revenue"), expected)


def test_clustering_converges_with_low_inertia(spark, shop):
    buyers = queries.buyer_clusters(spark, shop).toPandas()
    log_features = np.log1p(buyers[list(FEATURES)].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(buyers.cluster).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.monetary.is_monotonic_increasing
    assert (
        squared_distances[buyers.index, buyers.cluster].sum()
        <= 0.4 * (points**2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == buyers.cluster).mean() >= 0.97


@pytest.mark.parametrize(
    ("amounts", "clusters"), [([5.0, 5.0], [0, 0]), ([-1.0, None, 9.0], [0, 0, 1])]
)
def test_buyers_with_identical_features_share_a_cluster(spark, amounts, clusters):
    conversions = [
        (f"v{n}", f"u{n}", "p", "c", at("2024-01-01"), amount)
        for n, amount in enumerate(amounts)
    ]
    result_df = cluster_buyers(
        make_dataframe(spark, CONVERSIONS, conversions), date(2024, 2, 1)
    )
    assert [row.cluster for row in result_df.orderBy("user_id").collect()] == clusters


def load_baskets(data_dir: str, is_holdout: bool) -> dict[str, set[str]]:
    baskets = defaultdict(set)
    for row in run_reference_sql("known_purchases", data_dir).to_pylist():
        if row["is_later"] == is_holdout:
            baskets[row["user_id"]].add(row["product_id"])
    return baskets


def test_recommendations_outperform_popularity_baseline(spark, shop):
    train_baskets = load_baskets(shop, False)
    holdout_baskets = load_baskets(shop, True)
    buyer_counts = Counter(
        product for basket in train_baskets.values() for product in basket
    )
    top_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended_by_user = (
        queries.product_recommendations(spark, shop)
        .toPandas()
        .groupby("user_id")
        .product_id
    )

    hits = sum(
        bool(holdout_baskets[user] & set(products))
        for user, products in recommended_by_user
    )
    baseline_hits = sum(
        bool(
            holdout_baskets[user]
            & set([item for item in top_products if item not in basket][:10])
        )
        for user, basket in train_baskets.items()
    )
    assert recommended_by_user.nunique().to_dict() == dict.fromkeys(train_baskets, 10)
    assert hits > 1.2 * baseline_hits


def test_recommendations_match_brute_force_scoring(at_scale, awkward_dir):
    baskets = load_baskets(awkward_dir, False)
    buyers = defaultdict(set)
    for user, basket in baskets.items():
        for product in basket:
            buyers[product].add(user)

    histories = defaultdict(dict)
    conversions = run_reference_sql("stg_conversions", awkward_dir).to_pylist()
    purchases = [
        row
        for row in conversions
        if row["timestamp"] and row["product_id"] in baskets.get(row["user_id"], ())
    ]
    purchases.sort(
        key=lambda row: (
            row["timestamp"],
            -len(buyers[row["product_id"]]),
            row["product_id"],
        )
    )
    for purchase in purchases:
        history = histories[purchase["user_id"]]
        history.setdefault(purchase["product_id"], len(history))

    def compute_confidence(antecedent: str, consequent: str) -> float:
        common_buyer_histories = (
            histories[user] for user in buyers[antecedent] & buyers[consequent]
        )
        support = sum(
            abs(positions[antecedent] - positions[consequent])
            <= recommendations.CONTEXT_SIZE
            for positions in common_buyer_histories
        )
        confidence = support / (len(buyers[antecedent]) + recommendations.PRIOR_BUYERS)
        return (
            round(confidence, 6)
            if support >= 2 and confidence >= recommendations.MIN_CONFIDENCE
            else 0
        )

    catalogue = run_reference_sql("stg_products", awkward_dir).to_pylist()
    category_by_product = {row["product_id"]: row["category"] for row in catalogue}
    category_totals = Counter(
        category_by_product[item] for basket in baskets.values() for item in basket
    )

    def compute_category_affinity(basket: set[str], product: str) -> float:
        category = category_by_product[product]
        same_category_count = sum(
            category is not None and category_by_product[item] == category
            for item in basket
        )
        return (
            same_category_count
            / len(basket)
            * len(buyers[product])
            / category_totals[category]
        )

    expected = []
    for user, basket in baskets.items():
        scores = {
            candidate: sum(compute_confidence(item, candidate) for item in basket)
            + len(candidate_buyers) / len(baskets)
            + compute_category_affinity(basket, candidate)
            for candidate, candidate_buyers in buyers.items()
            if candidate not in basket
        }
        ranked = sorted(
            scores, key=lambda item: (-round(scores[item], 9), -len(buyers[item]), item)
        )
        expected += [
            (user, rank, item, scores[item]) for rank, item in enumerate(ranked[:10], 1)
        ]
    assert_rows(queries.product_recommendations(at_scale, awkward_dir), expected)


def test_early_purchase_contributes_to_category_affinity(spark):
    products_df = spark.range(14).selectExpr(
        "format_string('p%02d', id) AS product_id",
        "CASE WHEN id IN (0, 13) THEN 'tents' WHEN id = 12 THEN 'hats' ELSE 'bags' END AS category",
        "IF(id < 12, 'regular', 'other') AS user_id",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 DAY AS timestamp",
    )
    recommendations_df = recommendations.recommend(
        products_df, products_df, date(2024, 2, 1)
    )
    result_df = recommendations_df.where("user_id = 'regular'").select(
        "list_rank", "product_id"
    )
    assert_rows(result_df, [(1, "p13"), (2, "p12")])


def test_recommendations_scale_linearly_with_basket_size(spark):
    """Pairing all products shared by these two buyers would produce over a billion rules."""
    products_df = spark.range(50_000).selectExpr(
        "format_string('p%05d', id) AS product_id"
    )
    large_baskets_df = products_df.selectExpr(
        "*", "explode(array('a', 'b')) AS user_id"
    )
    purchases_df = large_baskets_df.union(spark.sql("SELECT 'p30000', 'newcomer'"))
    offset_expr = "int(substr(product_id, 2)) * INTERVAL 1 SECOND"
    conversions_df = purchases_df.selectExpr(
        "*", f"TIMESTAMP_NTZ '2024-01-01' + {offset_expr} AS timestamp"
    )
    rows = recommendations.recommend(
        conversions_df, products_df, date(2024, 2, 1)
    ).collect()
    assert [row.user_id for row in rows] == ["newcomer"] * 10
    assert all("p29990" < row.product_id < "p30010" for row in rows)


def test_forecast_outperforms_flat_baseline(spark, shop):
    forecasts = queries.channel_revenue_forecast(spark, shop).toPandas()
    baseline = run_reference_sql("flat_revenue_forecast", shop).to_pandas()
    forecasts = forecasts.merge(
        baseline, on=["channel", "date", "actual_revenue"], how="outer"
    )
    errors = (
        forecasts[["forecast_revenue", "flat_forecast"]]
        .sub(forecasts.actual_revenue, axis=0)
        .abs()
    )

    assert len(forecasts) == len(baseline)
    assert (forecasts.forecast_revenue >= 0).all()
    assert errors.forecast_revenue.sum() < errors.flat_forecast.sum()


def test_refunds_do_not_make_a_forecast_negative(spark):
    refund_df = make_dataframe(
        spark, CONVERSIONS, [("v", "u", "p", "c", at("2024-01-30"), -50.0)]
    )
    campaigns_df = make_dataframe(
        spark, CAMPAIGNS, [("c", "Sale", "Video", None, None)]
    )
    forecast_df = forecast_revenue(refund_df, campaigns_df, date(2024, 2, 1), horizon=1)
    assert_rows(forecast_df, [("Video", date(2024, 2, 1), 0.0, 0.0)])


def test_media_mix_solves_the_normal_equations(at_scale, awkward_dir):
    events, conversions, campaigns = (
        run_reference_sql(name, awkward_dir).to_pandas()
        for name in ("stg_ad_events", "stg_conversions", "stg_campaigns")
    )
    days = pd.date_range(events.timestamp.min().date(), events.timestamp.max().date())
    revenue = (
        conversions.groupby(conversions.timestamp.dt.floor("D"))
        .revenue.sum()
        .reindex(days, fill_value=0)
    )
    clicks = events[events.event_type == "click"].merge(campaigns, on="campaign_id")

    def compute_adstock(channel: str, day: pd.Timestamp) -> float:
        lag_days = (
            day - clicks.timestamp[clicks.channel == channel].dt.floor("D")
        ).dt.days
        return (0.5 ** lag_days[lag_days >= 0]).sum()

    design_matrix = np.array(
        [[1, *(compute_adstock(channel, day) for channel in CHANNELS)] for day in days]
    )
    ridge_penalty = np.diag([0, *[1] * len(CHANNELS)])
    weights = np.linalg.solve(
        design_matrix.T @ design_matrix + ridge_penalty, design_matrix.T @ revenue
    )
    expected = zip(
        ["baseline", *CHANNELS], weights, weights * design_matrix.sum(axis=0)
    )
    assert_rows(queries.media_mix_model(at_scale, awkward_dir), expected)


def test_lift_recovers_true_effect_despite_selection_bias(at_scale):
    """Both campaigns target a high-propensity segment, but only one has a causal effect."""
    rng = random.Random(3)
    exposure_time = datetime(2024, 1, 10)
    users = []
    events = []
    conversions = []
    true_lift = 0
    for user_index in range(6_000):
        user = f"u{user_index}"
        is_high_propensity = user_index % 3 == 0
        users.append(
            (user, None, None, "Collectors" if is_high_propensity else None, None)
        )
        campaign = (
            rng.choice(["works", "idle"])
            if rng.random() < (0.8 if is_high_propensity else 0.2)
            else None
        )
        events.append(
            (f"e{user_index}", user, campaign, "impression", exposure_time, None)
        )
        converts_organically = rng.random() < (0.5 if is_high_propensity else 0.05)
        converts_from_ad = campaign == "works" and rng.random() < 0.3
        true_lift += converts_from_ad
        for n in range(converts_organically + converts_from_ad):
            conversions.append(
                (
                    f"v{user_index}-{n}",
                    user,
                    None,
                    None,
                    exposure_time + timedelta(days=1),
                    None,
                )
            )
    conversions.append(("anonymous", None, None, "idle", exposure_time, 1.0))

    result_df = estimate_incremental_lift(
        make_dataframe(at_scale, AD_EVENTS, events),
        make_dataframe(at_scale, CONVERSIONS, conversions),
        make_dataframe(at_scale, CAMPAIGNS, []),
        make_dataframe(at_scale, USERS, users),
    )
    ineffective, effective = result_df.orderBy("campaign_id").collect()
    assert (
        abs(ineffective.incremental_conversions)
        < 3 * ineffective.standard_error
        < true_lift / 3
    )
    assert (
        abs(effective.incremental_conversions - true_lift)
        < 3 * effective.standard_error
        < true_lift / 3
    )
    assert effective.matched_units == sum(event[2] == "works" for event in events)


def test_pre_exposure_purchases_do_not_bias_lift(spark):
    """One campaign targets existing buyers; the other targets half of the non-buyers."""
    users = [(f"u{n}", None, None, None, None) for n in range(300)]
    conversions = [
        (f"v{n}", f"u{n}", None, None, at("2024-03-28 09:00"), 1.0) for n in range(100)
    ]
    events = [
        (
            f"e{n}",
            f"u{n}",
            "buyers" if n < 100 else "others",
            "click",
            at("2024-03-28 10:00"),
            None,
        )
        for n in range(200)
    ]
    tables = zip(
        (AD_EVENTS, CONVERSIONS, CAMPAIGNS, USERS), (events, conversions, [], users)
    )
    result_df = estimate_incremental_lift(
        *(make_dataframe(spark, *table) for table in tables)
    )
    metrics_df = result_df.select(
        "campaign_id", "matched_units", "incremental_conversions"
    )
    assert_rows(metrics_df, [("buyers", 100, 0.0), ("others", 100, 0.0)])
