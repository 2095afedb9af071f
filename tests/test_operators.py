"""Test operators against brute-force results on skewed data (a third of rows on one key, some nulls)."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, row_number

from tallyhouse.operators import matrices
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.calendar import fill_missing_dates
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import find_cooccurring_pairs
from tallyhouse.operators.joins import (
    grid_join,
    skew_join,
    semi_join_keys,
    anti_join_keys,
)
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.ranges import sum_covering_ranges
from tallyhouse.operators.running import with_row_number, with_running_aggregates
from tallyhouse.operators.similarity import find_similar_sets
from tallyhouse.sources.workspace import create_small_dataframe
from tests.support import assert_rows, at, collect_sorted_rows

SKEWED_SCHEMA = "id bigint, key string, time timestamp_ntz, value bigint"


def generate_skewed_rows(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = [*["hot"] * 15, None, *(f"k{n}" for n in range(29))]
    times = [None, *(at("2024-03-10") + timedelta(minutes=7 * n) for n in range(40))]
    values = [None, *range(-3, 9)]
    return [
        (n, rng.choice(keys), rng.choice(times), rng.choice(values))
        for n in range(count)
    ]


def create_skewed_df(session: SparkSession, count: int, seed: int) -> DataFrame:
    return create_small_dataframe(
        session, generate_skewed_rows(count, seed), SKEWED_SCHEMA
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(at_scale, how):
    df = create_skewed_df(at_scale, 200, 1)
    lookup_df = create_skewed_df(at_scale, 25, 2).selectExpr("key", "id AS other")
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    assert_rows(skew_join(df, lookup_df, "key", spread_by="id", how=how), expected)


def test_grid_join_matches_standard_join(at_scale):
    left = create_skewed_df(at_scale, 90, 1)
    right = create_skewed_df(at_scale, 70, 2).selectExpr("key", "id AS other")
    expected = collect_sorted_rows(left.join(right, "key"))
    assert_rows(grid_join(left, right, ["key"], spread_by=("id", "other")), expected)


def test_semi_and_anti_joins_are_null_safe(at_scale):
    df = create_small_dataframe(at_scale, [("a",), ("b",), (None,)], "key string")
    keys_df = create_small_dataframe(at_scale, [("a",), ("a",), (None,)], "key string")
    assert_rows(semi_join_keys(df, keys_df), [("a",), (None,)])
    assert_rows(anti_join_keys(df, keys_df), [("b",)])


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(at_scale, include_current):
    df = create_skewed_df(at_scale, 300, 3).filter("time IS NOT NULL")
    measures = {
        name: (getattr(F, name), col("value")) for name in ("sum", "min", "max")
    }
    result = with_running_aggregates(
        df,
        ["key"],
        order_by=["time", "id"],
        measures=measures,
        include_current=include_current,
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    window_columns = {
        name: agg_func(value).over(frame)
        for name, (agg_func, value) in measures.items()
    }
    assert_rows(result, collect_sorted_rows(df.withColumns(window_columns)))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_with_row_number_matches_window_function(at_scale, keys):
    df = create_skewed_df(at_scale, 300, 4)
    order = [desc("value"), asc("id")]
    expected_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    assert_rows(
        with_row_number(df, keys, order_by=order, rank="rank"),
        collect_sorted_rows(expected_df),
    )


def test_exact_quantiles_match_nearest_rank_values(at_scale):
    fractions = {"third": Fraction(1, 3), "median": Fraction(1, 2), "top": Fraction(1)}
    groups = defaultdict(list)
    for _, key, _, value in generate_skewed_rows(300, 5):
        if value is not None:
            groups[key].append(value)
    expected = [
        (key, len(values), sum(values) / len(values))
        + tuple(
            sorted(values)[math.ceil(q * len(values)) - 1] for q in fractions.values()
        )
        for key, values in groups.items()
    ]
    assert_rows(
        exact_quantiles(
            create_skewed_df(at_scale, 300, 5), ["key"], "value", fractions
        ),
        expected,
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_the_nearest_candidate(at_scale, forward):
    tolerance = timedelta(minutes=21)
    candidates = generate_skewed_rows(150, 7)

    def find_nearest(key: str | None, time) -> tuple | None:
        matches = [
            (other_time, row_id, value)
            for row_id, other_key, other_time, value in candidates
            if None not in (key, time, other_time)
            and other_key == key
            and timedelta(0)
            <= (other_time - time if forward else time - other_time)
            <= tolerance
        ]
        return (min if forward else max)(matches, default=None)

    result = as_of_join(
        create_skewed_df(at_scale, 150, 6),
        create_skewed_df(at_scale, 150, 7),
        ["key"],
        at=col("time"),
        candidate_time="time",
        name="match",
        forward=forward,
        within=tolerance,
    )
    assert_rows(
        result,
        [(*row, find_nearest(row[1], row[2])) for row in generate_skewed_rows(150, 6)],
    )


def test_sum_covering_ranges_matches_brute_force(at_scale):
    rng = random.Random(11)
    rows = [
        (key, row_id * 1_000) for row_id, key, _, _ in generate_skewed_rows(300, 11)
    ]
    ranges = [
        (
            key,
            position,
            position + rng.randrange(-2, 90) * 1_000,
            rng.choice([None, -0.7, 1 / 3]),
        )
        for key, position in rng.sample(rows, 60)
    ]
    result = sum_covering_ranges(
        create_small_dataframe(at_scale, rows, "key string, position bigint"),
        create_small_dataframe(
            at_scale, ranges, "key string, start bigint, end bigint, amount double"
        ),
        "key",
        "position",
        ["amount"],
    )
    expected = [
        (
            key,
            n,
            sum(
                x or 0
                for range_key, start, end, x in ranges
                if range_key == key and start <= n <= end
            ),
        )
        for key, n in rows
    ]
    assert_rows(result, expected)


def test_fill_missing_dates_extends_to_given_bounds(at_scale):
    rows = [("a", date(2024, 3, 9), 4), ("a", date(2024, 3, 11), 5)]
    daily_df = create_small_dataframe(at_scale, rows, "k string, date date, n int")
    bounds = {"first": lit(date(2024, 3, 8)), "last": lit(date(2024, 3, 12))}
    expected = [
        ("a", date(2024, 3, day), n == 0, n) for day, n in enumerate([0, 4, 0, 5, 0], 8)
    ]
    assert_rows(fill_missing_dates(daily_df, ["k"], ["n"], **bounds), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(8).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1_500, leaf) for leaf in range(1_000, 1_500))]
    edges += [
        (2_000, 2_001),
        (2_001, 2_002),
        (2_002, 2_000),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    components = [range(300), range(1_000, 1_501), range(2_000, 2_003)]
    result = connected_components(
        create_small_dataframe(spark, edges, "one int, other int")
    )
    assert_rows(
        result,
        [(node, component[0]) for component in components for node in component[1:]],
    )


def generate_overlapping_sets(seed: int) -> dict[str, set[str]]:
    """Generate clustered sets, with two members in nearly every set and one set holding most members."""
    rng = random.Random(seed)
    sets = {"big": {f"m{n}" for n in range(120) if n % 5}}
    for index in range(45):
        member_pool = range(20 * (index % 6), 20 * (index % 6) + 20)
        members = {f"m{n}" for n in rng.sample(member_pool, rng.randint(1, 12))}
        sets[f"s{index}"] = members | {
            bot for bot in ("bot", "bot2") if rng.random() < 0.9
        }
    return sets


def test_cooccurring_pairs_match_brute_force(at_scale):
    owners = generate_overlapping_sets(9)
    rows = [
        (owner, item) for item, item_owners in owners.items() for owner in item_owners
    ]
    expected = [
        (a, b, len(owners[a] & owners[b]), len(owners[a]), len(owners[b]))
        for a, b in combinations(sorted(owners), 2)
        if len(owners[a] & owners[b]) >= 2
    ]
    result = find_cooccurring_pairs(
        create_small_dataframe(at_scale, rows, "owner string, item string")
    )
    assert_rows(result, expected)


def test_cooccurrence_avoids_pair_explosion_for_hot_owner(spark):
    """Pairing the hot owner's items would produce five billion rows."""
    hot_owner_df = spark.range(100_000).selectExpr("-1L AS owner", "id AS item")
    regular_df = spark.range(100_000).selectExpr("id DIV 2 AS owner", "id AS item")
    assert find_cooccurring_pairs(hot_owner_df.union(regular_df)).count() == 50_000


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(1, 5), 10), (Fraction(1, 2), 1)]
)
def test_similar_sets_match_brute_force(at_scale, threshold, min_size):
    sets = generate_overlapping_sets(10)
    rows = [(name, member) for name, members in sets.items() for member in members]
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= min_size), 2
        )
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    members = create_small_dataframe(at_scale, rows, "set string, member string")
    assert expected
    assert_rows(find_similar_sets(members, threshold, min_size), expected)


def test_member_shared_by_all_sets_generates_no_candidate_pairs(spark):
    """Pairing all sets containing the crawler would produce 200 million candidates."""
    regular_df = spark.range(200_000).selectExpr(
        "id DIV 10 AS set", "id DIV 20 * 10 + id % 10 AS member"
    )
    crawler_df = spark.range(20_000).selectExpr("id AS set", "-1L AS member")
    assert (
        find_similar_sets(regular_df.union(crawler_df), Fraction(1, 5), 10).count()
        == 10_000
    )


def test_multiple_members_shared_by_all_sets_generate_no_candidate_pairs(spark):
    """Four of each set's 20 members appear in all 20,000 sets."""
    regular_df = spark.range(320_000).selectExpr(
        "id DIV 16 AS set", "id DIV 32 * 16 + id % 16 AS member"
    )
    crawlers_df = spark.range(80_000).selectExpr(
        "id DIV 4 AS set", "-1 - id % 4 AS member"
    )
    pairs = find_similar_sets(regular_df.union(crawlers_df), Fraction(1, 5), 10)
    assert_rows(pairs.groupBy("shared").count(), [(20, 10_000)])


def test_blockwise_inverse_matches_numpy(at_scale, monkeypatch):
    monkeypatch.setattr(matrices, "BLOCK_SIDE", 4)
    rng = np.random.default_rng(1)
    matrix = np.eye(10) - rng.random((10, 10)) * (rng.random((10, 10)) < 0.12) / 4
    entries = [(int(i), int(j), matrix[i, j]) for i, j in np.argwhere(matrix)]
    inverse = np.zeros_like(matrix)
    matrix_df = create_small_dataframe(
        at_scale, entries, "row long, column long, value double"
    )
    for row, column, value in matrices.invert_matrix(matrix_df, 10).collect():
        inverse[row, column] = value
    assert np.allclose(inverse, np.linalg.inv(matrix))
