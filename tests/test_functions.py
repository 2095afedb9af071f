"""Edge-case tests for column expressions, run in a session time zone that observes DST."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import lit

from tallyhouse.functions import times
from tallyhouse.functions.money import sum_amounts, to_cents
from tallyhouse.functions.ratios import divide_round_half_up, safe_divide
from tests.support import at


@pytest.fixture
def value_of(at_scale):
    return lambda column: at_scale.range(1).select(column).first()[0]


def time(iso_timestamp: str) -> Column:
    return times.time_literal(at(iso_timestamp))


def test_money_arithmetic_has_no_floating_point_error(spark, value_of):
    assert spark.range(1_000).agg(sum_amounts(lit(0.1))).first()[0] == 100.0
    assert value_of(to_cents(lit(-1.15))) == -115


def test_division_by_zero_returns_null(value_of):
    assert value_of(safe_divide(lit(1), lit(0))) is None
    assert value_of(divide_round_half_up(lit(1), lit(0))) is None


@pytest.mark.parametrize(
    ("numerator", "nearest"), [(201, 101), (-201, -101), (200, 100), (0, 0)]
)
def test_halves_round_away_from_zero(value_of, numerator, nearest):
    assert value_of(divide_round_half_up(lit(numerator), lit(2))) == nearest


def test_weeks_start_on_monday(value_of):
    assert value_of(times.week_of(time("2023-12-31 23:59:59"))) == date(2023, 12, 25)
    assert value_of(times.week_of(time("2024-01-01"))) == date(2024, 1, 1)


def test_time_functions_are_unaffected_by_dst_transition(value_of):
    dst_gap_time = time("2024-03-10 02:30")
    assert value_of(times.format_key_time(dst_gap_time)) == "20240310_023000"
    assert value_of(times.parse_key_time(lit("20240310_023000"))) == at(
        "2024-03-10 02:30"
    )
    assert (
        value_of(times.micros_between(time("2024-03-10"), time("2024-03-11")))
        == 86_400e6
    )


@pytest.mark.parametrize(
    ("moment", "start"),
    [
        ("2024-03-10 05:59:59.999999", "2024-03-10 00:00"),
        ("2024-03-10 06:00", "2024-03-10 06:00"),
        ("1969-12-31 23:59:59.5", "1969-12-31 18:00"),
    ],
)
def test_time_bucket_includes_start_and_excludes_end(value_of, moment, start):
    bucket_size = timedelta(hours=6)
    assert value_of(
        times.time_bucket_start(
            times.time_bucket_index(time(moment), bucket_size), bucket_size
        )
    ) == at(start)
