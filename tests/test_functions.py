"""Tests for parsing, exact arithmetic, date/time and list functions. The malformed inputs are synthetic."""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from pyspark.sql import functions as F

from filmstrata.functions import arithmetic, parsing, text, times
from filmstrata.session import create_small_df
from tests.support import settings


def evaluate(spark, values, expression, data_type="string"):
    df = create_small_df(spark, ({"x": value} for value in values), f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, cases, expression, data_type))) == cases


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_integers(spark, ansi):
    valid_cases = {
        "81.0": 81,
        "92.5": 93,
        "-92.5": -93,
        "2.5e6": 2_500_000,
        " 7 ": 7,
        ".5": 1,
        "5.": 5,
        "+3": 3,
        "0e99": 0,
        "0.49999999999999999999999999999999999999999": 0,
        "1e-99999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "1,500",
        "1.5d",
        "NaN",
        "1997-08-20",
        "\t4",
        "4\n",
        ".",
        "1e",
        "1e99999999999",
    ]
    overflow_inputs = ["9223372036854775808", "9223372036854775807.5", "1e30"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark,
            parsing.try_integer("x"),
            {**valid_cases, **dict.fromkeys(invalid_inputs + overflow_inputs)},
        )


def test_decimals_must_fit_precision_after_rounding(spark):
    cases = {
        "3.55": Decimal("3.6"),
        "-9.94": Decimal("-9.9"),
        "9.95": None,
        "10.0": None,
        "four": None,
    }
    assert_maps(spark, F.expr(parsing.try_number_sql("x", "decimal(2,1)")), cases)


def test_parses_doubles(spark):
    cases = {
        "3e-06": 3e-06,
        " 8.3": 8.3,
        "7,5": None,
        "1.5d": None,
        "Infinity": None,
        "1e999": None,
        "0x1p3": None,
    }
    assert_maps(spark, parsing.try_double("x"), cases)


def test_parses_iso_dates(spark):
    valid_cases = {"2004-3-7": date(2004, 3, 7), " 2000-02-29 ": date(2000, 2, 29)}
    invalid_inputs = [
        "1995",
        "1995-01",
        "1900-02-29",
        "1995-13-45",
        "2000-01-05 10:00",
        "95-01-05",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        parsing.try_iso_date("x"),
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_parses_long_format_dates(spark):
    valid_cases = {
        "September 5, 2021": date(2021, 9, 5),
        " dECEMBER 31, 1999 ": date(1999, 12, 31),
    }
    invalid_inputs = [
        "Sep 5, 2021",
        "February 30, 2020",
        "May 0, 2020",
        "May 5 2021",
        "May  5, 2021",
        "2021-09-05",
    ]
    assert_maps(
        spark,
        parsing.try_long_date("x"),
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_epoch_dates_use_utc_regardless_of_session_time_zone(spark):
    cases = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        253_402_300_799: date(9999, 12, 31),
        253_402_300_800: None,
        -(2**63): None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_maps(spark, times.epoch_date("x"), cases, "bigint")


def test_boundaries_between_ignores_daylight_saving(spark):
    end = times.at(datetime(2024, 3, 10, 3, 1))
    cases = {
        datetime(2024, 3, 10, 2, 59): 1,
        datetime(2024, 3, 10, 3, 0): 0,
        datetime(2024, 3, 9, 3, 59): 24,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_maps(
            spark,
            times.boundaries_between("hour", F.col("x"), end),
            cases,
            "timestamp_ntz",
        )


@examples(max_examples=10, deadline=None)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.integers(-(2**63), 2**63 - 1), strategies.integers(1, 2**63 - 1)
        )
    ),
    strategies.integers(0, 2),
)
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs, scale):
    pairs = [
        *pairs,
        (1005, 1000),
        (-1, 2),
        (1, 8),
        (-1, 8),
        (125 * 10**15 - 1, 10**18),
        (5 * 10**17 - 1, 10**18),
    ]
    ratio = arithmetic.rounded_ratio(F.col("x")[0], F.col("x")[1], scale)
    expected = [round_half_away_from_zero(Fraction(*pair), scale) for pair in pairs]
    assert evaluate(spark, map(list, pairs), ratio, "array<bigint>") == list(
        map(float if scale else int, expected)
    )


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(
        spark, [0, None], arithmetic.rounded_ratio(F.lit(1), F.col("x"), 2), "bigint"
    ) == [None, None]


def test_mean_rating_rounds_exactly_at_and_near_ties(spark):
    count = 10**11
    totals = [
        thousandths * count // 100 + offset
        for thousandths in range(-9895, 9900, 10)
        for offset in (-1, 0, 1)
    ]
    mean = arithmetic.rounded_rating(
        arithmetic.mean_of_tenths(F.col("x"), F.lit(count))
    )
    expected = [
        float(round_half_away_from_zero(Fraction(total, 10 * count), 2))
        for total in totals
    ]
    assert evaluate(spark, totals, mean, "bigint") == expected


def test_split_uses_literal_delimiter_and_keeps_empty_tokens(spark):
    assert_maps(
        spark,
        text.pieces("x", "|"),
        {"a| b||a\t|": ["a", "b", "", "a\t", ""], "": [""], None: None},
    )


def test_extracts_names_from_json_array(spark):
    cases = {
        """[{'id': 1, 'name': ' Drama'}, {"name": "Kid's"}, {'id': 2}, {'name': ''}]""": [
            " Drama",
            "Kid's",
            "",
        ],
        "[]": [],
        "[{'name': 'Drama'}, {'name': None}]": None,
        "[{'name': 'Drama'}, {'name': 'Co": None,
        "{'name': 'Drama'}": None,
        "[{'name': 'Drama'}] and more": None,
        "[{'name': 'Drama'}]] and more": None,
        "[{'name': 'Drama'}], [{'name': 'War'}]": None,
        "[{'name': 'Drama'}], [{'name': 'War'}]]": None,
        "": None,
    }
    assert_maps(spark, text.json_names("x"), cases)


def test_stripped_names_keeps_unparsed_fragments(spark):
    cases = {
        "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'nam": ["Drama", "id: 2", "nam"],
        "[]": [],
    }
    assert_maps(spark, text.stripped_names("x"), cases)


def test_row_json_omits_nulls_and_round_trips(spark):
    values = ['a "b"\\\n😀', None]
    assert [
        json.loads(record) for record in evaluate(spark, values, text.row_json(["x"]))
    ] == [{"x": values[0]}, {}]
