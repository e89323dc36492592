"""Tests for column expressions against hand-computed cases and Python's arithmetic and parsers."""

import json
import math
import re
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macroseries.functions import payloads
from macroseries.functions.arithmetic import (
    round_half_away,
    round_half_even,
    rounded_percent_change,
)
from macroseries.functions.parsing import parse_date, parse_number
from macroseries.functions.regimes import classify_regime, stress_flag
from macroseries.functions.statistics import correlation, sample_stddev, slope
from tests.support import make_df

few_examples_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, type_name="string"):
    df = make_df(spark, [(value,) for value in values], f"x {type_name}")
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("rounding", "mode"),
    [(round_half_away, ROUND_HALF_UP), (round_half_even, ROUND_HALF_EVEN)],
)
@few_examples_settings
@given(units=st.lists(st.integers(-(10**11), 10**11), min_size=100, max_size=100))
def test_rounding_matches_decimal_arithmetic(spark, rounding, mode, units):
    decimals = [
        Decimal(10 * unit + digit).scaleb(-5)
        for unit in units
        for digit in (0, 4, 5, 6)
    ]
    expected = [float(value.quantize(Decimal("0.0001"), mode)) for value in decimals]
    assert evaluate(spark, rounding("x", 4), map(float, decimals), "double") == expected


def test_rounding_tolerates_float_error_and_avoids_negative_zero(spark):
    values = [1.005, 0.125 - 1e-12, -0.125 + 1e-12, 0.1249999, -0.001, None]
    rounded = evaluate(spark, round_half_away("x", 2), values, "double")
    assert list(map(repr, rounded)) == ["1.01", "0.13", "-0.13", "0.12", "0.0", "None"]


@pytest.mark.parametrize("rounding", [round_half_away, round_half_even])
def test_rounding_leaves_very_large_values_unchanged(spark, rounding):
    values = [4e11, -4e11, 1e10 + 0.25, 2.0**53, 1e300, 1.7e308, math.inf]
    for column in ("x", F.col("x")):
        assert evaluate(spark, rounding(column, 4), values, "double") == values


def test_parse_date_accepts_only_valid_day_first_dates(spark):
    valid = {
        "02/01/2024": date(2024, 1, 2),
        "2/1/2024": date(2024, 1, 2),
        "1/1/0001": date(1, 1, 1),
    }
    # Synthetic inputs that are deliberately invalid.
    invalid = [
        None,
        "",
        "29/02/2023",
        "2024-01-02",
        "02/01/24",
        " 2/1/2024",
        "2/1/2024\n",
        "1/13/2024",
    ]
    invalid += [
        "00/01/2024",
        "1/1/0000",
        "002/01/2024",
        "２/1/2024",
        "2/1/2024 00:00",
        "1/2/3/2024",
    ]
    assert evaluate(spark, parse_date("x"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@few_examples_settings
@given(
    texts=st.lists(
        st.text("0123456789.eE+- ,dfx\t", max_size=6), min_size=300, max_size=300
    )
)
def test_parse_number_follows_decimal_grammar(spark, texts):
    def parse_expected(text):
        pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
        return (
            float(text)
            if re.fullmatch(pattern, text) and math.isfinite(float(text))
            else None
        )

    texts += [
        "NaN",
        "Infinity",
        "inf",
        "0x1p3",
        "1e999",
        "−0.5",
        "４.５",
        "1\n",
        "9" * 5000 + "x",
    ]
    assert evaluate(spark, parse_number("x"), texts) == [
        parse_expected(text) for text in texts
    ]


# Synthetic JSON documents, both valid and deliberately malformed.
DOCUMENTS = [
    *[
        "[]",
        " {} ",
        "null",
        "1",
        '"text"',
        "[1, [2], null]",
        '[{"a": 1, "a": 2}]',
        "[{}, {}]",
    ],
    *[
        "",
        " ",
        "[",
        "[1,]",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[],[]]",
        "{'a': 1}",
        "[NaN]",
        "[01]",
    ],
    *[
        '["a\tb"]',
        '[{"data": "1"}, null]',
        '[{"data": "1"}, 1]',
        '[[{"data": "1"}]]',
        "[] // no",
    ],
    *['1,"end of document"] <html>', '[],[{"data":"end of document"}]] <html>'],
]


def parse_strict_json(text):
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return []


def test_json_validation_matches_strict_parser(spark):
    parsed = [parse_strict_json(text) for text in DOCUMENTS]
    arrays = [
        result[0] if result and isinstance(result[0], list) else None
        for result in parsed
    ]
    lengths = [None if array is None else len(array) for array in arrays]
    is_object_array = [
        a is not None and all(isinstance(item, dict) for item in a) for a in arrays
    ]
    assert evaluate(spark, payloads.is_valid_json("x"), DOCUMENTS) == list(
        map(bool, parsed)
    )
    assert evaluate(spark, payloads.array_length("x"), DOCUMENTS) == lengths
    assert (
        evaluate(spark, payloads.parse_raw_records("x").isNotNull(), DOCUMENTS)
        == is_object_array
    )


def test_classify_regime_uses_rounded_change(spark):
    cases = {
        (None, 5.0): (None, "normal", 0),
        (0.0, 5.0): (None, "normal", 0),
        (5.0, 5.0495): (0.99, "normal", 0),
        (5.0, 4.95): (-1.0, "elevated", 0),
        (5.0, 5.0997): (1.99, "elevated", 0),
        (5.0, 5.0998): (2.0, "shock_up", 1),
        (5.0, 4.9): (-2.0, "shock_down", 1),
        (-5.0, 5.0): (-200.0, "shock_down", 1),
    }
    change_pct = rounded_percent_change("value", "base")
    classified_df = make_df(spark, list(cases), "base double, value double").select(
        change_pct, classify_regime(change_pct), stress_flag(change_pct)
    )
    assert list(map(tuple, classified_df.collect())) == list(cases.values())


def test_classify_regime_accepts_custom_thresholds_and_labels(spark):
    regime = classify_regime(
        "x", shock=5, elevated=3, labels=["up", "down", "busy", "quiet"]
    )
    changes = [5.0, -5.0, -3.0, 2.0, None]
    assert evaluate(spark, regime, changes, "double") == [
        "up",
        "down",
        "busy",
        "quiet",
        "quiet",
    ]


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).select(F.lit(0.1).alias("held"), "id")
    stats_df = df.agg(
        sample_stddev("held"), correlation("held", "id"), slope("held", "id")
    )
    assert tuple(stats_df.first()) == (0.0, None, None)
