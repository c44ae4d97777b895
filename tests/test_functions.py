"""Tests for column expressions against known values and Python equivalents."""

import random

import pytest
from pyspark.sql.functions import array, col
from pyspark.sql.types import DoubleType, IntegerType

from larder.functions.numeric import round_half_even, rounded_ratio
from larder.functions.text import (
    clean_name,
    format_decimal,
    parse_number,
    format_percentage,
)
from larder.functions.waste import advice, class_name, discount_ratio, predicted_class
from tests.made_up import INF, NAN


@pytest.fixture
def evaluate(frame):
    """Return a function that evaluates an expression on rows with columns named ``a``, ``b``, ..."""

    def run(expression, data_type, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        schema = ", ".join(f"{name} {data_type}" for name in "abc"[: len(rows[0])])
        return [row[0] for row in frame(schema, rows).select(expression).collect()]

    return run


def test_discount_ratio_is_clipped_at_zero_and_null_for_invalid_prices(evaluate):
    prices = [
        (150.0, 136.0),
        (100.0, 120.0),
        (100.0, -50.0),
        (0.0, 5.0),
        (100.0, None),
        (NAN, 1.0),
        (1.0, INF),
    ]
    actual = evaluate(discount_ratio(col("a"), col("b")), "double", prices)
    assert actual == [14 / 150, 0.0, 1.5, None, None, None, None]


@pytest.mark.parametrize("digits", [1, 2])
def test_format_decimal_rounds_exact_binary_value(evaluate, digits):
    rng = random.Random(digits)
    values = [n / 1000 for n in range(-1500, 1500, 5)] + [
        n / 8 for n in range(950, 980)
    ]
    values += [
        rng.uniform(-1, 1) * 10.0**power for power in range(-6, 19) for _ in range(20)
    ]
    values += [
        -0.0,
        999.995,
        0.999,
        1e15 + 0.125,
        2.0**53 + 2,
        2.0**63,
        -(2.0**63),
        1e23,
        2e23,
        -1.7e308,
    ]
    assert evaluate(format_decimal(col("a"), digits), "double", values) == [
        f"{v:.{digits}f}" for v in values
    ]


def test_format_decimal_returns_null_for_non_finite_values(evaluate):
    assert (
        evaluate(format_decimal(col("a"), 2), "double", [None, NAN, INF, -INF])
        == [None] * 4
    )


def test_format_percentage_normalizes_negative_zero(evaluate):
    assert evaluate(format_percentage(col("a")), "double", [-0.0, 0.0625, 1.0]) == [
        "0.0%",
        "6.2%",
        "100.0%",
    ]


def test_ties_round_to_even(evaluate):
    assert evaluate(round_half_even(col("a"), 2), "double", [0.125, 0.375, -0.125]) == [
        0.12,
        0.38,
        -0.12,
    ]
    fractions = [(1, 20_000), (3, 20_000), (2, 3), (0, 0), (10**13 + 1, 2 * 10**17)]
    actual = evaluate(rounded_ratio(col("a"), col("b"), 4), "long", fractions)
    assert actual == [0.0, 0.0002, 0.6667, 0.0, 0.0001]


def test_clean_name_is_idempotent(evaluate):
    names = [" Meal ID ", "Op  Area", "\tÉQUIPE", ""]
    cleaned = ["meal_id", "op__area", "équipe", ""]
    assert evaluate(clean_name(col("a")), "string", names + cleaned) == cleaned * 2


def test_parse_number_accepts_only_plain_decimal_notation(evaluate):
    texts = ["12", "-007", "12.0", "+1", "1e3", "2147483648", "12\n", "Infinity"]
    assert evaluate(parse_number(col("a"), IntegerType()), "string", texts) == [
        12,
        -7,
        *[None] * 6,
    ]
    expected_doubles = [12.0, -7.0, 12.0, None, None, 2147483648.0, None, None]
    assert (
        evaluate(parse_number(col("a"), DoubleType()), "string", texts)
        == expected_doubles
    )


def test_probability_at_threshold_is_classified_as_low_waste(evaluate):
    label = predicted_class(col("a"))
    assert evaluate(
        array(class_name(label), advice(label)), "double", [0.5, 0.5000001, None]
    ) == [
        ["Low Waste", "standard_fulfilment"],
        ["High Waste", "reduce_discount_or_promote"],
        [None, None],
    ]
