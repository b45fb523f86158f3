"""Test column expressions and settings. The malformed values are synthetic."""

import csv
import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from spendlens.functions.dates import format_month, parse_date
from spendlens.functions.delimited import split_line, cast_field
from spendlens.functions.literals import literal
from spendlens.functions.numbers import safe_divide, rounded_ratio, to_cents
from spendlens.operators.cleaning import normalise_category
from spendlens.settings import DEFAULTS, Settings
from tests.sample_data import INVALID_DATES, EDGE_CASE_TEXTS
from tests.support import create_dataframe


def evaluate(spark, dtype, values, expression) -> list:
    return [
        row[0]
        for row in create_dataframe(spark, f"x {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def assert_maps(spark, dtype, expression, cases):
    assert evaluate(spark, dtype, cases, expression) == list(cases.values())


def test_literals_round_trip(spark):
    texts = [*filter(None, EDGE_CASE_TEXTS), "", "\\u0041%_"]
    values = [*texts, True, -3, 2**40, 0.1, -math.inf, Decimal("-1.50"), date(1, 2, 3)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parse_date_accepts_only_valid_dates(spark):
    valid = {
        "2025-8-2": date(2025, 8, 2),
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
    }
    invalid = dict.fromkeys(
        [*INVALID_DATES, "2030-13-40", "+2026-01-01", "२०२६-01-01", "12026-01-01"]
    )
    assert_maps(spark, "string", parse_date("x"), valid | invalid)


def test_month_labels_are_zero_padded(spark):
    assert_maps(
        spark,
        "date",
        format_month("x"),
        {date(2026, 3, 31): "2026-03", date(987, 1, 1): "0987-01", None: None},
    )


def test_to_cents_rounds_decimal_representation_half_away_from_zero(spark):
    cases = {
        1.005: "1.01",
        2.675: "2.68",
        -0.125: "-0.13",
        9999999999999998.0: "9999999999999998",
    }
    invalid = dict.fromkeys([1e16, math.nan, math.inf, None])
    assert_maps(
        spark,
        "double",
        to_cents("x"),
        {value: Decimal(text) for value, text in cases.items()} | invalid,
    )


@pytest.mark.parametrize("digits", [0, 1, 2, 4])
def test_rounded_ratio_is_exact(spark, digits):
    rng = random.Random(digits)
    pairs = [
        (rng.randint(-4000, 4000), rng.choice((-1, 1)) * rng.randint(1, 400))
        for _ in range(500)
    ]
    # Edge cases: an exact rounding tie, a value just below it, and a quotient that overflows a 64-bit integer.
    pairs += [
        (10**20, 2 * 10 ** (20 + digits)),
        (10**20 - 1, 2 * 10 ** (20 + digits)),
        (10**26, 3),
    ]
    df = create_dataframe(
        spark,
        "a decimal(28,0), b decimal(28,0)",
        [tuple(map(Decimal, pair)) for pair in pairs],
    )

    def expected(a, b):
        scaled = math.floor(abs(Fraction(a, b)) * 10**digits + Fraction(1, 2))
        return math.copysign(scaled / 10**digits, a * b)

    assert [row[0] for row in df.select(rounded_ratio("a", "b", digits)).collect()] == [
        expected(*p) for p in pairs
    ]


def test_ratios_are_null_on_a_zero_divisor(spark):
    for expression in (safe_divide("10", "x"), rounded_ratio("10", "x", 4)):
        assert_maps(spark, "int", expression, {2: 5.0, 0: None, None: None})


def test_categories_are_normalised(spark):
    cases = {
        " fuel": "Fuel",
        "TRAVEL": "Travel",
        "\tsHOPING ": "Shopping",
        "\u3000Grocery\u00a0\n": "Grocery",
        "Electronic": "Electronics",
        "Din ing": "Unknown",
        "a" + " " * 200_000 + "b": "Unknown",
        "Unknown": "Unknown",
        None: "Unknown",
    }
    assert_maps(spark, "string", normalise_category("x"), cases)


def test_split_line_matches_stdlib_csv_reader(spark):
    lines = [
        "a,b",
        ",",
        ' a ,"b,c","",""""',
        '"x\ny",z,',
        '"a""b"',
        "a\\,b",
        ",".join(['"q""q"'] * 20_000),
    ]
    assert evaluate(spark, "string", lines, split_line("x")) == [
        next(csv.reader([line])) for line in lines
    ]


def test_split_line_returns_null_for_malformed_quoting(spark):
    assert_maps(
        spark,
        "string",
        split_line("x"),
        dict.fromkeys(['"open', 'a"b', '"a"b,c', 'a, "b"', '"a" ,b', '"""']),
    )


def test_fields_are_cast_to_declared_type(spark):
    invalid = dict.fromkeys(
        [
            "",
            "NA",
            "+1",
            " 1",
            "1e3",
            "1.",
            ".5",
            "१",
            "1\n",
            "NaN",
            "Infinity",
            "9" * 400,
        ]
    )
    assert_maps(
        spark,
        "string",
        cast_field("x", "int"),
        {"-007": -7, "1.0": None, "2147483648": None} | invalid,
    )
    assert_maps(
        spark, "string", cast_field("x", "double"), {"-1.50": -1.5, "3": 3.0} | invalid
    )
    assert_maps(
        spark,
        "string",
        cast_field("x", "string"),
        {"N/A": None, "": None, "n/a": "n/a", " NA": " NA"},
    )


def test_settings_derive_periods_from_date_range():
    assert DEFAULTS.recent_from == date(2026, 5, 2)
    assert DEFAULTS.start_of_last(months=8) == date(2025, 12, 1)
    settings = Settings.from_mapping({"start": "2024-12-31", "end": "2025-02-01"})
    assert settings.months == ["2024-12", "2025-01", "2025-02"]
    with pytest.raises(ValueError, match="after its end"):
        Settings(start=date(2027, 1, 1))
