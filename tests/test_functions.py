"""Tests for column expressions, using hand-calculated expected values."""

import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from marginbook.functions import arithmetic, cells, dates, formatting
from marginbook.operators.weeks import with_label_date
from tests import plain
from tests.builders import parse_utc_timestamp


@pytest.fixture
def evaluate(spark):
    """Provide a helper that evaluates an expression on column ``x`` and maps each input to its result."""

    def evaluate_expression(expression, inputs):
        rows = (
            spark.createDataFrame(pa.table({"x": list(inputs)}))
            .select(expression)
            .collect()
        )
        return dict(zip(inputs, (row[0] for row in rows)))

    return evaluate_expression


def test_project_code(evaluate):
    expected = {
        "GS1-A 办公": "GS1-A",
        "GS1-A办公": "GS1-A办公",
        "MGS7 ISS8": "GS7",
        "GS-1 ISS8_b": "ISS8_b",
        "GS３²𠮷。": "GS３²𠮷",
        "gs1": None,
        "": None,
        None: None,
    }
    assert evaluate(cells.project_code("x"), expected) == expected


def test_project_code_with_custom_prefixes(evaluate):
    expected = {"FM12-A shop": "FM12-A", "A.7": "A.7", "AB7": None, "GS1": None}
    assert evaluate(cells.project_code("x", ["FM", "A."]), expected) == expected


def test_week_label(evaluate):
    expected = {
        "7/1-7/7": "7/1",
        "第3周 07/15": "07/15",
        "2024/7/1": "2024/7",
        "７/１": "７/１",
        "TBD": None,
        None: None,
    }
    assert evaluate(cells.week_label("x"), expected) == expected


def test_coerce_number_parses_finite_decimals_and_defaults_to_zero(evaluate):
    valid_cases = {
        " 2 ": 2,
        "4\t\n": 4,
        "1e3": 1000,
        "-3": -3,
        "+.5": 0.5,
        "6.": 6,
        "1.2E+02": 120,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "e3",
        "1e",
        "1,000",
        "8d",
        "2f",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "-1e999",
        "８",
        "1 2",
    ]
    expected = {**valid_cases, **dict.fromkeys(invalid_inputs, 0)}
    assert evaluate(cells.coerce_number("x"), expected) == expected


def test_safe_divide_returns_zero_unless_divisor_is_positive(evaluate):
    expected = {4.0: 2, 0.0: 0, -4.0: 0, None: 0}
    assert evaluate(arithmetic.safe_divide(lit(8.0), "x"), expected) == expected


def test_clip_preserves_null(evaluate):
    expected = {-5.0: 0, 0.5: 0.5, 5.0: 1, None: None}
    assert evaluate(arithmetic.clip("x", 0.0, 1.0), expected) == expected


def test_round_half_even_and_number_formatting_round_differently(evaluate):
    midpoints = [0.125, 1.005, 2.675]
    assert list(evaluate(arithmetic.round_half_even("x", 2), midpoints).values()) == [
        0.12,
        1.0,
        2.68,
    ]
    assert list(evaluate(formatting.number("x", 2), midpoints).values()) == [
        "0.12",
        "1.00",
        "2.67",
    ]


def test_fixed_point_rounds_half_away_from_zero(evaluate):
    expected = {
        99.996: Decimal("100.00"),
        -9.375: Decimal("-9.38"),
        1.0049999999: Decimal("1.01"),
        None: None,
    }
    assert (
        evaluate(arithmetic.to_fixed_point("x", "decimal(5,2)"), expected) == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value", [999.995, 1e40, float("inf")])
def test_fixed_point_raises_on_overflow(evaluate, configure, ansi, value):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(SparkRuntimeException, match="x does not fit"):
        evaluate(arithmetic.to_fixed_point("x", "decimal(5,2)"), [value])


def test_money_formatting(evaluate):
    expected = {-1234.5: "¥-1,234.50", 0.0: "¥0.00", None: "n/a"}
    assert evaluate(formatting.money("x"), expected) == expected


def test_truncate_name_counts_code_points(evaluate):
    expected = {
        "𠮷" * 50: "𠮷" * 50,
        "𠮷" * 51: "𠮷" * 50 + "...",
        " a ": " a ",
        None: None,
    }
    assert evaluate(formatting.truncate_name("x"), expected) == expected


def test_json_preserves_nulls_and_unicode(evaluate):
    documents = evaluate(formatting.json_object("x"), ["办公𠮷", None])
    assert "办公𠮷" in documents["办公𠮷"]
    assert json.loads(documents[None]) == {"x": None}


def test_utc_day(evaluate):
    expected = {
        parse_utc_timestamp("2024-06-30T23:59:59.999999"): date(2024, 6, 30),
        parse_utc_timestamp("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    assert evaluate(dates.utc_day("x"), expected) == expected


def test_label_date_resolves_to_latest_match_in_past_year(spark):
    cases = [
        ("7/1", date(2024, 7, 1), date(2024, 7, 1)),
        ("07/02", date(2024, 7, 1), date(2023, 7, 2)),
        ("12/30", date(2024, 1, 2), date(2023, 12, 30)),
        ("2/29", date(2025, 2, 28), date(2024, 2, 29)),
        ("2/29", date(2025, 3, 1), None),
        ("2/29", date(2024, 2, 28), None),
        ("4/31", date(2024, 7, 1), None),
        ("13/1", date(2024, 7, 1), None),
        ("2024/7", date(2024, 7, 1), None),
        ("７/１", date(2024, 7, 1), None),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], "week string, received_on date"
    )
    assert [tuple(row) for row in with_label_date(df).collect()] == cases


def test_period_defaults_to_month_to_date():
    assert str(dates.Period.of(end=date(2024, 2, 29))) == "2024-02-01 to 2024-02-29"
    assert dates.Period.of() == dates.Period(
        dates.today().replace(day=1), dates.today()
    )


def test_cell_parsing_matches_python_reference_on_random_input(evaluate):
    # Build synthetic inputs by randomly concatenating fragments of project codes and numbers.
    fragments = [
        "GS",
        "ISS",
        "gs",
        *"0189٣８²Ⅻ.+-_eEdfxp/, \t\n\x00\x1f　办𠮷\u0301",
        "0x",
        "NaN",
        "1e400",
    ]
    rng = random.Random(3)
    texts = list(
        {"".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(60_000)}
    )
    assert evaluate(cells.project_code("x"), texts) == {
        text: plain.find_project_code(text) for text in texts
    }
    assert evaluate(cells.coerce_number("x"), texts) == {
        text: plain.number(text) for text in texts
    }


def test_fixed_point_matches_decimal_arithmetic(evaluate):
    rng = random.Random(4)
    values = {
        rng.randint(-(10**digits), 10**digits) / divisor
        for digits in range(2, 13)
        for divisor in (200, 1000, 2080, 7777)
        for _ in range(500)
    }

    def to_expected_decimal(value: float) -> Decimal:
        return (
            Decimal(value)
            .quantize(Decimal("1e-6"), ROUND_HALF_UP)
            .quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    rounded = evaluate(arithmetic.to_fixed_point("x", "decimal(15,2)"), values)
    assert [
        (value, rounded[value])
        for value in values
        if rounded[value] != to_expected_decimal(value)
    ] == []
