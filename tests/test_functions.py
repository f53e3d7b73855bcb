"""Test parsing, rounding and formatting with ANSI mode on and off."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.odd_tables import DATE_TEXTS, NUMBER_TEXTS
from tests.support.one_at_a_time import RequestRejected, read_value
from tests.support.tables import collect_tuples
from tillbook.functions.formatting import (
    FixedWidthColumn,
    FixedWidthLayout,
    NumberFormat,
    date_text,
    short_decimal,
)
from tillbook.functions.measures import age_group, decade_group, mean
from tillbook.functions.parsing import coerce, comparable_number, sale_column
from tillbook.schema import Date, Number, Text
from tillbook.session import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def check_cases(spark, column_fn, dtype, cases):
    """Assert that ``column_fn`` maps each key of ``cases``, cast to ``dtype``, to its value."""
    df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("text"))
    assert (
        dict(collect_tuples(df.select("text", column_fn(F.col("text").cast(dtype)))))
        == cases
    )


@pytest.mark.parametrize(
    ("field", "kind"),
    [
        (Text("v", 3), 3),
        (Number("v", 3), (3, 0)),
        (Number("v", 8, 2), (8, 2)),
        (Date("v"), date),
    ],
)
def test_coercion_matches_exact_arithmetic(spark, field, kind):
    raw_values = [
        None,
        "",
        "abc",
        "abç",
        "0." + "0" * 2000 + "1",
        *NUMBER_TEXTS,
        *DATE_TEXTS,
    ]
    expected = []
    for raw_value in raw_values:
        try:
            expected.append((read_value(raw_value, kind), None))
        except RequestRejected:
            expected.append((None, "v"))
    df = spark.range(1).select(F.explode(F.lit(raw_values)).alias("v"))
    assert collect_tuples(coerce(df, [field])) == expected


def test_comparable_number_preserves_order_relative_to_column_values(spark):
    cases = {
        " 25.4 ": Decimal("25.4"),
        "12.340000": Decimal("12.34"),
        "12.34" + "0" * 60 + "1": Decimal("12.345"),
        "-12.34" + "9" * 60: Decimal("-12.345"),
        "9" * 60: 10**14,
        "-" + "9" * 60: -(10**14),
        "1e3": None,
    }
    check_cases(spark, comparable_number, "string", cases)


def test_column_names_ignore_ascii_case_only(spark):
    check_cases(
        spark,
        sale_column,
        "string",
        {"PriCe": "price", "prıce": None, "price ": None, None: None},
    )


def test_age_group_labels(spark):
    age_group_cases = {
        "25": "20 - 29",
        "5": "50 - 59",
        "100": "10 - 19",
        "-3": "-0 - -9",
        None: "0 - 9",
    }
    check_cases(spark, age_group, "int", age_group_cases)
    decade_cases = {
        "25": "20 - 29",
        "5": "0 - 9",
        "100": "100 - 109",
        "-1": "-10 - -1",
        None: None,
    }
    check_cases(spark, decade_group, "int", decade_cases)


def test_mean_rounds_once_with_ties_away_from_zero(spark):
    rows = [(201, 200), (-201, 200), (5 * 10**15 - 1, 10**18), (5, 2), (None, 0)]
    means_df = spark.createDataFrame(rows, "total bigint, n bigint").select(
        mean("total", "n", 2).cast("string"), mean("total", "n", 0).cast("string")
    )
    expected = [
        ("1.01", "1"),
        ("-1.01", "-1"),
        ("0.00", "0"),
        ("2.50", "3"),
        (None, None),
    ]
    assert collect_tuples(means_df) == expected


def test_price_and_date_formatting(spark):
    price_cases = {
        "10.50": "10.5",
        "600": "600",
        "0.05": ".05",
        "-0.5": "-.5",
        "0": "0",
        None: None,
    }
    check_cases(spark, short_decimal, "decimal(8,2)", price_cases)
    check_cases(
        spark,
        date_text,
        "date",
        {"0001-01-02": "02-JAN-0001", "2022-12-31": "31-DEC-2022", None: None},
    )


def test_number_format_masks(spark):
    cases = {
        "1234.565": "1,234.57",
        "-1234.565": "-1,234.57",
        "0.5": ".50",
        "-0.004": ".00",
        "9999.994": "9,999.99",
        "9999.995": "#########",
        "-10000": "#########",
        None: None,
    }
    check_cases(spark, NumberFormat("9,999.99").render, "decimal(20,3)", cases)


def test_fixed_width_columns_pad_and_truncate_by_code_point(spark):
    layout = FixedWidthLayout(
        (FixedWidthColumn("", 3), FixedWidthColumn("", 2, right=True, suffix="!"))
    )
    cases = {"😀": "😀   😀!", "a\r\nb": "a  a !", "1234": "12312!", None: "     !"}
    check_cases(spark, lambda text: layout.line([text, text]), "string", cases)
