"""Locale-independent parsing of input strings into declared types. Never fails on invalid input."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.schema import SALE_COLUMNS, Field, Number, Text

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++) *+\z"
_DATE_PATTERN = r"\A *+[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4} *+\z"

COMPARABLE_NUMBER = "decimal(18,3)"
_OUT_OF_RANGE_BOUND = 10**14


def blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def sale_column(text: Column) -> Column:
    """Resolve ``text`` to a sale column name, ignoring ASCII case; null if there is no match."""
    name = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(name.isin(*SALE_COLUMNS), name)


def parse_date(text: Column) -> Column:
    """Parse a date string such as ``5-Aug-2022``; null if it is invalid."""
    trimmed = F.trim(text)
    month_name = F.translate(
        F.substring(trimmed, -8, 3), ascii_lowercase, ascii_uppercase
    )
    month = F.find_in_set(month_name, F.lit(",".join(MONTHS))).cast("string")
    iso = F.concat_ws(
        "-", F.substring(trimmed, -4, 4), month, F.substring_index(trimmed, "-", 1)
    )
    return F.when(text.rlike(_DATE_PATTERN), iso.try_cast("date"))


def parse_value(text: Column, field: Field) -> Column:
    """Parse ``text`` as the field's type; null if it is blank or invalid for that type.

    Numbers are rounded half away from zero before their precision is checked. Strings are checked
    by byte length and never modified.
    """
    if isinstance(field, Text):
        return F.when(F.octet_length(text).between(1, field.max_bytes), text)
    if isinstance(field, Number):
        return F.when(
            text.rlike(_NUMBER_PATTERN),
            text.try_cast(field.decimal_type).cast(field.spark_type),
        )
    return (
        F.try_to_date(F.trim(text), field.pattern)
        if field.pattern
        else parse_date(text)
    )


def comparable_number(text: Column) -> Column:
    """Parse ``text`` into a decimal that compares with any sale column as the exact number would.

    Sale columns have at most two decimal places, so any non-zero remainder after the second can
    be replaced by a single 5. Magnitudes beyond the range of every column are clamped.
    """
    truncated = F.regexp_replace(text, r"(?<=\.[0-9]{2})0*+[1-9][0-9]*+", "5")
    clamped = F.when(text.contains("-"), -_OUT_OF_RANGE_BOUND).otherwise(
        _OUT_OF_RANGE_BOUND
    )
    number = F.coalesce(
        truncated.try_cast(COMPARABLE_NUMBER), clamped.cast(COMPARABLE_NUMBER)
    )
    return F.when(text.rlike(_NUMBER_PATTERN), number)


def coerce(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the string columns named by ``fields`` to their declared types.

    Invalid values become null, and their column names are recorded in ``bad_columns``, a
    comma-separated list that is null when all values are valid. Other columns pass through.
    """
    raw_cols = {field.name: F.col(field.name) for field in fields}
    typed_cols = {field.name: F.col(f"_typed_{field.name}") for field in fields}
    parsed_df = df.withColumns(
        {f"_typed_{f.name}": parse_value(raw_cols[f.name], f) for f in fields}
    )
    invalid_names = [
        F.when((raw_cols[name] != "") & typed_cols[name].isNull(), name)
        for name in raw_cols
    ]
    result_df = parsed_df.select(
        *[
            typed_cols[name].alias(name) if name in typed_cols else name
            for name in df.columns
        ],
        F.concat_ws(",", *invalid_names).alias("bad_columns"),
    )
    return result_df.withColumn("bad_columns", blank_to_null(F.col("bad_columns")))
