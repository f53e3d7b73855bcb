"""Measures and labels shared across reports. Monetary values are always exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
PRICE_CENTS = "bigint(price * 100)"

_LOW_BITS = 20


def _cents_sum(cents_expr: str) -> Column:
    """Sum integer cents exactly as ``MONEY``; null if there are no non-null values.

    A wide decimal sum allocates per row, and a single 64-bit sum could overflow on a large fact
    table. Summing the high and low bits separately avoids both, even for trillions of sales.
    """
    high_sum = f"CAST(sum(shiftright({cents_expr}, {_LOW_BITS})) AS decimal(20,0))"
    low_sum = f"sum(({cents_expr}) & {2**_LOW_BITS - 1})"
    return F.expr(f"CAST(({high_sum} * {2**_LOW_BITS} + {low_sum}) * 0.01 AS {MONEY})")


def price_sum(multiplier: str = "1") -> Column:
    """Sum prices, each multiplied by the integer SQL expression ``multiplier``."""
    return _cents_sum(f"{PRICE_CENTS} * {multiplier}")


def amount_sum(multiplier: str = "1") -> Column:
    """Sum quantity times price, skipping sales where either is null."""
    return price_sum(f"quantity * {multiplier}")


def money_or_zero(value: Column) -> Column:
    return F.coalesce(value.cast(MONEY), F.lit(0).cast(MONEY))


def revenue_measures() -> list[Column]:
    """Return aggregate expressions for the sales count and both definitions of revenue."""
    return [
        F.count("*").alias("num_sales"),
        price_sum().alias("price_total"),
        amount_sum().alias("amount"),
    ]


def mean(sum_col: str, count_col: str, decimals: int | None = None) -> Column:
    """Compute the mean from a sum column and a count column; null if the count is zero.

    Returns a double, or an exact decimal rounded half away from zero if ``decimals`` is set.
    Rounding uses integer division to avoid double rounding errors.
    """
    if decimals is None:
        return F.try_divide(F.col(sum_col).cast("double"), F.col(count_col))
    scale = 10**decimals
    doubled_sum = f"abs(CAST({sum_col} AS decimal(30,2))) * {2 * scale}"
    scaled_mean = f"({doubled_sum} + {count_col}) DIV nullif(2 * {count_col}, 0) * if({sum_col} < 0, -1, 1)"
    return (F.expr(scaled_mean).cast("decimal(20,0)") / scale).cast(
        f"decimal(20,{decimals})"
    )


def age_group(age: Column) -> Column:
    """Return the age bucket label used in reports, derived from the age's first character.

    This is the correct decade only for ages 10 to 99: 5 maps to ``50 - 59``, 100 to ``10 - 19``
    and null to ``0 - 9``.
    """
    first_char = F.substring(age.cast("string"), 1, 1)
    return F.concat_ws("", first_char, F.lit("0 - "), first_char, F.lit("9"))


def decade_group(age: Column) -> Column:
    """Return the age's actual decade, such as ``0 - 9`` or ``100 - 109``, preserving nulls."""
    start = age.cast("bigint") - F.pmod(age, 10)
    return F.concat(start.cast("string"), F.lit(" - "), (start + 9).cast("string"))


def year_label(year: Column) -> Column:
    """Format a calendar year, zero-padded to at least four digits."""
    digits = year.cast("string")
    return F.when(year.between(0, 999), F.lpad(digits, 4, "0")).otherwise(digits)


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)
