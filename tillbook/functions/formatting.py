"""Locale-independent value formatting for listings, reports and log messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.measures import MONEY, year_label
from tillbook.functions.parsing import MONTHS
from tillbook.schema import Date, Field, Number


def date_text(day: Column) -> Column:
    """Format a date as DD-MON-YYYY, e.g. ``05-AUG-2022``."""
    month = F.substring(F.lit("-" + "-".join(MONTHS) + "-"), F.month(day) * 4 - 3, 5)
    return F.concat(
        F.lpad(F.day(day).cast("string"), 2, "0"), month, year_label(F.year(day))
    )


def _with_sign(value: Column, digits: Column) -> Column:
    return F.concat(F.when(value < 0, "-").otherwise(""), digits)


def short_decimal(value: Column) -> Column:
    """Format a decimal without leading or trailing zeros: ``10.5``, ``600``, ``-.5``, ``0``."""
    digits = F.rtrim(F.trim(F.abs(value).cast("string"), F.lit("0")), F.lit("."))
    return F.when(value == 0, "0").otherwise(_with_sign(value, digits))


def format_value(value: Column, field: Field) -> Column:
    """Format a value as a string according to its field type, preserving nulls."""
    if isinstance(field, Date):
        return date_text(value)
    if isinstance(field, Number) and field.decimals:
        return short_decimal(value)
    return value.cast("string")


@dataclass(frozen=True)
class NumberFormat:
    """A number format with two decimal places, such as ``99999.99`` or ``999,999,999.99``."""

    pattern: str

    def render(self, value: Column) -> Column:
        """Format a number, rounding half away from zero. Overflow renders as ``#`` characters."""
        rounded = value.cast(MONEY)
        abs_value = F.abs(rounded)
        digits = (
            F.format_number(abs_value, 2)
            if "," in self.pattern
            else abs_value.cast("string")
        )
        overflows = F.length(abs_value.cast("string")) > len(
            self.pattern.replace(",", "")
        )
        return F.when(overflows, "#" * (len(self.pattern) + 1)).otherwise(
            _with_sign(rounded, F.ltrim(digits, F.lit("0")))
        )

    def widened(self, extra_digits: int) -> NumberFormat:
        integer_part, _, decimals = self.pattern.partition(".")
        max_value = 10 ** (integer_part.count("9") + extra_digits) - 1
        return NumberFormat(
            f"{max_value:,}.{decimals}"
            if "," in integer_part
            else f"{max_value}.{decimals}"
        )


@dataclass(frozen=True)
class FixedWidthColumn:
    """A column in a fixed-width line. Long values are truncated and nulls render as spaces."""

    title: str
    width: int
    right: bool = False
    mask: NumberFormat | None = None
    suffix: str = ""

    def heading(self) -> str:
        width = self.width + len(self.suffix)
        return (self.title.rjust if self.right else self.title.ljust)(width)[:width]

    def render(self, value: Column) -> Column:
        text = self.mask.render(value) if self.mask else value.cast("string")
        padded = (F.lpad if self.right else F.rpad)(
            F.coalesce(text, F.lit("")), self.width, " "
        )
        return F.concat(padded, F.lit(self.suffix)) if self.suffix else padded

    def widened(self, extra_digits: int) -> FixedWidthColumn:
        """Return a copy that fits ``extra_digits`` more digits, or ``self`` if it has no mask."""
        if self.mask is None:
            return self
        mask = self.mask.widened(extra_digits)
        extra_width = len(mask.pattern) - len(self.mask.pattern)
        return replace(self, mask=mask, width=self.width + extra_width)


@dataclass(frozen=True)
class FixedWidthLayout:
    """A fixed-width line layout with no delimiters. Line breaks in values become spaces."""

    cells: tuple[FixedWidthColumn, ...]

    @property
    def header(self) -> str:
        return "".join(cell.heading() for cell in self.cells)

    def line(self, values: Sequence[Column]) -> Column:
        cells = zip(self.cells, values, strict=True)
        line = F.concat(*[cell.render(value) for cell, value in cells])
        for line_break in "\r\n":
            line = F.replace(line, F.lit(line_break), F.lit(" "))
        return line
