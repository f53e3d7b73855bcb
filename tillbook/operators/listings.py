"""Fixed-width text output for the fact table, search results and the twelve reports."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.formatting import (
    FixedWidthColumn,
    FixedWidthLayout,
    NumberFormat,
    format_value,
)
from tillbook.operators.reports import REPORTS
from tillbook.operators.search import validate_searches, run_searches
from tillbook.schema import SALE_FIELDS, Star


class Listing(NamedTuple):
    """A header and a DataFrame of ``line`` rows, kept separate so the rows can stay partitioned."""

    header: str
    lines: DataFrame


def _right_aligned_cell(
    title: str, width: int, mask: NumberFormat | None = None, suffix: str = ""
) -> FixedWidthColumn:
    return FixedWidthColumn(title, width, right=True, mask=mask, suffix=suffix)


# Output layouts: titles, widths, alignment, number formats and the currency suffix.
_SALE_CELLS = (
    FixedWidthColumn("Invoice ID", 8),
    FixedWidthColumn("Customer ID", 9),
    FixedWidthColumn("Gender", 7),
    FixedWidthColumn("Age", 4),
    FixedWidthColumn("Category ID", 9),
    FixedWidthColumn("Quantity", 9),
    FixedWidthColumn("Price", 10),
    FixedWidthColumn("Payment Method ID", 15),
    FixedWidthColumn("Invoice Date", 13),
    FixedWidthColumn("Shopping Mall", 25),
)
_NUMERIC_TITLES = ("Age", "Category ID", "Quantity", "Price")
_REPORT_CELLS = {
    1: (
        FixedWidthColumn("Age Group", 10),
        FixedWidthColumn("Payment Method", 15),
        _right_aligned_cell("Frequency", 10),
    ),
    2: (
        FixedWidthColumn("Gender", 10),
        FixedWidthColumn("Age Group", 10),
        _right_aligned_cell("Frequency", 10),
    ),
    3: (
        FixedWidthColumn("Gender", 10),
        _right_aligned_cell("Average age", 15, NumberFormat("99999.99")),
        _right_aligned_cell("Frequency", 15),
    ),
    4: (
        FixedWidthColumn("Age Group", 10),
        _right_aligned_cell("Average Quantity Sold", 25),
    ),
    5: (
        FixedWidthColumn("Gender", 10),
        FixedWidthColumn("Category", 18),
        _right_aligned_cell("Frequency", 10),
    ),
    6: (
        FixedWidthColumn("Year", 6),
        FixedWidthColumn("Shopping Mall", 25),
        _right_aligned_cell("Revenue (TL)", 19, NumberFormat("999,999,999,999.99")),
    ),
    7: (
        FixedWidthColumn("Shopping Mall", 25),
        _right_aligned_cell("Total Revenue", 17, NumberFormat("999,999,999.99"), " TL"),
    ),
    8: (FixedWidthColumn("Shopping Mall", 25), _right_aligned_cell("Sales", 10)),
    9: (FixedWidthColumn("Customer ID", 15), _right_aligned_cell("Purchases", 10)),
    10: (FixedWidthColumn("Payment Method", 20), _right_aligned_cell("Frequency", 10)),
    11: (
        FixedWidthColumn("Category", 16),
        _right_aligned_cell("AVG Price", 15, NumberFormat("999999.99"), " TL"),
        _right_aligned_cell("AVG Quantity", 15, NumberFormat("999999.99")),
    ),
    12: (
        FixedWidthColumn("Category", 20),
        _right_aligned_cell(
            "Total Sales Amount", 16, NumberFormat("999,999,999.99"), " TL"
        ),
    ),
}
_HEADER_ENDINGS = {12: " "}

AMOUNT_REPORTS = tuple(
    n for n, cells in _REPORT_CELLS.items() if any(c.mask for c in cells)
)
COUNT_REPORTS = tuple(n for n in _REPORT_CELLS if n not in AMOUNT_REPORTS)
_AVERAGE_REPORTS = (3, 11)


def sale_layout(figures_right: bool = False) -> FixedWidthLayout:
    """Build the 109-character sales layout. ``figures_right`` right-aligns the numeric columns."""
    right_aligned_titles = _NUMERIC_TITLES if figures_right else ()
    return FixedWidthLayout(
        tuple(
            replace(cell, right=cell.title in right_aligned_titles)
            for cell in _SALE_CELLS
        )
    )


def format_sale_line(layout: FixedWidthLayout) -> Column:
    return layout.line(
        [format_value(F.col(field.name), field) for field in SALE_FIELDS]
    )


def sales_listing(sales: DataFrame, figures_right: bool = False) -> Listing:
    layout = sale_layout(figures_right)
    return Listing(layout.header, sales.select(format_sale_line(layout).alias("line")))


def search_results_listing(
    sales: DataFrame, searches: DataFrame, figures_right: bool = False
) -> Listing:
    """Return a listing with ``(search_id, invoice_id, line)`` for each match.

    A search without matches gets one line with its validation error or a no-records message.
    """
    layout = sale_layout(figures_right)
    matches = run_searches(sales, searches)
    matched_search_ids = matches.select("search_id").distinct()
    no_match_lines = (
        validate_searches(searches)
        .join(matched_search_ids, "search_id", "left_anti")
        .selectExpr(
            "search_id",
            "string(NULL)",
            "coalesce('Error: ' || reason, 'No records found.')",
        )
    )
    lines = matches.select(
        "search_id", "invoice_id", format_sale_line(layout).alias("line")
    )
    return Listing(layout.header, lines.union(no_match_lines))


def report_listing(star: Star, report_number: int, extra_digits: int = 0) -> Listing:
    """Format a report as text, preserving its order. ``extra_digits`` widens its number formats."""
    report_kwargs = {"decimals": 2} if report_number in _AVERAGE_REPORTS else {}
    report = REPORTS[report_number](star, **report_kwargs)
    layout = FixedWidthLayout(
        tuple(cell.widened(extra_digits) for cell in _REPORT_CELLS[report_number])
    )
    line = layout.line([F.col(name) for name in report.columns])
    header = layout.header + _HEADER_ENDINGS.get(report_number, "")
    return Listing(header, report.select(line.alias("line")))
