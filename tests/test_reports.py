"""Test the twelve reports and their text output against hand-computed results."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.tables import physical_plan, collect_tuples
from tillbook.operators.listings import report_listing, sales_listing
from tillbook.operators.reports import REPORTS, SORTED_REPORTS
from tillbook.plans.exports import export_reports
from tillbook.session import settings
from tillbook.sources.tables import read_star

EXPECTED = {
    1: "0 - 9, Cash, 1; 10 - 19, Credit Card, 1; 20 - 29, Cash, 1; 20 - 29, Credit Card, 1; "
    "30 - 39, Cash, 1; 30 - 39, Credit Card, 1; 30 - 39, Debit Card, 1; 50 - 59, Cash, 2; "
    "60 - 69, Debit Card, 1",
    2: "Female, 20 - 29, 2; Female, 50 - 59, 2; Male, 10 - 19, 1; Male, 30 - 39, 3; "
    "Other, 60 - 69, 1; None, 0 - 9, 1",
    3: "Female, 26.75, 4; Male, 51.75, 4; None, None, 1; Other, 61.0, 1",
    4: "0 - 9, None; 10 - 19, 4; 20 - 29, 3; 30 - 39, 2; 50 - 59, 2; 60 - 69, 0",
    5: "Female, Books, 4; Female, Shoes, 3; Female, Toys, 1; Male, Shoes, 5; Male, Toys, 5; "
    "Male, Books, 1; Other, Books, 0; None, Toys, None",
    6: "2021, North Mall, 615.50; 2022, South Mall, 315.65; 2022, North Mall, 35.84; "
    "2023, East Mall, 1200.34; 2023, South Mall, 30.30; None, East Mall, 20.00",
    7: "East Mall, 4801.36; North Mall, 2000.20; South Mall, 376.25",
    8: "East Mall, 2; North Mall, 4; South Mall, 4",
    9: "C000001, 2; C000002, 2",
    10: "Cash, 5; Credit Card, 3; Debit Card, 2",
    11: "Books, 24.1875, 1.25; Shoes, 2300.4533333333334, 2.6666666666666665; Toys, 89.85, 3.0",
    12: "Books, 96.75; Shoes, 6901.36; Toys, 179.70",
}


@pytest.mark.parametrize("number", REPORTS)
def test_report_rows_and_sort_order(shop_star, number):
    rows = [
        ", ".join(map(str, row)) for row in collect_tuples(REPORTS[number](shop_star))
    ]
    assert (rows if number in SORTED_REPORTS else sorted(rows)) == EXPECTED[
        number
    ].split("; ")


def test_true_decades_option_groups_ages_by_decade(shop_star):
    groups = [
        row.age_group for row in REPORTS[2](shop_star, true_decades=True).collect()
    ]
    assert groups == [
        "0 - 9",
        "20 - 29",
        "50 - 59",
        "100 - 109",
        "30 - 39",
        "60 - 69",
        None,
    ]


@pytest.mark.parametrize(
    ("number", "header", "line"),
    [
        (
            3,
            "Gender        Average age      Frequency",
            "Female              26.75              4",
        ),
        (
            6,
            "Year  Shopping Mall                   Revenue (TL)",
            "      East Mall                              20.00",
        ),
        (
            7,
            "Shopping Mall                   Total Revenue",
            "East Mall                         4,801.36 TL",
        ),
        (9, "Customer ID     Purchases", "C000002                 2"),
        (
            11,
            "Category                 AVG Price   AVG Quantity",
            "Shoes                   2300.45 TL           2.67",
        ),
    ],
)
def test_report_listing_format(shop_star, number, header, line):
    listing = report_listing(shop_star, number)
    assert listing.header == header
    assert (line,) in collect_tuples(listing.lines)


def test_extra_digits_widen_header_and_lines_equally(shop_star):
    header, lines = report_listing(shop_star, 7, extra_digits=6)
    assert (
        {len(header)}
        == {len(line) for (line,) in collect_tuples(lines)}
        == {45 + len("999,999,")}
    )


def test_sales_listing_format(shop_star):
    sale = shop_star.sales.filter("invoice_id = 'I000005'")
    header, lines = sales_listing(sale)
    assert header.startswith(
        "Invoice Customer Gender Age Category Quantity Price     Payment Method "
    )
    tail = "1              05-AUG-2022  South Mall               "
    assert collect_tuples(lines) == [
        ("I000005 C000004  Female 5   3        1        .5        " + tail,)
    ]
    _, lines = sales_listing(sale, figures_right=True)
    assert collect_tuples(lines) == [
        ("I000005 C000004  Female    5        3        1        .5" + tail,)
    ]


def test_export_preserves_sort_order_across_part_files(spark, small_dir, tmp_path):
    star = read_star(spark, small_dir)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_reports(star, str(tmp_path), SORTED_REPORTS)
    for number in SORTED_REPORTS:
        report_dir = Path(tmp_path, REPORTS[number].__name__)
        part_files = sorted(report_dir.glob("lines/part-*"))
        header, lines = report_listing(star, number)
        assert len(part_files) > 1
        assert (report_dir / "header.txt").read_text() == header + "\n"
        exported_text = "".join(part_file.read_text() for part_file in part_files)
        assert exported_text == "".join(f"{row.line}\n" for row in lines.collect())


def test_export_fails_if_output_path_exists(shop_star, tmp_path):
    export_reports(shop_star, str(tmp_path), [8])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_reports(shop_star, str(tmp_path), [8])


def test_fact_table_is_column_pruned_and_aggregated_before_join(spark, small_dir):
    plan = physical_plan(REPORTS[12](read_star(spark, small_dir)))
    assert (
        "ReadSchema: struct<category_id:string,quantity:int,price:decimal(8,2)>" in plan
    )
    assert plan.index("Join") < plan.index("HashAggregate(keys=[category_id")
