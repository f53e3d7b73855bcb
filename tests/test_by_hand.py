"""Hand-computed results on small synthetic datasets covering nulls, ties and boundary values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.shop import make_insert_args
from tests.support.tables import assert_same_rows, write_tables
from tillbook.queries import analytics, changes, checks, loading, reports, streams
from tillbook.sources.flat_files import HEADER

CATEGORIES = [("1", "Books"), ("2", "Toys"), ("3", "Books"), ("4", None), ("5", "Hats")]
PAYMENT_METHODS = [("1", "Cash"), ("2", "Card"), ("3", None)]
BAD_GENDER = "Invalid data: Gender must be either Male or Female"
BAD_AGE = "Invalid data: Age must be in the range of 0 - 100"
BAD_QUANTITY = "Invalid data: Quantity must be greater than 0"
BAD_PRICE = "Invalid data: Price must be greater than 0"

MONEY = "decimal(38,2)"
SALE_TYPES = "string string string int string int decimal(8,2) string date string"
DAY = date(2024, 1, 31)
SALE_DEFAULTS = {
    "customer": "C1",
    "gender": "Male",
    "age": 30,
    "category": "1",
    "quantity": 1,
    "price": 10,
    "payment": "1",
    "day": DAY,
    "mall": "North",
}


def make_sale(invoice_id, **overrides):
    values = SALE_DEFAULTS | overrides
    price = None if values["price"] is None else Decimal(values["price"])
    return (invoice_id, *(values | {"price": price}).values())


def sales(columns, *rows):
    """Build sales with IDs I0, I1, ..., overriding the defaults for the given columns."""
    return [
        make_sale(f"I{n}", **dict(zip(columns.split(), row)))
        for n, row in enumerate(rows)
    ]


def insert(seq, requested_at=None, **overrides):
    return (seq, *make_insert_args(**overrides), None, requested_at)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, types, expected, **tables):
        dimensions = {"categories": CATEGORIES, "payment_methods": PAYMENT_METHODS}
        result_df = query(spark, write_tables(tmp_path, **dimensions, **tables))
        assert [dtype for _, dtype in result_df.dtypes] == types.split()
        assert_same_rows(result_df, expected)

    return assert_query_result


def test_insert_dry_run(check):
    valid = [
        make_sale("A", age=0),
        make_sale(None, age=100, price="0.01"),
        make_sale("A", **dict.fromkeys(SALE_DEFAULTS)),
    ]
    invalid = [
        (make_sale("B", gender="Male ", age=101), BAD_GENDER),
        (make_sale("C", age=-1, quantity=0), BAD_AGE),
        (make_sale("D", quantity=0, price=0), BAD_QUANTITY),
        (make_sale("E", price=0), BAD_PRICE),
        (make_sale("E", price=0), BAD_PRICE),
    ]
    expected = [(*row, -20001, message) for row, message in invalid]
    staged = valid + [row for row, _ in invalid]
    types = f"{SALE_TYPES} int string"
    check(checks.validate_sales_insert, types, expected, staged_invoices=staged)


def test_update_dry_run(check):
    updates = [
        ("A", "AGE", "100.49"),
        ("A", "age", "100.5"),
        ("B", "price", "5"),
        ("B", "age", ""),
        ("A", "price", "0.004"),
        ("A", "age", "999.5"),
        ("A", "age ", "1"),
        ("Z", "age", "1"),
    ]
    check(
        checks.validate_sales_update,
        "bigint string int string",
        [
            (0, "A", None, None),
            (1, "A", -20002, BAD_AGE),
            (2, "B", -20002, BAD_AGE),
            (3, "B", None, None),
            (4, "A", -20002, BAD_PRICE),
        ],
        invoices=[make_sale("A"), make_sale("B", age=101)],
        update_requests=[(seq, *update, None) for seq, update in enumerate(updates)],
    )


def test_delete_dry_run(check):
    category_error = "Cannot delete: Category does not exist"
    payment_error = "Cannot delete: Payment method does not exist"
    check(
        checks.validate_sales_delete,
        "string int string",
        [
            ("I1", -20001, category_error),
            ("I2", -20001, category_error),
            ("I3", -20001, payment_error),
        ],
        invoices=sales(
            "category payment", ("4", "3"), (None, "9"), ("01", "1"), ("1", None)
        ),
    )


def test_dimension_dry_run(check):
    new_categories = [
        ("1", "Toys"),
        ("9", "Toys"),
        ("9", "toys"),
        ("9", "toys"),
        ("", None),
    ]
    check(
        checks.validate_dimension_inserts,
        "string bigint int string",
        [
            ("category", 0, -20001, "Insert fail. Category ID exist."),
            ("category", 1, -20001, "Insert fail. Category name exist."),
            ("payment", 0, -20001, "Insert fail. Payment method exists."),
        ],
        category_requests=[
            (seq, *category, None) for seq, category in enumerate(new_categories)
        ],
        payment_requests=[(0, "too long an ID", "Cash", None), (1, "9", None, None)],
    )


def test_insert_log(check):
    message = (
        "New Record Inserted:\nInvoice No: I000020\nCustomer ID: \nGender: Male\nAge: 7\n"
        "Category ID: 1\nQuantity: 1\nPrice: .5\nPayment Method ID: 1\nInvoice Date: 05-AUG-2022\n"
        "Shopping Mall: North Mall"
    )
    unnormalized_request = insert(
        2, customer_id="", age="007", price="0.50", invoice_date="5-aug-2022"
    )
    requests = [insert(1, age="101"), unnormalized_request, insert(3)]
    expected = [(2, "I000020", message)]
    check(
        changes.sales_insert_log,
        "bigint string string",
        expected,
        insert_requests=requests,
    )


def test_search_summary(check):
    expected_by_search = {
        ("age", ">=", "30"): (None, 2, 10),
        ("age", ">", "30"): (None, 1, None),
        ("age", "<>", "30"): (None, 2, 5),
        ("age", "<", "20.001"): (None, 1, 5),
        ("gender", "!=", ""): (None, 0, None),
        ("age", "=", "x"): ("INVALID_VALUE", 0, None),
        ("size", "==", "1"): ("UNKNOWN_COLUMN", 0, None),
    }
    check(
        reports.search_summary,
        f"bigint string bigint {MONEY}",
        [(n, *summary) for n, summary in enumerate(expected_by_search.values())],
        invoices=sales("age price", (20, 5), (30, 10), (40, None), (None, 99)),
        search_requests=[(n, *search) for n, search in enumerate(expected_by_search)],
    )


def test_cleansing(check):
    status_by_row = {
        make_sale("I10"): "kept",
        make_sale("I9"): "double_entry",
        make_sale("A", payment="9", gender="F"): "no_parent",
        make_sale("B", gender="F", age=101): "bad_gender",
        make_sale("C", age=101, quantity=0): "bad_age",
        make_sale("D", quantity=0, price=0): "bad_quantity",
        make_sale("E", price=0): "bad_price",
        make_sale("F", **dict.fromkeys(SALE_DEFAULTS)): "kept",
        make_sale("G", **dict.fromkeys(SALE_DEFAULTS)): "kept",
    }
    expected = [(*row, status) for row, status in status_by_row.items()]
    check(
        loading.cleanse_star,
        f"{SALE_TYPES} string",
        expected,
        invoices=list(status_by_row),
    )


def test_load_reconciliation(check):
    staged = [
        make_sale("A"),
        make_sale("A"),
        make_sale("A", category=None, payment=None),
        make_sale(None),
        make_sale(None),
    ]
    staged += [
        make_sale("B"),
        make_sale("B", price=1),
        make_sale("C", payment=None, price=None, mall=None),
    ]
    expected = [
        ("North", "loaded", 1, 10),
        ("North", "repeat", 2, 20),
        ("North", "no_category", 1, 10),
        ("North", "null_key", 1, 10),
        ("North", "conflict", 2, 11),
        (None, "no_payment", 1, 0),
    ]
    types = f"string string bigint {MONEY}"
    check(loading.load_reconciliation, types, expected, staged_invoices=staged)


def test_staging_profile(check):
    rows = [("é", None, 1), ("é", None, 2), ("", None, None)]
    expected = [
        ("invoice_id", 0, 3, 1, 2),
        ("customer_id", 0, 2, 2, 2),
        ("gender", 3, 0, 0, None),
        ("age", 1, 2, 1, None),
        ("shopping_mall", 0, 1, 3, 5),
        *[(name, 0, 1, 3, 1) for name in ("category", "payment_method")],
        *[(name, 0, 1, 3, None) for name in ("quantity", "price", "invoice_date")],
    ]
    staged = sales("customer gender age", *rows)
    types = "string bigint bigint bigint int"
    check(loading.staging_profile, types, expected, staged_invoices=staged)


def test_staged_vs_stored_diff(check):
    unchanged = make_sale("A", category="Books", payment=None)
    dimension_names = {"category": "Books", "payment": "Cash"}
    modified = [
        make_sale("B", mall="north", **dimension_names),
        make_sale("B", age=None, **dimension_names),
    ]
    check(
        loading.staged_vs_stored_diff,
        "string bigint string",
        [("A", 2, None), ("B", 2, "age,shopping_mall")],
        invoices=[make_sale("A", payment="9"), make_sale("B"), make_sale("C")],
        staged_invoices=[unchanged, unchanged, *modified],
    )


def test_frequent_customers(check):
    customers = [("A",)] * 4 + [(None,)] * 50 + [(f"C{n}",) for n in range(3_996)]
    invoices = sales("customer", *customers)
    types = "string bigint bigint"
    check(
        analytics.approx_frequent_customers, types, [("A", 4, 4_000)], invoices=invoices
    )


def test_revenue_cube(check):
    expected = [(7, None, None, None, 2, 15, 20)]
    for grouping_id in range(7):
        value_by_bit = {4: "2024", 2: "North", 1: "Books"}
        group = [
            None if grouping_id & bit else value for bit, value in value_by_bit.items()
        ]
        expected += [
            (grouping_id, *group, 1, 10, 20),
            (grouping_id, None, None, None, 1, 5, None),
        ]
    null_group_sale = make_sale(
        "B", day=None, mall=None, category="9", quantity=None, price=5
    )
    types = f"int string string string bigint {MONEY} {MONEY}"
    check(
        analytics.revenue_cube,
        types,
        expected,
        invoices=[make_sale("A", quantity=2), null_group_sale],
    )


def test_monthly_trend(check):
    rows = [
        (date(2023, 1, 9), 5),
        (date(2023, 12, 31), None),
        (DAY, 7),
        (date(2024, 3, 1), -2),
    ]
    check(
        analytics.monthly_mall_trend,
        f"string date {MONEY} {MONEY} {MONEY} {MONEY}",
        [
            ("North", date(2023, 1, 1), 5, None, None, 5),
            ("North", date(2023, 12, 1), 0, None, None, 5),
            ("North", date(2024, 1, 1), 7, 0, 5, 7),
            ("North", date(2024, 3, 1), -2, None, None, 5),
        ],
        invoices=sales("day price", *rows, (None, 99)),
    )


def test_top_categories(check):
    rows = [("1", 5, "A"), ("3", 5, "A"), ("2", 9, "A"), ("4", 1, "A"), ("5", 1, "A")]
    rows += [("9", 99, "A")]
    rows += [("1", 3, None), ("2", 3, None), ("4", 2, None), ("5", -1, None)]
    expected = [
        ("A", "Books", 10, 1),
        ("A", "Toys", 9, 2),
        ("A", None, 1, 3),
        ("A", "Hats", 1, 3),
    ]
    expected += [(None, "Books", 3, 1), (None, "Toys", 3, 1), (None, None, 2, 3)]
    invoices = sales("category price mall", *rows)
    types = f"string string {MONEY} int"
    check(analytics.top_categories_per_mall, types, expected, invoices=invoices)


def test_payment_shares(check):
    rows = [
        (2021, "1"),
        (2023, "1"),
        (2023, "3"),
        (2024, "2"),
        *[(2024, "3")] * 3,
        (2024, "9"),
    ]
    check(
        analytics.payment_share_by_year,
        "string string bigint double double",
        [
            ("2021", "Cash", 1, 1.0, None),
            ("2023", "Cash", 1, 0.5, None),
            ("2023", None, 1, 0.5, None),
            ("2024", "Card", 1, 0.25, 0.0),
            ("2024", None, 3, 0.75, 0.5),
        ],
        invoices=sales(
            "day payment", *[(date(year, 6, 1), payment) for year, payment in rows]
        ),
    )


def test_customer_reach(check):
    rows = [
        ("A", "Male", "1"),
        ("A", "Male", "3"),
        ("B", "Male", "4"),
        ("A", None, "2"),
    ]
    check(
        analytics.customers_by_gender_category,
        "string string bigint double",
        [("Male", "Books", 1, 0.5), ("Male", None, 1, 0.5), (None, "Toys", 1, 1.0)],
        invoices=sales(
            "customer gender category", *rows, (None, "Male", "1"), ("C", "Male", "9")
        ),
    )


def test_loyalty_scores(check):
    earlier_date = date(2023, 1, 1)
    rows = [
        ("A", earlier_date, 1),
        ("A", DAY, 2),
        ("B", DAY, None),
        ("C", earlier_date, -1),
        ("C", None, 99),
    ]
    check(
        analytics.customer_loyalty_scores,
        f"string date bigint {MONEY} int int int",
        [
            ("A", DAY, 2, 3, 2, 4, 4),
            ("B", DAY, 1, 0, 2, 1, 2),
            ("C", earlier_date, 1, -1, 1, 1, 1),
        ],
        invoices=sales("customer day price", *rows, (None, DAY, 5)),
    )


def test_cohort_retention(check):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    rows = [
        ("A", DAY),
        ("A", february),
        ("A", february),
        ("B", january),
        ("C", february),
    ]
    check(
        analytics.customer_cohort_retention,
        "date int bigint bigint double",
        [(january, 0, 2, 2, 1.0), (january, 1, 1, 2, 0.5), (february, 0, 1, 1, 1.0)],
        invoices=sales("customer day", *rows, ("B", None), (None, DAY)),
    )


def test_purchase_history(check):
    later_date = date(2024, 3, 1)
    invoices = [
        make_sale("I9", price=-3),
        make_sale("I10", price=None),
        make_sale("I1", day=later_date),
    ]
    check(
        analytics.customer_purchase_history,
        f"string string date bigint int {MONEY}",
        [
            ("I10", "C1", DAY, 1, None, 0),
            ("I9", "C1", DAY, 2, 0, -3),
            ("I1", "C1", later_date, 3, 30, 7),
        ],
        invoices=[*invoices, make_sale("I2", day=None), make_sale("I3", customer=None)],
    )


def test_category_affinity(check):
    rows = [
        ("A", "9"),
        ("A", "9"),
        ("A", "10"),
        ("B", "9"),
        ("C", "1"),
        ("D", None),
        (None, "1"),
    ]
    invoices = sales("customer category", *rows)
    types = "string string bigint double"
    check(analytics.category_affinity, types, [("10", "9", 1, 1.5)], invoices=invoices)


def test_frequent_itemsets(check):
    customer_counts = {"9": 21, "10": 20, "1": 19}
    rows = [
        (f"C{n}", category)
        for category, count in customer_counts.items()
        for n in range(count)
    ]
    check(
        analytics.frequent_category_sets,
        "string int bigint",
        [("9", 1, 21), ("10", 1, 20), ("10,9", 2, 20)],
        invoices=sales("customer category", *rows, ("C0", "1"), (None, "1")),
    )


def test_trade_areas(check):
    # Customer overlap (Jaccard similarity) is 1/10 for A-B, 1/6 for B-C and 1/11 for C-D.
    customers_by_mall = {
        "A": range(0, 6),
        "B": range(5, 10),
        "C": range(9, 11),
        "D": range(10, 20),
    }
    rows = [
        (f"C{n}", mall)
        for mall, customer_ids in customers_by_mall.items()
        for n in customer_ids
    ]
    check(
        analytics.mall_trade_areas,
        "string bigint string bigint",
        [("A", 6, "A", 3), ("B", 5, "A", 3), ("C", 2, "A", 3), ("D", 10, "D", 1)],
        invoices=sales("customer mall", *rows, rows[0], (None, "A"), ("C0", None)),
    )


def test_rule_audit(check):
    invoices = [
        make_sale("A", gender="male", age=101, price=0),
        make_sale("B", age=100, quantity=0),
    ]
    check(
        checks.stored_rule_audit,
        "string" + " bigint" * 6,
        [("North", 2, 1, 1, 1, 1, 2), (None, 1, 0, 0, 0, 0, 0)],
        invoices=[*invoices, make_sale("C", **dict.fromkeys(SALE_DEFAULTS))],
    )


def test_unrepairable_sales(check):
    invoices = sales("age price", (101, 0), (101, None), (100, 0))
    check(
        checks.frozen_sales, "string string", [("I0", "age,price")], invoices=invoices
    )


def test_mall_name_variants(check):
    variants = {"KADIKÖY": "Kadıköy", "İSTİNYE": "İstinye", "istinye ": "İstinye"}
    variants["Kadıko\N{COMBINING DIAERESIS}y"] = "Kadıköy"
    names = [*variants, *variants.values(), "Kadıkoy", None]
    expected = [(*pair, 1) for pair in variants.items()]
    invoices = sales("mall", *zip(names))
    check(
        checks.mall_name_variants, "string string bigint", expected, invoices=invoices
    )


def test_attribute_conflicts(check):
    rows = [("A", "Male", 30), ("A", None, 31), ("B", "Male", 30), ("B", "Male", 32)]
    check(
        checks.customer_attribute_conflicts,
        "string bigint bigint bigint bigint",
        [("B", 2, 1, 1992, 1994), ("C", 2, 2, None, None)],
        invoices=sales(
            "customer gender age", *rows, ("C", "Male", None), ("C", "male", None)
        ),
    )


def test_suspected_duplicates(check):
    invoices = [
        make_sale("I9", age=None),
        make_sale("I10", age=None),
        make_sale("A"),
        make_sale("B", mall="north"),
    ]
    check(
        checks.suspected_double_entries,
        "string string bigint",
        [("I9", "I10", 2), ("I10", "I10", 2)],
        invoices=[*invoices, make_sale("C", day=None), make_sale("D", day=None)],
    )


def test_price_outliers(check):
    rows = [("1", price) for price in ("-20.01", 10, 15, 15, 15, 20, 50, "50.01")]
    rows += [("9", price) for price in (5, 5, 5, "5.01", None)]
    outliers = [("I0", "1", "-20.01", 10, 20), ("I7", "1", "50.01", 10, 20)]
    outliers += [("I11", "9", "5.01", 5, 5)]
    check(
        checks.price_outliers,
        "string string" + " decimal(8,2)" * 3,
        [(*row[:2], *map(Decimal, row[2:])) for row in outliers],
        invoices=sales("category price", *rows, (None, 999)),
    )


def test_streaming_import_upsert(check):
    lines = {
        9: "A,,,,,,,,,",
        1: "A,C1,,,,,,,,",
        12: "A,,,old,,,,,,",
        3: ",C1,,,,,,,,",
        20: HEADER,
    }
    rows = [(line_id, "a.csv", text) for line_id, text in lines.items()]
    expected = [("A", *[None] * 9, 9)]
    check(
        streams.stream_import_upsert,
        f"{SALE_TYPES} bigint",
        expected,
        import_lines=rows,
    )


def test_streaming_inserts(check):
    requests = [
        insert(5),
        insert(3, age="3"),
        insert(1, age="101"),
        insert(2, invoice_id="A"),
    ]
    inserted = (
        "I000020",
        "C000020",
        "Male",
        3,
        "1",
        1,
        Decimal("9.99"),
        "1",
        date(2022, 8, 5),
    )
    check(
        streams.stream_insert_sales,
        f"{SALE_TYPES} bigint",
        [(*inserted, "North Mall", 3)],
        invoices=[make_sale("A")],
        insert_requests=requests,
    )


def test_streaming_revenue(check):
    staged = [make_sale("A", age=None)] * 3 + [
        make_sale("A", quantity=2),
        make_sale("B", day=None),
    ]
    check(
        streams.stream_daily_mall_revenue,
        f"date string bigint {MONEY} {MONEY}",
        [(DAY, "North", 2, 20, 30), (DAY, None, 1, 10, None)],
        staged_invoices=[*staged, make_sale("C", mall=None, quantity=None)],
    )


def test_streaming_repeat_customers(check):
    earlier_date = date(2020, 1, 1)
    staged = [
        make_sale("A"),
        make_sale("A", day=earlier_date),
        make_sale("B"),
        make_sale(None, day=date(2019, 1, 1)),
    ]
    staged += [make_sale(key, customer=None, day=None) for key in "AB"] + [
        make_sale("C", customer="C2")
    ] * 2
    check(
        streams.stream_repeat_customers,
        "string bigint date date",
        [("C1", 2, earlier_date, DAY), (None, 2, None, None)],
        staged_invoices=staged,
    )


def test_streaming_input_quality(check):
    two_am = datetime(2024, 3, 10, 2)
    three_am = datetime(2024, 3, 10, 3)
    requests = [
        insert(1, two_am, age="x", gender="F"),
        insert(2, three_am, age=""),
        insert(3),
    ]
    check(
        streams.stream_hourly_input_quality,
        "timestamp_ntz bigint bigint bigint",
        [(two_am, 2, 1, 1), (three_am, 1, 0, 0)],
        insert_requests=[
            *requests,
            insert(4, datetime(2024, 3, 10, 2, 59, 59), age="100.5"),
        ],
    )


def test_streaming_reversals(check):
    def make_timestamp(day, second=0, microsecond=0):
        return datetime(2025, 1, day, 12, 0, second, microsecond)

    delete_times = [
        make_timestamp(2),
        make_timestamp(3),
        make_timestamp(2, 1, 999_999),
        make_timestamp(3, 0, 1),
        make_timestamp(1, 59),
        None,
    ]
    check(
        streams.stream_quick_reversals,
        "bigint string bigint bigint",
        [(0, "I000020", 8, 0), (1, "I000020", 8, 86_400), (2, "I000020", 8, 1)],
        insert_requests=[
            insert(8, make_timestamp(2)),
            insert(7, make_timestamp(2)),
            insert(9, make_timestamp(4)),
        ],
        delete_requests=[
            (seq, "I000020", requested_at)
            for seq, requested_at in enumerate(delete_times)
        ],
    )
