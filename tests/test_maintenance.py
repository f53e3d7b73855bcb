"""Tests for applying requests to a published star: hand-computed results, interruptions, reruns."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support.odd_tables import generate_edge_case_tables
from tests.support.one_at_a_time import SlowStar
from tests.support.shop import make_insert_args, create_requests_df
from tests.support.tables import (
    assert_same_rows,
    with_read_counter,
    load,
    physical_plan,
    make_filler_sales,
    collect_tuples,
    write_tables,
)
from tillbook.changes.journal import filter_accepted, build_journal
from tillbook.operators.listings import report_listing, sale_layout
from tillbook.operators.search import find_sales
from tillbook.plans import maintenance, totals
from tillbook.plans.end_to_end import run_session
from tillbook.plans.loading import load_star, merge_delivery, validate_and_publish_star
from tillbook.queries.changes import full_script_run
from tillbook.schema import REQUEST_KINDS, Requests
from tillbook.sources.snapshots import Draft, Snapshot
from tillbook.sources.tables import SCHEMAS, read_requests, read_star

ACCEPTED = (None, None)
UNKNOWN_INVOICE = (-20001, "Invalid data: Invoice ID does not exists")
UNKNOWN_CATEGORY = (-20001, "Invalid data: Category ID does not exist")
INVOICE_EXISTS = (-20001, "Invalid data: Invoice ID already exists")
BAD_GENDER = "Invalid data: Gender must be either Male or Female"
BAD_AGE = "Invalid data: Age must be in the range of 0 - 100"

# Requests and expected outcomes for each kind, in call order. Kinds run in the order listed.
SCENARIO = {
    "category": [
        (("5", "Games"), ACCEPTED),
        (("6", "Games"), (-20001, "Insert fail. Category name exist.")),
        (("6", "Music"), ACCEPTED),
        (("1", "Music"), (-20001, "Invalid data: Category id exists")),
        (("", "Films"), (None, "PRIMARY_KEY")),
    ],
    "payment": [
        (("1", "Voucher"), (-20001, "Invalid data: Payment method id exists")),
        (("5", "Cash"), (-20001, "Insert fail. Payment method exists.")),
        (("5", "cash"), ACCEPTED),
    ],
    "insert": [
        (make_insert_args(age="1000"), (None, "INVALID_VALUE")),
        (make_insert_args(invoice_date="31-FEB-2022"), (None, "INVALID_VALUE")),
        (make_insert_args(invoice_id="I000001", category_id="99"), UNKNOWN_CATEGORY),
        (make_insert_args(category_id=None), UNKNOWN_CATEGORY),
        (make_insert_args(invoice_id="I000001", age="101"), INVOICE_EXISTS),
        (make_insert_args(gender="male", age="101"), (-20001, BAD_GENDER)),
        (make_insert_args(age="-1"), (-20001, BAD_AGE)),
        (
            make_insert_args(quantity="0"),
            (-20001, "Invalid data: Quantity must be greater than 0"),
        ),
        (
            make_insert_args(price="0.004"),
            (-20001, "Invalid data: Price must be greater than 0"),
        ),
        (make_insert_args(invoice_id=None), (None, "PRIMARY_KEY")),
        (make_insert_args(payment_method_id="99"), (None, "FOREIGN_KEY")),
        (
            make_insert_args(category_id="6", age="100", payment_method_id=None),
            ACCEPTED,
        ),
        (make_insert_args(), INVOICE_EXISTS),
    ],
    "update": [
        (("I000001", "price", "12.345"), ACCEPTED),
        (("I000001", "age", "101"), (-20002, BAD_AGE)),
        (("I000010", "price", "6"), (-20002, BAD_GENDER)),
        (("I000001", "invoice_id", "I000002"), (None, "PRIMARY_KEY")),
        (("I000001", "category_id", "99"), (None, "FOREIGN_KEY")),
        (("I000001", "colour", "red"), (None, "UNKNOWN_COLUMN")),
        (("I000001", "INVOICE_ID", "I000099"), ACCEPTED),
        (("I000001", "age", "26"), UNKNOWN_INVOICE),
        (("I000099", "category_id", ""), ACCEPTED),
    ],
    "delete": [
        (("I000003",), ACCEPTED),
        (("I000003",), UNKNOWN_INVOICE),
        (("I000099",), (-20001, "Cannot delete: Category does not exist")),
        (("I000020",), (-20001, "Cannot delete: Payment method does not exist")),
    ],
}


def make_scenario_requests(spark, *kinds):
    tables = {
        kind: create_requests_df(
            spark, kind, *[call for call, _ in SCENARIO[kind]], first_seq=100 * index
        )
        for index, kind in enumerate(REQUEST_KINDS)
    }
    return Requests(**{kind: tables[kind] for kind in kinds or REQUEST_KINDS})


def assert_same_star(actual, expected):
    for name, table in expected.tables().items():
        assert_same_rows(actual.tables()[name], table)


def test_every_request_is_logged_or_rejected_once(spark, shop_star, store, stop_once):
    stop_once()
    with pytest.raises(InterruptedError):
        maintenance.apply_requests(
            shop_star, make_scenario_requests(spark), store, batch="story"
        )
    assert Snapshot(spark, store).version == 0
    maintenance.apply_requests(
        shop_star, make_scenario_requests(spark), store, batch="story"
    )
    published = maintenance.apply_requests(
        shop_star, make_scenario_requests(spark), store, batch="story"
    )

    log = {row.seq: row for row in published.read("change_log").collect()}
    rejects = published.read("rejects").collect()
    outcomes = [(seq, ACCEPTED) for seq in log]
    outcomes += [(row.seq, (row.error_code, row.error_message)) for row in rejects]
    assert [o for _, o in sorted(outcomes)] == [
        o for calls in SCENARIO.values() for _, o in calls
    ]
    assert (log[300].before.price, log[300].after.price) == (
        Decimal("10.50"),
        Decimal("12.35"),
    )
    assert log[400].confirmation == "Record deleted successfully."
    expected_args = {
        "invoice_id": "I000001",
        "column_name": "colour",
        "new_value": "red",
    }
    assert expected_args in [row.arguments for row in rejects]


def test_batches_apply_incrementally_and_roll_back(spark, shop_star, store):
    first_snapshot = maintenance.apply_requests(
        shop_star, make_scenario_requests(spark, "category", "insert"), store, batch="1"
    )
    maintenance.apply_requests(
        None, make_scenario_requests(spark, "update"), store, batch="2"
    )
    last_snapshot = maintenance.apply_requests(
        None, make_scenario_requests(spark, "delete"), store, batch="3"
    )
    invoice_numbers = {
        int(row.invoice_id[1:]) for row in last_snapshot.read("sales").collect()
    }
    assert invoice_numbers == {2, *range(4, 11), 20, 99}

    for _ in range(2):
        assert_same_star(
            maintenance.roll_back(spark, store, 299).star(), first_snapshot.star()
        )
    assert_same_star(maintenance.roll_back(spark, store, None).star(), shop_star)


def make_age_updates(spark, first_seq, *ages):
    calls = [("I000001", "age", age) for age in ages]
    return Requests(
        update=create_requests_df(spark, "update", *calls, first_seq=first_seq)
    )


def read_age(snapshot):
    return snapshot.read("sales").filter("invoice_id = 'I000001'").first().age


def test_out_of_order_changes_are_rejected(spark, shop_star, store):
    maintenance.apply_requests(
        shop_star, make_age_updates(spark, 10, "40"), store, batch="a"
    )
    with pytest.raises(
        maintenance.OutOfOrderError, match="seq 1 can't be applied after seq 10"
    ):
        maintenance.apply_requests(
            None, make_age_updates(spark, 1, "50"), store, batch="b"
        )
    assert read_age(maintenance.roll_back(spark, store, None)) == 25
    assert (
        read_age(
            maintenance.apply_requests(
                None, make_age_updates(spark, 10, "40"), store, batch="a"
            )
        )
        == 40
    )


def test_partially_rolled_back_batch_resumes_from_savepoint(spark, shop_star, store):
    requests = make_age_updates(spark, 1, "30", "101", "40", "102")
    maintenance.apply_requests(shop_star, requests, store, batch="a")
    assert read_age(maintenance.roll_back(spark, store, 2)) == 30
    resumed = maintenance.apply_requests(None, requests, store, batch="a")
    assert read_age(resumed) == 40
    assert_same_rows(resumed.read("change_log").select("seq"), [(1,), (3,)])
    assert_same_rows(resumed.read("rejects").select("seq"), [(2,), (4,)])


def test_inserts_append_to_fact_without_join(
    spark, shop_star, store, tiny_tasks, monkeypatch
):
    plans, original_write = [], Draft._write

    def capture_plan_and_write(draft, name, df, *options):
        if name == "sales":
            plans.append(physical_plan(df))
        return original_write(draft, name, df, *options)

    monkeypatch.setattr(Draft, "_write", capture_plan_and_write)
    for n in (1, 2):
        inserts = create_requests_df(
            spark, "insert", make_insert_args(invoice_id=f"N{n}"), first_seq=n
        )
        published = maintenance.apply_requests(
            shop_star, Requests(insert=inserts), store, batch=str(n)
        )
    assert published.read("sales").count() == 12 and len(plans) == 2
    assert not any(
        "Join" in plan for plan in [*plans, physical_plan(published.read("sales"))]
    )


def test_date_search_prunes_month_partitions_after_every_change(
    spark, shop_delivery, store
):
    load_star(shop_delivery, store, lay_out=True)
    for kind in ("category", "insert", "update", "delete"):
        published = maintenance.apply_requests(
            None, make_scenario_requests(spark, kind), store, batch=kind
        )
        sales = published.read("sales")
        matches = find_sales(sales, "invoice_date", "=", "05-AUG-2022")
        plan = physical_plan(matches)
        assert re.search(r"PartitionFilters: \[[^\]]*invoice_month#\d+ = 202208", plan)
        assert matches.count() == 1 + (kind != "category")


def test_merge_blocks_earlier_rollback_and_load_clears_log(
    spark, shop_star, shop_delivery, store
):
    maintenance.apply_requests(
        shop_star, make_scenario_requests(spark, "delete"), store, batch="1"
    )
    merge_delivery(None, shop_delivery, store)
    with pytest.raises(ValueError, match="merged after seq 400"):
        maintenance.roll_back(spark, store, 399)
    load_star(shop_delivery, store)
    rerun = maintenance.apply_requests(
        None, make_scenario_requests(spark, "delete"), store, batch="1"
    )
    assert (rerun.read("sales").count(), rerun.read("change_log").count()) == (9, 1)


def test_dimension_requests_do_not_write_fact_table(spark, shop_star, store):
    after_category = maintenance.apply_requests(
        shop_star, make_scenario_requests(spark, "category"), store, batch="1"
    )
    assert (
        "sales" not in after_category and after_category.read("category").count() == 6
    )
    after_insert = maintenance.apply_requests(
        shop_star, make_scenario_requests(spark, "insert"), store, batch="2"
    )
    assert after_insert.star().sales.filter("category_id = '6'").count() == 1


@pytest.mark.parametrize("kind", REQUEST_KINDS)
def test_atomic_batch_applies_no_changes_on_rejection(spark, shop_star, store, kind):
    requests = make_scenario_requests(spark, kind)
    validate_and_publish_star(shop_star, store)
    published = maintenance.apply_requests(
        None, requests, store, batch="1", all_or_nothing=True
    )
    assert_same_star(published.star(), shop_star)
    assert published.read("change_log").isEmpty()
    assert 0 < published.read("rejects").count() < len(SCENARIO[kind])


def test_atomic_batch_commits_when_all_requests_are_valid(spark, shop_star, store):
    requests = Requests(insert=create_requests_df(spark, "insert", make_insert_args()))
    published = maintenance.apply_requests(
        shop_star, requests, store, batch="1", all_or_nothing=True
    )
    assert (published.read("sales").count(), published.read("change_log").count()) == (
        11,
        1,
    )


def test_rolled_back_insert_batch_records_only_failed_requests(spark, shop_star, store):
    calls = [make_insert_args(), make_insert_args(invoice_id="I000021", age="101")]
    calls += [
        make_insert_args(),
        make_insert_args(invoice_id="I000021"),
        make_insert_args(),
        make_insert_args(invoice_id="I000022"),
    ]
    inserts = create_requests_df(spark, "insert", *calls, first_seq=0)
    inserts = inserts.selectExpr("*", "seq DIV 2 AS batch_id")
    published = maintenance.apply_insert_batches(shop_star, inserts, store, batch="1")
    assert_same_rows(published.read("change_log").select("seq"), [(2,), (3,)])
    rejects = published.read("rejects").select("seq", "error_message")
    assert_same_rows(rejects, [(1, BAD_AGE), (4, INVOICE_EXISTS[1])])

    # Savepoint 2 falls inside the committed batch, so that batch is retained in full.
    failed = (0, 0, 2, False, 0)
    committed = (2, 1, 2, True, 2)
    for savepoint, batches in ((2, [failed, committed]), (1, [failed])):
        restored = maintenance.roll_back(spark, store, savepoint)
        assert_same_rows(maintenance.read_insert_batches(restored), batches)
        assert restored.read("sales").count() == 10 + sum(
            batch[-1] for batch in batches
        )


def test_totals_refresh_is_idempotent_and_drops_empty_groups(spark, shop_star, store):
    updates = [("I000006", "shopping_mall", "West Mall"), ("I000008", "price", "")]
    changes = filter_accepted(
        build_journal(
            shop_star, Requests(update=create_requests_df(spark, "update", *updates))
        )
    )
    totals.store_mall_totals(shop_star.sales, store)
    totals.refresh_mall_totals(changes, store, batch="1")
    refreshed = totals.read_mall_totals(
        totals.refresh_mall_totals(changes, store, batch="1")
    )
    assert_same_rows(
        refreshed.filter("shopping_mall IN ('East Mall', 'West Mall')"),
        [
            ("2023", "West Mall", 1, Decimal("1200.34"), Decimal("4801.36")),
            (None, "East Mall", 1, None, None),
        ],
    )


def test_session_transcript(spark, shop_delivery, store):
    searches = [
        (1, "invoice_id", "=", "I000099"),
        (2, "age", ">", "200"),
        (3, "colour", "=", "red"),
    ]
    searches = spark.createDataFrame(searches, SCHEMAS["search_requests"])
    published = run_session(
        shop_delivery, make_scenario_requests(spark), searches, store
    )
    entries = sorted(collect_tuples(published.read("transcript")))
    assert [entry[0] for entry in entries] == list(range(1, len(entries) + 1))

    def get_messages(section, item):
        return [entry[3] for entry in entries if entry[1:3] == (section, item)]

    assert "Loaded 10 rows into sales." in get_messages("load", None)
    assert get_messages("request", 400) == [
        "Record Deleted:\nInvoice No: I000003\nRecord deleted successfully."
    ]
    assert get_messages("request", 401) == [
        "Error -20001: Invalid data: Invoice ID does not exists"
    ]
    assert [text[:7] for text in get_messages("search", 1)] == ["Invoice", "I000099"]
    assert get_messages("search", 2) == [sale_layout().header, "No records found."]
    assert get_messages("search", 3)[1:] == ["Error: UNKNOWN_COLUMN"]
    header, lines = report_listing(published.star(), 6)
    assert get_messages("report", 6) == [header, *[row.line for row in lines.collect()]]


def test_transcript_covers_every_request_search_and_report(spark, odd_dir):
    entries = full_script_run(spark, odd_dir).collect()
    n_requests = sum(len(load(odd_dir, f"{kind}_requests")) for kind in REQUEST_KINDS)
    assert sum(entry.section == "request" for entry in entries) == n_requests
    counts = Counter(
        section for section, _ in {(entry.section, entry.item) for entry in entries}
    )
    assert (counts["search"], counts["report"]) == (
        len(load(odd_dir, "search_requests")),
        12,
    )


@pytest.mark.parametrize("kinds", [("update",), REQUEST_KINDS], ids="+".join)
def test_updates_to_new_store_scan_fact_once(spark, tmp_path, store, kinds):
    tables = generate_edge_case_tables(seed=1)
    tables["invoices"] = [*tables["invoices"], *make_filler_sales()]
    input_dir = write_tables(tmp_path / "data", **tables)
    star = read_star(spark, input_dir)
    requests = read_requests(spark, input_dir, *kinds)
    sales, rows_read = with_read_counter(star.sales)
    published = maintenance.apply_requests(
        replace(star, sales=sales), requests, store, batch="a"
    )
    assert_same_rows(published.read("sales"), SlowStar(input_dir).run(*kinds).fact)
    assert rows_read.value == len(tables["invoices"])


@pytest.mark.parametrize(("all_or_nothing", "final_id"), [(False, "N"), (True, "A")])
def test_updates_preserve_null_and_duplicate_ids(
    spark, tmp_path, store, all_or_nothing, final_id
):
    filler = make_filler_sales()
    values = filler[0][1:]
    unchanged = [
        *filler,
        *[(invoice_id, *values) for invoice_id in (None, None, "", "T", "T")],
    ]
    star = read_star(
        spark, write_tables(tmp_path / "data", invoices=[*unchanged, ("A", *values)])
    )
    key_updates = [("A", "INVOICE_ID", new_id) for new_id in ("T", None, "N")]
    updates = create_requests_df(
        spark, "update", *key_updates, (None, "age", "1"), ("", "age", "1")
    )
    published = maintenance.apply_requests(
        star, Requests(update=updates), store, batch="a", all_or_nothing=all_or_nothing
    )
    assert_same_rows(published.read("sales"), [*unchanged, (final_id, *values)])
    rejects = [("A", "PRIMARY_KEY")] * 2 + [
        (None, UNKNOWN_INVOICE[1]),
        ("", UNKNOWN_INVOICE[1]),
    ]
    assert_same_rows(
        published.read("rejects").select("sent_id", "error_message"), rejects
    )
