"""Tests that mixed request batches commit or roll back exactly as in sequential execution."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support.odd_tables import generate_edge_case_tables
from tests.support.one_at_a_time import SlowStar
from tests.support.tables import (
    assert_same_rows,
    with_read_counter,
    physical_plan,
    make_filler_sales,
    write_tables,
)
from tillbook.changes import trials
from tillbook.changes.batches import with_first_seq
from tillbook.plans.maintenance import apply_mixed_batches, roll_back
from tillbook.queries.changes import all_or_nothing_changes
from tillbook.session import TASK_ROWS_SETTING, settings
from tillbook.sources.snapshots import Snapshot
from tillbook.sources.tables import SCHEMAS, read_star, read_table

COLUMNS = [column.split()[0] for column in SCHEMAS["batch_requests"].split(", ")]


def make_request(seq, batch_id, kind, **arguments):
    fields = {"seq": seq, "batch_id": batch_id, "kind": kind, **arguments}
    return tuple(fields.get(column) for column in COLUMNS)


def update(seq, batch_id, invoice_id, column, value):
    return make_request(
        seq,
        batch_id,
        "update",
        invoice_id=invoice_id,
        column_name=column,
        new_value=value,
    )


def write_batch_tables(output_dir, requests):
    """Write the requests and a star with valid invoice A and invoice B with an unknown category."""
    sale = ("C1", "Male", 30, "1", 2, Decimal(10), "1", date(2024, 1, 1), "North")
    return write_tables(
        output_dir,
        invoices=[("A", *sale), ("B", *sale[:3], "7", *sale[4:])],
        categories=[("1", "Books")],
        payment_methods=[("1", "Cash")],
        batch_requests=requests,
    )


def check_failures(spark, input_dir):
    requests = with_first_seq(read_table(spark, input_dir, "batch_requests"))
    expected = [
        (b[0], *b[4:6]) for b in SlowStar(input_dir).run_mixed_batches() if not b[3]
    ]
    assert_same_rows(
        trials.find_first_failures(read_star(spark, input_dir), requests), expected
    )


def test_outcomes_star_and_logs_match_reference(spark, data_dir, store):
    reference = SlowStar(data_dir)
    assert_same_rows(
        all_or_nothing_changes(spark, data_dir, store), reference.run_mixed_batches()
    )
    published = Snapshot(spark, store)
    assert_same_rows(published.read("sales"), reference.fact)
    assert_same_rows(published.read("category"), reference.categories.items())
    assert_same_rows(published.read("payment"), reference.payments.items())
    change_log = published.read("change_log").select("seq", "before", "after")
    assert_same_rows(
        change_log, [(o.seq, o.before, o.after) for o in reference.changes]
    )
    rejects = published.read("rejects").select("seq", "error_code", "error_message")
    assert_same_rows(
        rejects, [(o.seq, o.code, o.message) for o in reference.outcomes if o.message]
    )


def test_batches_on_new_store_scan_fact_once(spark, tmp_path, store):
    tables = generate_edge_case_tables(seed=1)
    tables["invoices"] = [*tables["invoices"], *make_filler_sales()]
    input_dir = write_tables(tmp_path / "data", **tables)
    star = read_star(spark, input_dir)
    reference = SlowStar(input_dir)
    sales, rows_read = with_read_counter(star.sales)
    requests = read_table(spark, input_dir, "batch_requests")
    published = apply_mixed_batches(
        replace(star, sales=sales), requests, store, batch="monday"
    )
    assert_same_rows(published.read("mixed_batches"), reference.run_mixed_batches())
    assert_same_rows(published.read("sales"), reference.fact)
    assert rows_read.value == len(tables["invoices"])
    assert_same_rows(roll_back(spark, store, None).read("sales"), star.sales)


def test_all_kinds_are_prepared_in_one_scan(spark, odd_dir):
    requests = read_table(spark, odd_dir, "batch_requests").selectExpr(
        "*", "seq AS first_seq"
    )
    plan = physical_plan(trials._prepare_trials(read_star(spark, odd_dir), requests))
    assert plan.count("batch_requests.parquet") == 1


def test_preserves_null_and_duplicate_ids_and_logs_rejected_arguments(
    spark, tmp_path, store
):
    filler = make_filler_sales()
    values = filler[0][1:]
    unchanged = [
        *filler,
        *[(invoice_id, *values) for invoice_id in (None, None, "", "T", "T")],
    ]
    requests = [
        update(1, 1, "A", "INVOICE_ID", "N"),
        update(2, 2, "N", "Invoice_Id", "T"),
        make_request(3, 3, "delete"),
        make_request(4, 4, "delete", invoice_id=""),
        make_request(5, 5, None, invoice_id="T"),
        make_request(6, 6, "category", category_id="12345678", age="unused"),
        make_request(
            7, 7, "payment", payment_method_id="2", invoice_id="unused and too wide"
        ),
        *[update(8, 8, "X", "age", "1")] * 2,
    ]
    invoices = [*unchanged, ("A", *values)]
    input_dir = write_tables(
        tmp_path / "data", invoices=invoices, batch_requests=requests
    )
    committed = all_or_nothing_changes(spark, input_dir, store).filter("committed")
    assert_same_rows(committed.select("first_seq"), [(1,), (7,)])
    published = Snapshot(spark, store)
    assert_same_rows(published.read("sales"), [*unchanged, ("N", *values)])
    unknown_invoice = "Invalid data: Invoice ID does not exists"
    arguments_expr = "array_join(map_values(arguments), '|', '?')"
    assert_same_rows(
        published.read("rejects").selectExpr("seq", "error_message", arguments_expr),
        [
            (2, "PRIMARY_KEY", "N|Invoice_Id|T"),
            (3, unknown_invoice, "?"),
            (4, unknown_invoice, ""),
            (5, "UNKNOWN_KIND", None),
            (6, "INVALID_VALUE", "12345678|?"),
            *[(8, unknown_invoice, "X|age|1")] * 4,
        ],
    )


def test_empty_requests_publish_full_fact_table(spark, tmp_path, store):
    input_dir = write_tables(tmp_path / "data", invoices=make_filler_sales())
    assert all_or_nothing_changes(spark, input_dir, store).isEmpty()
    assert_same_rows(Snapshot(spark, store).read("sales"), make_filler_sales())


def test_interleaved_batches_are_atomic_idempotent_and_reversible(
    spark, tmp_path, store
):
    requests = [
        update(1, 10, "A", "price", "11"),
        update(2, 20, "A", "price", "12"),
        update(3, 10, "A", "price", "13"),
        make_request(4, 30, "category", category_id="7", category_name="Toys"),
        make_request(5, 30, "delete", invoice_id="B"),
        make_request(6, 30, "Delete", invoice_id="A"),
        make_request(7, None, "delete", invoice_id="B"),
    ]
    input_dir = write_batch_tables(tmp_path / "data", requests)
    for _ in range(2):
        assert_same_rows(
            all_or_nothing_changes(spark, input_dir, store),
            [
                (1, 10, 2, True, None, None, 0, 6),
                (2, 20, 1, True, None, None, 0, -2),
                (4, 30, 3, False, 6, "UNKNOWN_KIND", 0, 0),
                (7, None, 1, False, 7, "Cannot delete: Category does not exist", 0, 0),
            ],
        )
    for snapshot, price in (
        (Snapshot(spark, store), 12),
        (roll_back(spark, store, 1), 13),
    ):
        prices = snapshot.read("sales").select("invoice_id", "price")
        assert_same_rows(prices, [("A", price), ("B", 10)])


def test_batches_can_exceed_task_row_limit(spark, tmp_path):
    def make_filler_updates(first_seq, batch_id, invoice_id):
        return [
            update(first_seq + n, batch_id, invoice_id, "age", "40") for n in range(90)
        ]

    requests = [update(0, 1, "B", "invoice_id", "X"), *make_filler_updates(1, 1, "X")]
    requests += [update(99, 1, "X", "age", "101")]
    requests += [
        make_request(100, None, "category", category_id="7"),
        update(101, None, "X", "age", "1"),
    ]
    requests += [
        update(200, 2, "B", "invoice_id", "Y"),
        *make_filler_updates(201, 2, "Y"),
    ]
    requests += [
        make_request(300, None, "delete", invoice_id="Y"),
        make_request(301, None, "delete", invoice_id="Y"),
    ]
    with settings(spark, {TASK_ROWS_SETTING: "40"}):
        check_failures(spark, write_batch_tables(tmp_path, requests))


@pytest.mark.parametrize("n_ids", [12, pytest.param(100, marks=pytest.mark.thorough)])
def test_interdependent_batches_match_reference_across_slices(spark, tmp_path, n_ids):
    with settings(spark, {TASK_ROWS_SETTING: "300"}):
        check_failures(
            spark, write_tables(tmp_path, **generate_edge_case_tables(6, n_ids))
        )


def test_hot_key_does_not_force_sequential_execution(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        trials, "relay", lambda *_: pytest.fail("the batches ran in sequence")
    )
    requests = [update(n, n // 2, "A", "age", str(n % 120)) for n in range(1_000)]
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        check_failures(spark, write_batch_tables(tmp_path, requests))
