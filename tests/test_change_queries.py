"""Compare change-request queries that SQL cannot express with a sequential reference model."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.odd_tables import generate_edge_case_tables
from tests.support.one_at_a_time import KINDS, SlowStar
from tests.support.tables import assert_same_rows, load, write_tables
from tillbook.queries import changes, streams
from tillbook.session import TASK_ROWS_SETTING, settings

LABELS = (
    "Invoice No, Customer ID, Gender, Age, Category ID, Quantity, Price, Payment Method ID, "
    "Invoice Date, Shopping Mall"
).split(", ")


def printed(value):
    if isinstance(value, date):
        return f"{value:%d-%b}-{value.year:04d}".upper()
    if isinstance(value, Decimal):
        return "-" * (value < 0) + (f"{abs(value):f}".strip("0").rstrip(".") or "0")
    return "" if value is None else str(value)


def format_listing(row):
    return "".join(f"{label}: {printed(value)}\n" for label, value in zip(LABELS, row))


def test_updated_fact_table(spark, data_dir):
    assert_same_rows(
        changes.update_sales(spark, data_dir), SlowStar(data_dir).run("update").fact
    )


def test_update_rejects(spark, data_dir):
    outcomes = SlowStar(data_dir).run("update").outcomes
    expected = [
        (o.seq, o.request["invoice_id"], o.code, o.message)
        for o in outcomes
        if o.message
    ]
    assert_same_rows(changes.update_sales_rejects(spark, data_dir), expected)


def test_update_log(spark, data_dir):
    template = "Record Updated:\n{}" + "-" * 43 + "\nPrevious Values:\n{}"
    expected = [
        (
            o.seq,
            o.before[0],
            o.after[0],
            template.format(format_listing(o.after), format_listing(o.before)),
        )
        for o in SlowStar(data_dir).run("update").changes
    ]
    assert_same_rows(changes.sales_update_log(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("kind", "query"),
    [("category", changes.insert_categories), ("payment", changes.insert_payments)],
)
def test_dimension_insert_outcomes(spark, data_dir, kind, query):
    expected = [
        (
            o.seq,
            *[text or None for text in list(o.request.values())[1:3]],
            o.code,
            o.message,
        )
        for o in SlowStar(data_dir).run(kind).outcomes
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_dimension_insert_log(spark, data_dir):
    templates = {
        "category": "New Record Inserted:\nCategory ID: {}\nCategory Name: {}",
        "payment": "New Record Inserted:\nPayment Method ID: {}\nPayment Method: {}",
    }
    expected = [
        (
            o.kind,
            o.seq,
            templates[o.kind].format(*map(printed, list(o.request.values())[1:3])),
        )
        for o in SlowStar(data_dir).run("category", "payment").changes
    ]
    assert_same_rows(changes.dimension_insert_log(spark, data_dir), expected)


def test_insert_batches(spark, data_dir):
    assert_same_rows(
        changes.apply_all_or_nothing(spark, data_dir), SlowStar(data_dir).run_batches()
    )


def test_large_and_chained_insert_batches(spark, tmp_path, tiny_tasks):
    batches = [range(100), range(90, 200), range(100, 200), range(100)]
    batches += [(n, n + 1) for n in range(199, 260)] + [(300, 300), (300,)]
    inserts = [
        (
            position * 1000 + batch_id,
            f"I{n}",
            *[None] * 3,
            "1",
            *[None] * 5,
            batch_id,
            None,
        )
        for batch_id, invoice_numbers in enumerate(batches)
        for position, n in enumerate(invoice_numbers)
    ]
    data_dir = write_tables(
        tmp_path, categories=[("1", "Books")], insert_requests=inserts
    )
    assert_same_rows(
        changes.apply_all_or_nothing(spark, data_dir), SlowStar(data_dir).run_batches()
    )


def test_replayed_fact_table(spark, data_dir):
    assert_same_rows(
        changes.replay_all_requests(spark, data_dir), SlowStar(data_dir).run().fact
    )


def test_all_request_rejects(spark, odd_dir):
    rejected = [
        outcome for outcome in SlowStar(odd_dir).run().outcomes if outcome.message
    ]
    expected = [
        (o.kind, o.seq, list(o.request.values())[1], o.code, o.message)
        for o in rejected
    ]
    assert_same_rows(changes.all_request_rejects(spark, odd_dir), expected)


def test_outcome_summary(spark, data_dir):
    counts = defaultdict(Counter)
    for outcome in SlowStar(data_dir).run().outcomes:
        requested_at = outcome.request["requested_at"]
        counts[requested_at and requested_at.date(), outcome.kind][
            outcome.message is None
        ] += 1
    expected = [(*group, count[True], count[False]) for group, count in counts.items()]
    assert_same_rows(changes.request_outcome_summary(spark, data_dir), expected)


def check_version_history(spark, data_dir):
    reference = SlowStar(data_dir)
    current_versions = {row[0]: (*row, "stored", None) for row in reference.fact}
    closed_versions = []
    for change in reference.run().changes:
        if change.before:
            closed_versions.append(
                (*current_versions.pop(change.before[0]), change.kind, change.seq)
            )
        if change.after:
            current_versions[change.after[0]] = (*change.after, change.kind, change.seq)
    expected = closed_versions + [
        (*version, None, None) for version in current_versions.values()
    ]
    assert_same_rows(changes.invoice_version_history(spark, data_dir), expected)


def test_version_history(spark, data_dir):
    check_version_history(spark, data_dir)


def test_version_history_with_hot_key(spark, tmp_path):
    tables = generate_edge_case_tables(seed=5, hot_share=0.5) | {
        "category_requests": [],
        "payment_requests": [],
    }
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS_SETTING: "100"}
    ):
        check_version_history(spark, write_tables(tmp_path, **tables))


def test_key_lineage(spark, data_dir):
    lineage = {}
    for change in SlowStar(data_dir).run("update").changes:
        old_key = change.before[0]
        new_key = change.after[0]
        if old_key != new_key:
            original_key, _, n_changes, _ = lineage.pop(
                old_key, (old_key, old_key, 0, None)
            )
            lineage[new_key] = (original_key, new_key, n_changes + 1, change.seq)
    assert_same_rows(changes.invoice_key_lineage(spark, data_dir), lineage.values())


def test_rollback(spark, small_dir):
    requests = [
        request for kind in KINDS for request in load(small_dir, f"{kind}_requests")
    ]
    savepoint = max(
        r["seq"]
        for r in requests
        if r["requested_at"] and r["requested_at"] < datetime(2025, 1, 15)
    )
    expected = SlowStar(small_dir).run(up_to=savepoint).fact
    assert_same_rows(changes.rollback_to_savepoint(spark, small_dir), expected)


def test_rollback_without_savepoint_reverts_all_changes(spark, odd_dir):
    restored_df = changes.rollback_to_savepoint(spark, odd_dir, datetime(2000, 1, 1))
    assert_same_rows(restored_df, SlowStar(odd_dir).fact)


def test_refreshed_totals_match_full_recompute(spark, data_dir):
    groups = defaultdict(list)
    for row in SlowStar(data_dir).run("update").sales.values():
        invoice_date = row["invoice_date"]
        group = invoice_date and f"{invoice_date.year:04d}", row["shopping_mall"]
        groups[group].append((row["price"], row["quantity"]))
    expected = []
    for group, rows in groups.items():
        prices = [price for price, _ in rows if price is not None]
        amounts = [row[0] * row[1] for row in rows if None not in row]
        expected.append(
            (*group, len(rows), *[sum(v) if v else None for v in (prices, amounts)])
        )
    assert_same_rows(changes.refresh_mall_totals(spark, data_dir), expected)


def test_streaming_requests(spark, data_dir):
    reference = SlowStar(data_dir)
    initial_rows = {row[0]: row for row in reference.fact}
    final_rows = {row[0]: row for row in reference.run().fact}
    expected = [
        (*row, "removed") for key, row in initial_rows.items() if key not in final_rows
    ]
    expected += [
        (*row, "changed" if key in initial_rows else "added")
        for key, row in final_rows.items()
        if row != initial_rows.get(key)
    ]
    assert_same_rows(streams.stream_apply_requests(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        changes.apply_all_or_nothing,
        changes.all_or_nothing_changes,
        changes.invoice_version_history,
        changes.rollback_to_savepoint,
        changes.refresh_mall_totals,
        streams.stream_apply_requests,
        streams.stream_category_totals,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
