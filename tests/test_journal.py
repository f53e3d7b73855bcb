"""Tests that bulk request validation matches the sequential reference implementation."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support.odd_tables import (
    CATEGORIES,
    PAYMENT_METHODS,
    generate_edge_case_tables,
)
from tests.support.one_at_a_time import SlowStar
from tests.support.shop import create_requests_df
from tests.support.tables import assert_same_rows, physical_plan, write_tables
from tillbook.changes import replay
from tillbook.changes.calls import collect_parent_ids, prepare_calls
from tillbook.changes.effects import apply_changes, undo_changes
from tillbook.changes.findings import find
from tillbook.changes.journal import filter_accepted, build_journal
from tillbook.session import TASK_ROWS_SETTING, settings
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_requests, read_star


def make_sale(invoice_id, age=30):
    return (
        invoice_id,
        "C1",
        "Male",
        age,
        "1",
        1,
        Decimal("9.99"),
        "1",
        date(2024, 1, 1),
        "North",
    )


def check_journal(spark, input_dir, *kinds):
    journal = build_journal(
        read_star(spark, input_dir), read_requests(spark, input_dir, *kinds)
    )
    reference = SlowStar(input_dir).run(*kinds)
    assert_same_rows(
        journal.select("kind", "seq", "error_code", "error_message", "before", "after"),
        [
            (o.kind, o.seq, o.code, o.message, o.before, o.after)
            for o in reference.outcomes
        ],
    )
    return journal, reference


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records the number of calls in each replay pass."""
    counts, run = [], replay._run
    monkeypatch.setattr(
        replay, "_run", lambda *args: counts.append(args[0].count()) or run(*args)
    )
    return counts


@pytest.mark.parametrize(
    "kinds",
    [
        ("insert",),
        ("delete",),
        ("update",),
        ("insert", "delete"),
        ("payment", "delete"),
    ],
    ids="+".join,
)
def test_journal_matches_reference_for_selected_kinds(spark, odd_dir, kinds):
    check_journal(spark, odd_dir, *kinds)


def test_all_kinds_can_be_applied_and_undone(spark, data_dir):
    journal, reference = check_journal(spark, data_dir)
    original = read_star(spark, data_dir)
    updated = apply_changes(original, filter_accepted(journal))
    assert_same_rows(updated.sales, reference.fact)
    assert_same_rows(updated.category, reference.categories.items())
    assert_same_rows(updated.payment, reference.payments.items())
    for name, table in undo_changes(updated, filter_accepted(journal)).tables().items():
        assert_same_rows(table, original.tables()[name])


@pytest.mark.parametrize(
    ("seed", "n_ids", "hot_share"), [(2, 12, 0.0), (3, 900, 0.0), (4, 300, 0.34)]
)
def test_journal_matches_reference_across_many_slices(
    spark, tmp_path, seed, n_ids, hot_share
):
    input_dir = write_tables(
        tmp_path, **generate_edge_case_tables(seed, n_ids, hot_share)
    )
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        check_journal(spark, input_dir)


def test_journal_matches_reference_above_task_and_broadcast_limits(
    spark, odd_dir, tiny_tasks
):
    check_journal(spark, odd_dir)


def test_non_key_updates_use_one_shuffle_and_no_python_udf(spark, shop_star):
    updates = create_requests_df(
        spark, "update", ("I000001", "age", "1"), (None, "age", "2")
    )
    parent_ids = collect_parent_ids(shop_star)
    calls = materialize(prepare_calls({"update": updates}, parent_ids), "test")
    plan = physical_plan(find(calls, shop_star.sales, parent_ids, ["update"]))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort ")) == (1, 1)
    assert "Arrow" not in plan


def test_hot_key_replays_in_at_most_three_passes(spark, tmp_path, passes):
    updates = [("gender", "Female"), ("age", "40"), ("shopping_mall", None)]
    updates += [("price", str(n % 7)) for n in range(2000)]
    input_dir = write_tables(
        tmp_path,
        invoices=[make_sale("I0", age=101)],
        update_requests=[
            (seq, "I0", *update, None) for seq, update in enumerate(updates)
        ],
    )
    with settings(spark, {TASK_ROWS_SETTING: "5"}):
        check_journal(spark, input_dir, "update")
    assert len([n_calls for n_calls in passes if n_calls]) <= 3


def test_long_chain_of_key_changes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        invoices=[make_sale("I0"), make_sale("I250")],
        categories=CATEGORIES,
        payment_methods=PAYMENT_METHODS,
        update_requests=[
            (n, f"I{n}", "invoice_id", f"I{n + 1}", None) for n in range(300)
        ],
        delete_requests=[(248, "I250", None)],
    )
    with settings(spark, {TASK_ROWS_SETTING: "200"}):
        _, reference = check_journal(spark, input_dir, "update", "delete")
    assert list(reference.sales) == ["I300"]


@pytest.mark.parametrize(
    "length", [800, pytest.param(3_200, marks=pytest.mark.thorough)]
)
def test_replayed_calls_scale_linearly_with_chain_length(
    spark, tmp_path, passes, length
):
    key_updates = [(n, f"I{n}", "invoice_id", f"I{n + 1}", None) for n in range(length)]
    input_dir = write_tables(
        tmp_path, invoices=[make_sale("I0")], update_requests=key_updates
    )
    with settings(
        spark, {TASK_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "32"}
    ):
        check_journal(spark, input_dir, "update")
    assert sum(passes) <= 4 * length


def test_small_connected_components_replay_in_one_pass(spark, tmp_path, passes):
    key_updates = [(n, f"I{n}", "invoice_id", f"I{n + 40}", None) for n in range(200)]
    invoices = [make_sale(f"I{n}") for n in range(40)]
    input_dir = write_tables(tmp_path, invoices=invoices, update_requests=key_updates)
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        check_journal(spark, input_dir, "update")
    assert passes == [200]
