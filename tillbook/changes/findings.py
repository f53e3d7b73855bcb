"""Resolve the state that each call would see if the calls ran sequentially.

A finding is a call with three more columns: ``present``, whether its key exists; ``found``, the
tracked row for that key; and ``target_taken``, whether the new ID of a key change already exists.
These fully determine the call's outcome. Each call uses the cheapest strategy that is exact for it:

- Insert-only and delete-only batches need one aggregation, since the first ``sound`` call wins.
- An invoice with a stable ID, a single lifecycle and few calls needs one shuffle and some windows.
- All other calls are replayed in order, in slices of bounded size (see ``replay``).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.changes.calls import (
    CELLS,
    Parents,
    has_parent,
    explode_referenced_keys,
    lookup_stored_rows,
)
from tillbook.changes.replay import replay_in_order
from tillbook.distributed.components import connected_components
from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.distributed.membership import keep_matching
from tillbook.functions.rules import invalid_columns
from tillbook.schema import CATEGORY, PAYMENT
from tillbook.session import run_concurrently, get_max_task_rows
from tillbook.sources.scratch import materialize


def find(
    calls: DataFrame,
    sales: DataFrame,
    parents: Parents,
    kinds: Collection[str],
    *,
    screen: bool = True,
) -> DataFrame:
    """Return the findings for all calls. ``kinds`` lists every kind of request in the batch.

    Disable ``screen`` for update or mixed batches that reference most of the sales.
    """
    if set(kinds) == {"insert"}:
        return _find_for_inserts(calls, sales)
    if set(kinds) == {"delete"}:
        return _find_for_deletes(calls, sales, parents)

    keyed = calls.filter("key IS NOT NULL")
    stored, (replay_groups, n_replay_calls) = run_concurrently(
        calls.sparkSession,
        [
            lambda: materialize(
                lookup_stored_rows(sales, keyed, parents, screen=screen), "stored-rows"
            ),
            lambda: _find_replay_groups(keyed),
        ],
    )
    single_lifecycle_calls = skew_aware_join(
        calls, replay_groups.select("key"), "key", "left_anti"
    )
    findings = [_find_for_single_lifecycle(single_lifecycle_calls, stored)]
    if n_replay_calls:
        replay_calls = materialize(
            skew_aware_join(keyed, replay_groups, "key", "inner"), "tangled"
        )
        findings.append(replay_in_order(replay_calls, stored, n_replay_calls))
    return union_all(findings).withColumn(
        "present", F.expr("found.invoice_id IS NOT NULL")
    )


def as_findings(
    calls: DataFrame, present: Column, found: Column | None = None
) -> DataFrame:
    """Build findings for calls without key changes. Inserts never read ``found``, so may omit it."""
    null_row = F.lit(None).cast(calls.schema["given"].dataType)
    return calls.withColumns(
        {
            "present": present.eqNullSafe(True),
            "found": null_row if found is None else found,
            "target_taken": F.lit(False),
        }
    )


def _is_deletable(row_column: str) -> Column:
    return has_parent(row_column, CATEGORY) & has_parent(row_column, PAYMENT)


def stored_keys(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Return ``(key, stored)``, with ``stored`` true, for call keys found in the fact table."""
    keys = sales.selectExpr("invoice_id AS key", "true AS stored")
    return keep_matching(keys, calls.select("key"))


def _find_for_inserts(calls: DataFrame, sales: DataFrame) -> DataFrame:
    key_status = (
        union_all(
            [stored_keys(calls, sales), calls.filter("sound").select("key", "seq")]
        )
        .groupBy("key")
        .agg(F.expr("any(stored) AS stored"), F.min("seq").alias("first_seq"))
    )
    return as_findings(
        skew_aware_join(calls, key_status, "key"), F.expr("stored OR first_seq < seq")
    )


def _find_for_deletes(
    calls: DataFrame, sales: DataFrame, parents: Parents
) -> DataFrame:
    stored = lookup_stored_rows(sales, calls, parents).withColumnRenamed(
        "given", "stored"
    )
    first_deletes = calls.groupBy("key").agg(F.min("seq").alias("first_seq"))
    joined = skew_aware_join(calls, stored.join(first_deletes, "key"), "key")
    already_deleted = _is_deletable("stored") & F.expr("first_seq < seq")
    return as_findings(
        joined, F.col("stored").isNotNull() & ~already_deleted, F.col("stored")
    )


def _find_replay_groups(calls: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(key, family)`` for the IDs that need a replay, and their total reference count.

    IDs connected by possible key changes form one replay group (``family``). Any other ID gets its
    own group if it might be reinserted after a delete, or its calls exceed the per-task row limit.
    """
    components = connected_components(calls.selectExpr("key AS a", "target AS b"))
    key_stats = (
        calls.select(explode_referenced_keys(), "kind", "seq", "sound")
        .groupBy("key")
        .agg(
            F.count("*").alias("n_calls"),
            F.expr("min(seq) FILTER (WHERE sound AND kind = 'delete')").alias(
                "first_delete"
            ),
            F.expr("max(seq) FILTER (WHERE sound AND kind = 'insert')").alias(
                "last_insert"
            ),
        )
    )
    needs_replay = F.expr(
        f"last_insert > first_delete OR n_calls > {get_max_task_rows(calls.sparkSession)}"
    )
    group_id = F.coalesce("component", F.when(needs_replay, F.col("key")))
    replay_groups = materialize(
        key_stats.join(components.withColumnRenamed("node", "key"), "key", "left")
        .select("key", group_id.alias("family"), "n_calls")
        .filter("family IS NOT NULL"),
        "families",
    )
    return (
        replay_groups.drop("n_calls"),
        replay_groups.agg(F.sum("n_calls")).first()[0] or 0,
    )


def _find_for_single_lifecycle(calls: DataFrame, stored: DataFrame) -> DataFrame:
    """Return findings for IDs with at most one row, from creation to its first successful delete.

    The rules apply to the full updated row, so ``sound`` updates are accepted starting with the
    first that leaves the row valid. That is any update if the row is already valid, an update to
    the invalid column if it has exactly one, and none otherwise.
    """
    # Calls with a null key match no row. Salt them by seq to avoid a skewed window partition.
    null_key_salt = F.expr("if(key IS NULL, seq, NULL)")
    key_window = Window.partitionBy("key", "apart").orderBy(
        F.asc_nulls_first("seq"), "step"
    )
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)

    can_create = F.expr("kind = 'stored' OR (sound AND kind = 'insert')")
    initial_violations = F.first(
        F.when(can_create, invalid_columns("given")), ignorenulls=True
    ).over(preceding_window)
    is_valid_update = F.expr("sound AND kind = 'update'")
    is_row_valid = F.max(is_valid_update & F.expr("birth_faults IN ('', column)")).over(
        running_window
    )
    # Wrap each value in a struct to distinguish a field set to null from an unchanged field.
    fields = []
    for field, column in CELLS.items():
        sets_field = f"born OR set_column = '{column}'" if column else "born"
        value = F.expr(f"if({sets_field}, struct(given.{field}), NULL)")
        fields.append(
            F.last(value, ignorenulls=True).over(preceding_window)[field].alias(field)
        )
    already_deleted = F.max(
        F.expr("sound AND kind = 'delete'") & _is_deletable("row")
    ).over(preceding_window)
    return (
        union_all([calls, stored.withColumn("kind", F.lit("stored"))])
        .withColumn("apart", null_key_salt)
        .withColumn("birth_faults", initial_violations)
        .withColumn("born", can_create & F.col("birth_faults").isNull())
        .withColumn(
            "set_column", F.when(is_valid_update & is_row_valid, F.col("column"))
        )
        .withColumn("row", F.struct(*fields))
        .withColumn("found", F.when(~already_deleted.eqNullSafe(True), F.col("row")))
        .filter("kind != 'stored'")
        .selectExpr(*calls.columns, "found", "false AS target_taken")
    )
