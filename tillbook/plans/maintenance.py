"""Apply change requests to a published star schema and roll them back.

These jobs maintain the ``change_log`` and ``rejects`` tables alongside the star schema. All five
are published atomically, so the logs always match the data readers see. In both logs, ``first_seq``
gives a request's execution order: its own ``seq``, or the lowest ``seq`` in its batch.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.changes.batches import (
    decide_insert_batches,
    decide_mixed_batches,
    with_first_seq,
)
from tillbook.changes.calls import SALE_KINDS, referenced_invoice_ids
from tillbook.changes.effects import (
    STEP,
    added_members,
    backward_patch,
    forward_patch,
    undo_changes,
)
from tillbook.changes.journal import filter_accepted, build_journal, filter_rejected
from tillbook.changes.logs import change_log, reject_table
from tillbook.distributed.joins import union_all
from tillbook.distributed.membership import keep_matching
from tillbook.plans.loading import (
    BATCHES,
    HISTORY_TABLES,
    LAST_CALL,
    LAST_CHANGE,
    MERGED_AFTER,
    append_sales,
    current_star,
    narrowed_star,
    patch_sales,
)
from tillbook.schema import DIMENSIONS, REQUEST_KINDS, Requests, Star
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize, temporary_scratch
from tillbook.sources.snapshots import Draft, Snapshot

# The min and max ``first_seq`` of a set of requests, or an empty list if there are none.
SeqRange = list[int]


class OutOfOrderError(ValueError):
    """Raised when incoming requests precede requests that were already applied."""


def stage_journal(
    draft: Draft, star: Star, requests: Requests, journal: DataFrame
) -> SeqRange:
    """Write the journal's table changes, log entries and rejects to the draft.

    Dimension requests never modify the fact table, which is always published with its dimensions.
    Rollback needs the log in execution order, so out-of-order changes raise ``OutOfOrderError``.
    """
    if "first_seq" not in journal.columns:
        journal = journal.withColumn("first_seq", F.col("seq"))
    changes = filter_accepted(journal)
    requests_by_kind = requests.tables()
    sale_kinds = [kind for kind in SALE_KINDS if kind in requests_by_kind]
    tasks = [
        lambda: _validate_seq_range(draft, journal),
        lambda: draft.append("change_log", change_log(journal, requests_by_kind)),
        lambda: draft.append("rejects", reject_table(journal, requests)),
    ]
    if sale_kinds == ["insert"]:
        inserted = changes.filter("kind = 'insert'").select("after.*")
        tasks.append(lambda: append_sales(draft, star, inserted))
    elif sale_kinds:
        tasks.append(lambda: patch_sales(draft, star, forward_patch(changes)))
    for dimension in DIMENSIONS:
        if dimension.kind in requests_by_kind or (
            sale_kinds and dimension.kind not in draft
        ):
            dim_table = star.members(dimension).unionByName(
                added_members(changes, dimension)
            )
            tasks.append(partial(draft.replace, dimension.kind, dim_table))
    return run_concurrently(draft.spark, tasks)[0]


def _validate_seq_range(draft: Draft, journal: DataFrame) -> SeqRange:
    position_expr = f"if(error_message IS NULL, array(first_seq, {STEP}), NULL)"
    *seq_range, first_change, last_change = journal.selectExpr(
        "min(first_seq)",
        "max(first_seq)",
        f"min({position_expr})",
        f"max({position_expr})",
    ).first()
    if first_change:
        last_logged = draft.marks.get(LAST_CHANGE)
        if last_logged and first_change <= last_logged:
            raise OutOfOrderError(
                f"seq {first_change[0]} can't be applied after seq {last_logged[0]}"
            )
        draft.marks[LAST_CHANGE] = last_change
    return [] if None in seq_range else seq_range


def publish_once(
    spark: SparkSession,
    output: str,
    batch: str,
    stage: Callable[[Draft, int | None], SeqRange | None],
) -> Snapshot:
    """Stage and publish a named batch idempotently, skipping it if already applied to ``output``.

    If the batch was partially rolled back, ``stage`` receives the savepoint to resume from.
    """
    draft = Draft(spark, output)
    batches = draft.marks.get(BATCHES, {})
    previous_state = batches.get(batch, {"span": [], "is_whole": False})
    if previous_state["is_whole"]:
        return Snapshot(spark, output, draft.version)
    with temporary_scratch(spark):
        bounds = previous_state["span"] + (
            stage(draft, max(previous_state["span"], default=None)) or []
        )
    batch_state = {"span": bounds[:1] + bounds[-1:], "is_whole": True}
    return draft.publish({BATCHES: {**batches, batch: batch_state}})


def _is_after(column: str, savepoint: int | None) -> Column:
    return F.lit(True) if savepoint is None else F.col(column) > savepoint


def _star_for_requests(
    draft: Draft, star: Star, requests: Requests
) -> AbstractContextManager[Star]:
    """Prefilter the fact table if there are updates, since they both look up and patch sales."""
    if requests.update is None:
        return nullcontext(star)
    tables = requests.tables()
    invoice_ids = union_all(
        referenced_invoice_ids(tables[kind]) for kind in SALE_KINDS if kind in tables
    )
    return narrowed_star(draft, star, invoice_ids)


def apply_requests(
    star: Star | None,
    requests: Requests,
    output: str,
    *,
    batch: str,
    all_or_nothing: bool = False,
) -> Snapshot:
    """Apply requests of any kind in global sequence order and publish the result under ``output``.

    ``star`` supplies any tables missing from ``output``. ``batch`` is the idempotency key: reruns
    apply nothing twice, so corrected requests need a new batch name. By default, rejected requests
    are recorded and the rest are applied. With ``all_or_nothing``, a single rejection leaves the
    star schema and its change log unchanged.
    """

    def stage(draft: Draft, savepoint: int | None) -> SeqRange:
        is_pending = _is_after("seq", savepoint)
        pending = Requests(
            **{kind: df.filter(is_pending) for kind, df in requests.tables().items()}
        )
        with _star_for_requests(draft, current_star(draft, star), pending) as base_star:
            journal = build_journal(base_star, pending)
            if all_or_nothing and not filter_rejected(journal).isEmpty():
                journal = journal.filter("error_message IS NOT NULL")
            return stage_journal(draft, base_star, pending, journal)

    return publish_once(requests.spark, output, batch, stage)


def apply_insert_batches(
    star: Star | None, inserts: DataFrame, output: str, *, batch: str
) -> Snapshot:
    """Apply inserts like ``apply_requests``, committing or rolling back per ``batch_id``.

    ``insert_batches`` records each batch's outcome, and ``batch_invoices`` the invoices it added.
    """

    def stage(draft: Draft, savepoint: int | None) -> SeqRange:
        base_star = current_star(draft, star)
        pending = with_first_seq(inserts).filter(_is_after("first_seq", savepoint))
        batches, journal = decide_insert_batches(base_star, pending)
        invoices = filter_accepted(journal).select("first_seq", "after.invoice_id")
        tasks = [
            lambda: stage_journal(draft, base_star, Requests(insert=inserts), journal),
            lambda: draft.append("insert_batches", batches),
            lambda: draft.append("batch_invoices", invoices),
        ]
        return run_concurrently(draft.spark, tasks)[0]

    return publish_once(inserts.sparkSession, output, batch, stage)


def apply_mixed_batches(
    star: Star | None, feed: DataFrame, output: str, *, batch: str
) -> Snapshot:
    """Apply a mixed-``kind`` feed like ``apply_requests``, atomically per ``batch_id``.

    ``mixed_batches`` records each batch's outcome, and ``rejects`` its first failure.
    """

    def stage(draft: Draft, savepoint: int | None) -> SeqRange:
        pending = with_first_seq(feed).filter(_is_after("first_seq", savepoint))
        with narrowed_star(
            draft, current_star(draft, star), referenced_invoice_ids(feed)
        ) as base_star:
            batches, journal = decide_mixed_batches(base_star, pending)
            # The reject table scans the requests once per kind, so materialize only the rejected ones.
            rejected = materialize(
                keep_matching(feed, filter_rejected(journal).select("seq")), "refused"
            )
            tasks = [
                lambda: stage_journal(
                    draft, base_star, Requests.from_feed(rejected), journal
                ),
                lambda: draft.append("mixed_batches", batches),
            ]
            return run_concurrently(draft.spark, tasks)[0]

    return publish_once(feed.sparkSession, output, batch, stage)


def read_insert_batches(snapshot: Snapshot) -> DataFrame:
    """Return each insert batch with ``rows_added``, the number of its invoices in the fact table."""
    invoices = snapshot.read("batch_invoices")
    batches = snapshot.read("insert_batches")
    matched_sales = keep_matching(snapshot.read("sales"), invoices.select("invoice_id"))
    added_per_batch = invoices.join(matched_sales, "invoice_id", "left_semi").groupBy(
        "first_seq"
    )
    added_per_batch = added_per_batch.agg(F.count("*").alias("rows_added"))
    return batches.join(added_per_batch, "first_seq", "left").fillna({"rows_added": 0})


def savepoint_before(requests: Requests, cutoff_time: datetime) -> int | None:
    """Return the highest ``seq`` requested before a wall-clock time, or ``None`` if there is none."""
    request_times = union_all(
        table.select("seq", "requested_at") for table in requests.tables().values()
    )
    is_before_cutoff = F.col("requested_at") < F.lit(cutoff_time.isoformat()).cast(
        "timestamp_ntz"
    )
    return request_times.filter(is_before_cutoff).agg(F.max("seq")).first()[0]


def roll_back(spark: SparkSession, output: str, savepoint: int | None) -> Snapshot:
    """Roll back every request after ``savepoint`` (a ``seq``), or all requests if it is ``None``.

    Uses only the change log's before-images, so no requests are replayed and only restored rows
    are written. An atomic batch is retained or rolled back as a unit. Rolled-back requests are
    removed from the logs and can be reapplied; repeating the rollback is a no-op. Merges aren't
    logged, so changes made before a merge can't be rolled back.
    """
    draft = Draft(spark, output)
    min_savepoint = draft.marks.get(MERGED_AFTER)
    if min_savepoint is not None and (savepoint is None or savepoint < min_savepoint):
        raise ValueError(
            f"a delivery was merged after seq {min_savepoint}; earlier changes must stay"
        )
    is_after_savepoint = _is_after("first_seq", savepoint)
    changes_to_undo = draft.read("change_log").filter(is_after_savepoint)
    star = draft.star()
    restored_star = undo_changes(star, changes_to_undo)
    tables = {
        name: draft.read(name).filter(~is_after_savepoint)
        for name in HISTORY_TABLES
        if name in draft
    }
    tables |= {
        dimension.kind: restored_star.members(dimension) for dimension in DIMENSIONS
    }
    last_change = tables["change_log"].selectExpr(f"max(array(first_seq, {STEP}))")
    tasks = [
        lambda: patch_sales(draft, star, backward_patch(changes_to_undo)),
        lambda: draft.replace_all(tables),
        lambda: draft.marks.update({LAST_CHANGE: last_change.first()[0]}),
    ]
    run_concurrently(spark, tasks)
    return draft.publish(_roll_back_marks(draft.marks, savepoint))


def _roll_back_marks(metadata: dict, savepoint: int | None) -> dict:
    """Return the batch states and the stream's last processed request as of the savepoint."""
    batches = {}
    for name, batch_state in metadata.get(BATCHES, {}).items():
        retained_bounds = [
            seq
            for seq in batch_state["span"]
            if savepoint is not None and seq <= savepoint
        ]
        if retained_bounds == batch_state["span"]:
            batches[name] = batch_state
        elif retained_bounds:
            batches[name] = {"span": [retained_bounds[0], savepoint], "is_whole": False}
    last_call = metadata.get(LAST_CALL)
    if last_call:
        last_call = (
            None
            if savepoint is None
            else min(last_call, [savepoint, len(REQUEST_KINDS)])
        )
    return {BATCHES: batches, LAST_CALL: last_call}
