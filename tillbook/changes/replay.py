"""Replay calls whose dependencies cannot be expressed with window functions.

A replay group (``family``) that fits in a task is replayed in one pass. A larger group is split
into slices in call order, which first run speculatively in parallel. Each slice starts from a
guessed row for each ID that it references, initially the stored row. The guesses are then refined
from the slices' writes, and the group reruns from its first slice with an incorrect guess. A hot
key converges in a few passes, because writes propagate per field directly to the slices that read
them.

If a group does not converge, as with a long chain of key changes, its remaining slices run
sequentially. Each call is therefore replayed a bounded number of times, and the result always
matches a single sequential run.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.changes.calls import CELLS, explode_referenced_keys, since_column
from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.distributed.ordering import SLICE, group_by_slice
from tillbook.distributed.relay import relay, slice_event_groups
from tillbook.functions.rules import invalid_columns
from tillbook.schema import DIMENSIONS
from tillbook.sources.scratch import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPECULATIVE_PASSES = 3
_GUESS = "guess"
_CELL_SOURCE_COLUMNS = tuple(CELLS.values())
_PARENT_CELLS = tuple(
    list(CELLS).index(since_column(dimension)) for dimension in DIMENSIONS
)


def replay_in_order(calls: DataFrame, stored: DataFrame, n_calls: int) -> DataFrame:
    """Add ``found`` and ``target_taken`` to about ``n_calls`` calls that each have a ``family``."""
    output_columns = [name for name in calls.columns if name != "family"] + [
        "found",
        "target_taken",
    ]
    small_groups, large_groups = slice_event_groups(calls, ["seq", "step"], n_calls)
    results = [
        _run(
            small_groups.events,
            _initial_guesses(small_groups.events, stored),
            small_groups.n_slices,
        )
    ]
    if large_groups:
        results += _replay_slices(large_groups.events, stored, large_groups.n_slices)
    return union_all(
        events.filter(F.col("kind") != _GUESS).select(*output_columns)
        for events in results
    )


def _replay_slices(
    calls: DataFrame, stored: DataFrame, n_slices: int
) -> list[DataFrame]:
    is_guess = F.col("kind") == _GUESS
    is_stale = F.expr(f"({SLICE} >= stale_from) IS TRUE")
    pending = calls
    guesses = _initial_guesses(calls, stored)
    converged = []
    for _ in range(_SPECULATIVE_PASSES):
        replayed = materialize(_run(pending, guesses, n_slices), "replayed")
        guesses = materialize(_refine_guesses(replayed.filter(is_guess)), "guesses")
        stale_groups = (
            guesses.filter("was_wrong")
            .groupBy("family")
            .agg(F.min(SLICE).alias("stale_from"))
        )
        stale_groups = materialize(stale_groups, "stale")
        findings = skew_aware_join(replayed.filter(~is_guess), stale_groups, "family")
        converged.append(findings.filter(~is_stale))
        if stale_groups.isEmpty():
            return converged
        pending = findings.filter(is_stale).select(*calls.columns)
        guesses = skew_aware_join(guesses, stale_groups, "family", "inner").filter(
            is_stale
        )

    def replay_round(
        round_calls: DataFrame, input_states: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        replayed = _run(
            round_calls, input_states.withColumnRenamed("state", "given"), n_slices
        )
        replayed = materialize(replayed, "replayed")
        final_state_expr = "if(found.invoice_id IS NULL, NULL, found) AS state"
        return replayed, replayed.filter(is_guess).selectExpr(
            "family", SLICE, "key", final_state_expr
        )

    initial_states = guesses.selectExpr("family", SLICE, "key", "given AS state")
    return converged + relay(pending, initial_states, replay_round)


def _initial_guesses(calls: DataFrame, stored: DataFrame) -> DataFrame:
    return (
        calls.select("family", SLICE, explode_referenced_keys())
        .distinct()
        .join(stored, "key", "left")
    )


def _refine_guesses(guesses: DataFrame) -> DataFrame:
    """Set each field to the last value written by an earlier slice, or else its initial value."""
    key_window = Window.partitionBy("key").orderBy(SLICE)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    fields = []
    for field_idx, field in enumerate(CELLS):
        written = F.expr(
            f"if(bit_get(written, {field_idx}) = 1, struct(found.{field}), NULL)"
        )
        latest = F.coalesce(
            F.last(written, True).over(preceding_window),
            F.expr(f"struct(opening.{field})"),
        )
        fields.append(latest[field].alias(field))
    return (
        guesses.withColumn("opening", F.first("given").over(key_window))
        .withColumn("row", F.struct(*fields))
        .withColumn("row", F.expr("if(row.invoice_id IS NULL, NULL, row)"))
        .selectExpr(
            "family", SLICE, "key", "row AS given", "NOT row <=> given AS was_wrong"
        )
    )


def _run(calls: DataFrame, guesses: DataFrame, n_slices: int) -> DataFrame:
    """Replay every slice. Guesses are returned with the ID's final row and a ``written`` bitmask."""
    guesses = guesses.select(
        "family", SLICE, "key", "given", F.lit(_GUESS).alias("kind")
    )
    violations = F.when(F.col("given").isNotNull(), invalid_columns("given"))
    events = union_all([calls, guesses]).withColumn("faults", violations)
    added_columns = [
        "given AS found",
        "boolean(NULL) AS target_taken",
        "bigint(NULL) AS written",
    ]
    schema = events.selectExpr("*", *added_columns).schema
    return group_by_slice(events, n_slices).applyInArrow(_replay_slice, schema)


def _replay_slice(events: pa.Table) -> pa.Table:
    """Replay one slice, tracking only each field's source event so sale values stay in Arrow."""
    sort_keys = [("seq", "ascending"), ("step", "ascending")]
    events = events.sort_by(sort_keys, null_placement="at_start")
    input_rows = events["given"].combine_chunks()
    arrays = input_rows.flatten()
    sources, target_taken = _replay_events(
        events, {idx: arrays[idx].to_pylist() for idx in _PARENT_CELLS}
    )
    values = [
        array.take(pa.array(indices, mask=indices < 0))
        for array, indices in zip(arrays, sources.T)
    ]
    is_written = sources != np.arange(len(sources))[:, None]
    return (
        events.append_column(
            "found", pa.StructArray.from_arrays(values, fields=list(input_rows.type))
        )
        .append_column("target_taken", pa.array(target_taken))
        .append_column("written", pa.array(is_written @ (1 << np.arange(len(arrays)))))
    )


def _replay_events(
    events: pa.Table, valid_from: Mapping[int, list]
) -> tuple[np.ndarray, list[bool]]:
    """Return, per event in order, the sources of the row it sees and whether its target ID exists.

    Row state is a pair of sources (the indices of the events that set its fields) and rule
    violations (``None`` if the row does not exist).
    """
    names = ("kind", "key", "target", "column", "sound", "faults")
    columns = [events["seq"].fill_null(0), *[events[name] for name in names]]
    missing_row = ((-1,) * len(_CELL_SOURCE_COLUMNS), None)
    state = {}
    found = []
    target_taken = []
    guess_indices = {}
    for idx, event in enumerate(
        zip(*(column.to_numpy().tolist() for column in columns))
    ):
        seq, kind, key, target, column, is_valid, input_violations = event
        sources, violations = state.get(key, missing_row)
        found.append(sources)
        target_taken.append(state.get(target, missing_row)[1] is not None)
        if kind == _GUESS:
            guess_indices[key] = idx
            state[key] = ((idx,) * len(sources), input_violations)
        elif not is_valid:
            continue
        elif kind == "insert" and violations is None:
            state[key] = ((idx,) * len(sources), "")
        elif kind == "update" and violations in ("", column) and not target_taken[idx]:
            updated = [
                idx if source_column == column else source
                for source, source_column in zip(sources, _CELL_SOURCE_COLUMNS)
            ]
            state[key] = missing_row
            state[target or key] = (tuple(updated), "")
        elif kind == "delete" and violations is not None:
            parent_seqs = [
                valid_from[field_idx][sources[field_idx]] for field_idx in _PARENT_CELLS
            ]
            if None not in parent_seqs and max(parent_seqs) <= seq:
                state[key] = missing_row
    for key, idx in guess_indices.items():
        found[idx] = state[key][0]
    return np.array(found, dtype=np.int32), target_taken
