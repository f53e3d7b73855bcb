"""Resolve unique-key conflicts in order for contenders that each claim several keys atomically.

A contender wins if no earlier winner holds any of its keys, and a loser holds no keys. An outcome
can therefore depend on a conflict chain of any length: of (1, A), (2, A), (2, B), only the second
loses.
"""

from __future__ import annotations

import sys
from collections.abc import Collection
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.components import connected_components
from tillbook.distributed.groups import with_group_totals
from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.distributed.ordering import SLICE, group_by_slice
from tillbook.distributed.relay import relay, slice_event_groups
from tillbook.session import get_max_task_rows
from tillbook.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLOW_PROGRESS_RATIO = 0.8


def find_losing_contenders(claims: DataFrame) -> DataFrame:
    """Return the ``turn`` of every losing contender, given distinct ``(turn, key)`` rows.

    ``turn`` is a contender's unique sequence number, and ``key`` is a non-null string. Each
    iteration removes losers and drops keys that are no longer contested. Plain aggregation
    resolves hot keys and short chains. Once the remaining claims fit in one task, or only long
    chains are left, they are processed sequentially, each claim once.
    """
    max_task_rows = get_max_task_rows(claims.sparkSession)
    losers: list[DataFrame] = []
    contested = _find_contested_claims(claims)
    n_claims, stalled = contested.count(), False
    while n_claims > max_task_rows and not stalled:
        losers.append(materialize(_find_immediate_losers(contested), "losers"))
        contested = _find_contested_claims(
            skew_aware_join(contested, losers[-1], "turn", "left_anti")
        )
        n_previous, n_claims = n_claims, contested.count()
        stalled = n_claims > n_previous * _SLOW_PROGRESS_RATIO
    if n_claims > max_task_rows:
        losers.append(_resolve_conflict_chains(contested, n_claims))
    else:
        losers.append(
            contested.groupBy().applyInArrow(_resolve_component, "turn bigint")
        )
    return materialize(union_all(losers), "losers")


def _find_contested_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on keys with multiple contenders, adding each key's ``first_turn``."""
    aggregates = {"first_turn": F.min("turn"), "n_claims": F.count("*")}
    claims_with_counts = with_group_totals(
        claims.select("turn", "key"), ["key"], aggregates
    )
    return materialize(
        claims_with_counts.filter("n_claims > 1").drop("n_claims"), "claims"
    )


def _find_immediate_losers(contested: DataFrame) -> DataFrame:
    """Return the turns that lose a key to a contender that is first for all of its own keys."""
    winners = (
        contested.groupBy("turn")
        .agg(F.expr("every(turn = first_turn)").alias("leads"))
        .filter("leads")
        .select(F.col("turn").alias("first_turn"))
    )
    losing_claims = skew_aware_join(
        contested.filter("turn != first_turn"), winners, "first_turn", "left_semi"
    )
    return losing_claims.select("turn").distinct()


def _resolve_conflict_chains(contested: DataFrame, n_claims: int) -> DataFrame:
    """Return the losers in each connected component. A key's state is the turn that holds it."""
    components = connected_components(
        contested.selectExpr("turn AS a", "first_turn AS b")
    )
    labelled_claims = skew_aware_join(
        contested.select("turn", "key"), components.toDF("turn", "family"), "turn"
    )
    unsplit, split = slice_event_groups(
        materialize(labelled_claims, "chains"), ["turn", "key"], n_claims
    )
    losers = [
        group_by_slice(unsplit.events, unsplit.n_slices).applyInArrow(
            _resolve_component, "turn bigint"
        )
    ]

    # A contender may acquire keys in one slice and lose in a later one. Each slice has at most two
    # losers at its boundaries.
    boundary_losers: set[int] = set()

    def run_round(
        claims: DataFrame, initial_states: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        rows = union_all([claims, initial_states]).withColumn(
            "is_at_cut", F.lit(None).cast("boolean")
        )
        known_losers = frozenset(boundary_losers)
        slices = group_by_slice(rows, split.n_slices)
        resolved = slices.applyInArrow(
            lambda table: _resolve_slice(table, known_losers), rows.schema
        )
        resolved = materialize(resolved, "walked")
        boundary_losers.update(
            row.turn for row in resolved.filter("is_at_cut").collect()
        )
        final_states = resolved.filter("turn IS NULL").select(*initial_states.columns)
        return resolved.select("turn").dropna(), final_states

    if split:
        initial_states = split.events.selectExpr(
            "family", SLICE, "key", "bigint(NULL) AS state"
        ).distinct()
        losers += relay(split.events, initial_states, run_round)
    return union_all(losers).distinct()


def _resolve_claims(
    claims: pa.Table, key_owners: dict[str, int | None], known_losers: set[int]
) -> list[int]:
    """Return the losing turns, updating ``key_owners`` and ``known_losers`` in place.

    A key whose owner has lost is treated as unclaimed.
    """
    losers = []
    sorted_claims = sorted(zip(claims["turn"].to_pylist(), claims["key"].to_pylist()))
    for turn, turn_claims in groupby(sorted_claims, itemgetter(0)):
        keys = [key for _, key in turn_claims]
        if (
            turn in known_losers
            or {key_owners.get(key) for key in keys} - {None} - known_losers
        ):
            losers.append(turn)
            known_losers.add(turn)
        else:
            key_owners.update(dict.fromkeys(keys, turn))
    return losers


def _resolve_component(claims: pa.Table) -> pa.Table:
    return pa.table({"turn": pa.array(_resolve_claims(claims, {}, set()), pa.int64())})


def _resolve_slice(rows: pa.Table, known_losers: Collection[int]) -> pa.Table:
    is_claim = rows["turn"].is_valid()
    claims = rows.filter(is_claim)
    initial_states = rows.filter(pc.invert(is_claim)).to_pylist()
    key_owners = {state_row["key"]: state_row["state"] for state_row in initial_states}
    positions = list(zip(claims["family"].to_pylist(), claims["turn"].to_pylist()))
    boundary_turns = min(positions)[1], max(positions)[1]
    losers = [
        initial_states[0] | {"turn": turn, "is_at_cut": turn in boundary_turns}
        for turn in _resolve_claims(claims, key_owners, set(known_losers))
    ]
    final_states = [
        state_row | {"state": key_owners[state_row["key"]]}
        for state_row in initial_states
    ]
    return pa.Table.from_pylist(losers + final_states, rows.schema)
