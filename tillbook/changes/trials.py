"""Find the first failing request in each batch, treating failed batches as rolled back.

Validation depends only on a sale's key state, not its values: whether it exists, which rules it
violates, and whether its dimension IDs have parent rows. Most requests leave that state unchanged,
so a hot invoice doesn't make its batches depend on each other. Dependent batches form a connected
component (``family``) and are validated in order.

Invoice IDs, dimension IDs and dimension names share one key space. A reference to a dimension ID
is its key, ``_SETTLED`` if the parent is known to exist, or null for a null ID.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Collection
from dataclasses import replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.changes.calls import conform_to_schema, pivot_new_value
from tillbook.distributed.components import connected_components
from tillbook.distributed.groups import with_group_totals
from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.distributed.membership import keep_matching
from tillbook.distributed.ordering import SLICE, group_by_slice
from tillbook.distributed.relay import relay, slice_event_groups
from tillbook.functions.parsing import coerce
from tillbook.functions.rules import (
    FOREIGN_KEY,
    ID_EXISTS,
    INVALID_VALUE,
    INVOICE_EXISTS,
    NAME_EXISTS,
    PARENT_MISSING,
    PRIMARY_KEY,
    RULE_MESSAGES,
    UNKNOWN_CATEGORY,
    UNKNOWN_INVOICE,
    UNKNOWN_KIND,
    invalid_columns,
)
from tillbook.schema import DIMENSIONS, REQUEST_FIELDS, SALE_COLUMNS, Star
from tillbook.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SETTLED = ""
_REFERENCES = {dimension.id_column: dimension.kind for dimension in DIMENSIONS}
_KEY_STATE_TYPE = "struct<faults: string, category: string, payment: string>"
_MEMBER_STATE = {"faults": "", "category": None, "payment": None}
_EMPTY_ENTRY = {"before": None, "after": None, "writer": None}
# ``target`` is the new key of an updated row, or the name key of a new dimension member.
_TRIAL_TYPES = {
    **dict.fromkeys(
        ("key", "target", "column", "early_error", "value_error"), "string"
    ),
    "given": _KEY_STATE_TYPE,
}


def find_first_failures(star: Star, requests: DataFrame) -> DataFrame:
    """Return ``(first_seq, seq, error_message)`` for each batch that fails when all run in order.

    ``requests`` contains requests of all kinds, each with the ``first_seq`` of its batch.
    """
    trials = materialize(_prepare_trials(star, requests), "trials")
    stored_states = materialize(_stored_key_states(star, trials), "standings")
    events = skew_aware_join(
        trials, _group_dependent_batches(trials, stored_states), "first_seq"
    )
    events = materialize(
        events.withColumn("family", F.coalesce("family", "first_seq")), "trials"
    )
    unsplit, split = slice_event_groups(events, ["first_seq", "seq"], events.count())
    results = [
        _run(
            unsplit.events,
            _initial_slice_states(unsplit.events, stored_states),
            unsplit.n_slices,
            (),
        )
    ]

    # A batch may write in one slice and fail in a later one. Each slice reports at most two
    # failed batches at its boundaries.
    boundary_failures: set[int] = set()

    def run_round(
        round_events: DataFrame, initial_states: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        result = materialize(
            _run(
                round_events,
                initial_states,
                split.n_slices,
                frozenset(boundary_failures),
            ),
            "tried",
        )
        boundary_failures.update(
            row.first_seq for row in result.filter("is_at_cut").collect()
        )
        return result, result.filter("state IS NOT NULL").select(
            *initial_states.columns
        )

    if split:
        results += relay(
            split.events,
            _initial_slice_states(split.events, stored_states, relayed=True),
            run_round,
        )
    failures = (
        union_all(results).filter("error_message IS NOT NULL").groupBy("first_seq")
    )
    first_failure = F.min(F.struct("seq", "error_message")).alias("failure")
    return failures.agg(first_failure).select("first_seq", "failure.*")


def _key(column: str, prefix: str = "") -> Column:
    return F.concat(F.lit(f"{column} "), prefix + column)


def _with_key_state(sales: DataFrame, star: Star) -> DataFrame:
    """Add ``given``, the key state derived from the sale columns."""
    references = []
    for dimension in DIMENSIONS:
        column = dimension.id_column
        is_stored = f"_stored_{dimension.kind}"
        parents = star.members(dimension).selectExpr(column, f"true AS {is_stored}")
        sales = skew_aware_join(sales, parents, column)
        reference = F.when(F.col(is_stored), _SETTLED).otherwise(_key(column))
        references.append(reference.alias(dimension.kind))
    return sales.withColumn(
        "given", F.struct(invalid_columns().alias("faults"), *references)
    )


def _prepare_trials(star: Star, requests: DataFrame) -> DataFrame:
    """Build one trial (a row to validate) per request, handling all kinds in a single scan."""
    kind = F.col("kind")
    # Request kinds share columns but differ in field width, so each kind gets its own prefixed
    # columns, which are null for other kinds.
    fields, prefixed_columns = [], {}
    for request_kind, request_fields in REQUEST_FIELDS.items():
        for field in request_fields:
            name = f"{request_kind}_{field.name}"
            fields.append(replace(field, name=name))
            prefixed_columns[name] = F.when(kind == request_kind, F.col(field.name))
    typed_requests = coerce(requests.withColumns(prefixed_columns), fields)

    update_columns = {
        name: F.col(f"update_{name}") for name in ("column_name", "new_value")
    }
    keys = [
        _key(kind_fields[0].name, f"{request_kind}_")
        for request_kind, kind_fields in REQUEST_FIELDS.items()
    ]
    name_keys = [
        _key(dimension.name_column, f"{dimension.kind}_") for dimension in DIMENSIONS
    ]
    kind_error = F.when(~kind.isin(*REQUEST_FIELDS).eqNullSafe(True), UNKNOWN_KIND)
    trials = pivot_new_value(typed_requests.withColumns(update_columns)).withColumns(
        {
            "key": F.coalesce(*keys),
            "target": F.coalesce(_key("invoice_id"), *name_keys),
            "early_error": kind_error.when(
                F.col("bad_columns").isNotNull(), INVALID_VALUE
            ),
            "value_error": F.when(kind == "update", F.col("value_error")),
        }
    )
    sales = trials.withColumns(
        {name: F.coalesce(f"insert_{name}", name) for name in SALE_COLUMNS}
    )
    return conform_to_schema(
        _with_key_state(sales, star), _TRIAL_TYPES, ["kind", "first_seq", "seq"]
    )


def _explode_key_references(rows: DataFrame, *keys: str) -> DataFrame:
    """Explode to one row per referenced key (``mention``), using all trial keys by default."""
    keys = keys or ("key", "target", "given.category", "given.payment")
    return rows.withColumn("mention", F.explode(F.array(*keys))).filter(
        F.col("mention") != _SETTLED
    )


def _stored_key_states(star: Star, trials: DataFrame) -> DataFrame:
    """Return ``(mention, stored)`` for all dimension keys and the invoices the trials reference."""
    sales = star.sales.withColumn("mention", _key("invoice_id"))
    referenced_keys = _explode_key_references(trials, "key", "target").select("mention")
    referenced_sales = keep_matching(sales, referenced_keys, screen=not star.narrowed)
    key_states = [
        _with_key_state(referenced_sales, star).selectExpr("mention", "given AS stored")
    ]
    member_state = F.expr(f"CAST(struct('', NULL, NULL) AS {_KEY_STATE_TYPE})")
    for dimension in DIMENSIONS:
        keys = F.explode(
            F.array(_key(dimension.id_column), _key(dimension.name_column))
        )
        keys = star.members(dimension).select(keys.alias("mention")).distinct()
        key_states.append(keys.withColumn("stored", member_state))
    return union_all(key_states)


def _with_orphan_references(references: DataFrame, *keys: str) -> DataFrame:
    """Explode references to ``keys`` and to the orphaned dimension IDs of referenced invoices."""
    return _explode_key_references(
        references, *keys, "stored.category", "stored.payment"
    )


def _group_dependent_batches(trials: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Return ``(first_seq, family)`` for batches that share a key whose state may change."""
    direct_refs = skew_aware_join(
        _explode_key_references(trials), stored_states, "mention"
    )
    removes_key = "mention = key AND (kind = 'delete' OR column = 'invoice_id')"
    fixes_violation = "mention = key AND column = stored.faults"
    creates_key = (
        "mention = target OR mention = key AND kind NOT IN ('update', 'delete')"
    )
    changes_state = F.expr(
        f"if(stored IS NULL, {creates_key}, {removes_key} OR {fixes_violation}) AS changes"
    )
    direct_refs = direct_refs.select(
        F.col("mention").alias("own"), "stored", "first_seq", changes_state
    )
    references = _with_orphan_references(direct_refs, "own").selectExpr(
        "mention", "first_seq", "changes AND mention = own AS changes"
    )
    aggregates = {"a": F.min("first_seq"), "may_change": F.bool_or("changes")}
    dependencies = with_group_totals(
        materialize(references, "mentions"), ["mention"], aggregates
    )
    edges = dependencies.filter("may_change").selectExpr("a", "first_seq AS b")
    return connected_components(edges).toDF("first_seq", "family")


def _initial_slice_states(
    events: DataFrame, stored_states: DataFrame, *, relayed: bool = False
) -> DataFrame:
    """Return the initial state of each stored key that a slice needs.

    With ``relayed``, slices must also propagate keys that aren't stored yet, and any slice of a
    component may need its orphaned references.
    """
    required_keys = _explode_key_references(events).select("family", SLICE, "mention")
    if relayed:
        orphan_keys = _with_orphan_references(
            skew_aware_join(required_keys, stored_states, "mention")
        ).select("family", "mention")
        orphans_per_slice = (
            events.select("family", SLICE)
            .distinct()
            .join(orphan_keys.distinct(), "family")
        )
        required_keys = required_keys.unionByName(orphans_per_slice)
    return skew_aware_join(
        required_keys.distinct(),
        stored_states,
        "mention",
        "left" if relayed else "inner",
    ).selectExpr(
        "family",
        SLICE,
        "mention AS key",
        "struct(stored AS before, stored AS after, bigint(NULL) AS writer) AS state",
    )


def _run(
    events: DataFrame,
    initial_states: DataFrame,
    n_slices: int,
    failed_batches: Collection[int],
) -> DataFrame:
    """Validate each slice, returning its failures and the final ``state`` of each initial key."""
    rows = union_all([events, initial_states]).selectExpr(
        "*", "string(NULL) AS error_message", "boolean(NULL) AS is_at_cut"
    )
    output_columns = [
        *initial_states.columns,
        "first_seq",
        "seq",
        "error_message",
        "is_at_cut",
    ]

    def validate_slice(table: pa.Table) -> pa.Table:
        sort_keys = [("first_seq", "ascending"), ("seq", "ascending")]
        sorted_table = table.sort_by(sort_keys, null_placement="at_start")
        return pa.Table.from_pylist(
            _KeyStateStore(failed_batches).run(sorted_table),
            table.select(output_columns).schema,
        )

    return group_by_slice(rows, n_slices).applyInArrow(
        validate_slice, rows.select(*output_columns).schema
    )


class _KeyStateStore:
    """In-memory key states. Each keeps its previous value so a failed batch can be rolled back."""

    def __init__(self, failed_batches: Collection[int]) -> None:
        self._failed = set(failed_batches)
        self._states: dict[tuple[int, str], dict] = defaultdict(_EMPTY_ENTRY.copy)
        self._family = self._batch = None

    def run(self, rows: pa.Table) -> list[dict]:
        failures, state_rows, batches = [], [], set()
        for row in (
            row for batch in rows.to_batches(10_000) for row in batch.to_pylist()
        ):
            self._family, self._batch = row["family"], row["first_seq"]
            if row["state"]:
                self._states[self._family, row["key"]] = row["state"]
                state_rows.append(row)
                continue
            batches.add((self._family, self._batch))
            if self._batch not in self._failed and (
                error := row["early_error"] or self._try(row)
            ):
                self._failed.add(self._batch)
                failures.append(row | {"error_message": error})
        for state in self._states.values():
            if state["writer"] in self._failed:
                state["after"] = state["before"]
        boundary_batches = {batch for _, batch in (min(batches), max(batches))}
        failures = [
            row | {"is_at_cut": row["first_seq"] in boundary_batches}
            for row in failures
        ]
        return [*failures, *state_rows]

    def _read(self, key: str | None) -> dict | None:
        if key is None:
            return None
        state = self._states[self._family, key]
        return state["before"] if state["writer"] in self._failed else state["after"]

    def _write(self, key: str | None, new_state: dict | None) -> None:
        if key is not None:
            state = self._states[self._family, key]
            if state["writer"] != self._batch:
                state["before"] = self._read(key)
            state.update(after=new_state, writer=self._batch)

    def _has_parent(self, reference: str | None) -> bool:
        return reference == _SETTLED or self._read(reference) is not None

    def _try(self, trial: dict) -> str | None:
        """Return the request's first validation error, or apply the request if it is valid."""
        handlers = {
            "insert": self._insert,
            "update": self._update,
            "delete": self._delete,
        }
        return handlers.get(trial["kind"], self._add_member)(
            trial, self._read(trial["key"])
        )

    def _add_member(self, trial: dict, found: dict | None) -> str | None:
        if found:
            return ID_EXISTS[trial["kind"]]
        if self._read(trial["target"]):
            return NAME_EXISTS[trial["kind"]]
        if trial["key"] is None:
            return PRIMARY_KEY
        self._write(trial["key"], _MEMBER_STATE)
        self._write(trial["target"], _MEMBER_STATE)
        return None

    def _insert(self, trial: dict, found: dict | None) -> str | None:
        violations, category, payment = trial["given"].values()
        if not self._has_parent(category):
            return UNKNOWN_CATEGORY
        if found:
            return INVOICE_EXISTS
        if violations:
            return RULE_MESSAGES[violations.split(",")[0]]
        if trial["key"] is None:
            return PRIMARY_KEY
        if payment is not None and not self._has_parent(payment):
            return FOREIGN_KEY
        new_state = {
            "faults": "",
            "category": _SETTLED,
            "payment": payment and _SETTLED,
        }
        self._write(trial["key"], new_state)
        return None

    def _update(self, trial: dict, found: dict | None) -> str | None:
        key, target, column, requested_state = (
            trial[name] for name in ("key", "target", "column", "given")
        )
        if not found:
            return UNKNOWN_INVOICE
        if trial["value_error"]:
            return trial["value_error"]
        violations = set(found["faults"].split(",")) - {column} | {
            requested_state["faults"]
        }
        if errors := [
            message for name, message in RULE_MESSAGES.items() if name in violations
        ]:
            return errors[0]
        if column == "invoice_id" and (
            target is None or target != key and self._read(target)
        ):
            return PRIMARY_KEY
        new_state = found | {"faults": ""}
        if kind := _REFERENCES.get(column):
            if requested_state[kind] is not None and not self._has_parent(
                requested_state[kind]
            ):
                return FOREIGN_KEY
            new_state[kind] = requested_state[kind] and _SETTLED
        self._write(key, None)
        self._write(target or key, new_state)
        return None

    def _delete(self, trial: dict, found: dict | None) -> str | None:
        if not found:
            return UNKNOWN_INVOICE
        for kind, message in PARENT_MISSING.items():
            if not self._has_parent(found[kind]):
                return message
        self._write(trial["key"], None)
        return None
