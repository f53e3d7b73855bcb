"""The journal: one row per request, with its outcome. All other outputs are derived from it.

A rejected request has the ``error_message`` and ``error_code`` of the first check that it fails.
An accepted sale request has typed ``before`` and ``after`` row images, either of which may be null,
and ``origin_id``, the row's ID in the star schema before any of the requests ran.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.changes.calls import (
    SALE_KINDS,
    conform_to_schema,
    has_parent,
    collect_parent_ids,
    prepare_calls,
)
from tillbook.changes.findings import find
from tillbook.changes.members import validate_member_requests
from tillbook.distributed.joins import union_all
from tillbook.functions import rules
from tillbook.schema import (
    DIMENSIONS,
    SALE_COLUMNS,
    SALE_FIELDS,
    Dimension,
    Requests,
    Star,
    typed_schema,
)
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize

_SALE_STRUCT = f"struct<{typed_schema(SALE_FIELDS)}>"
_JOURNAL_TYPES = {
    "kind": "string",
    "seq": "bigint",
    "requested_at": "timestamp_ntz",
    "sent_id": "string",
    "sent_name": "string",
    "error_code": "int",
    "error_message": "string",
    "before": _SALE_STRUCT,
    "after": _SALE_STRUCT,
    "origin_id": "string",
}


def build_journal(star: Star, requests: Requests) -> DataFrame:
    """Build the journal as if the requests ran against ``star`` sequentially, in call order.

    A rejected request has no effect and does not block later ones. ``star`` is not modified.
    """
    tables = requests.tables()
    requested_dimensions = [
        dimension for dimension in DIMENSIONS if dimension.kind in tables
    ]
    journals = run_concurrently(
        star.sales.sparkSession,
        [
            partial(_build_member_journal, star, tables[d.kind], d)
            for d in requested_dimensions
        ],
    )
    if sale_requests := {kind: tables[kind] for kind in SALE_KINDS if kind in tables}:
        parents = collect_parent_ids(star, dict(zip(requested_dimensions, journals)))
        calls = materialize(prepare_calls(sale_requests, parents), "calls")
        findings = find(
            calls, star.sales, parents, kinds=tables, screen=not star.narrowed
        )
        journals.append(materialize(build_sale_journal(findings), "journal"))
    return union_all(journals)


def filter_accepted(journal: DataFrame) -> DataFrame:
    return journal.filter("error_message IS NULL").drop("error_code", "error_message")


def filter_rejected(journal: DataFrame) -> DataFrame:
    return journal.filter("error_message IS NOT NULL").drop(
        "before", "after", "origin_id"
    )


def as_journal(outcomes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add error codes and conform the outcomes to the journal schema, plus the ``keep`` columns."""
    code = rules.error_code(F.col("kind"), F.col("error_message"))
    return conform_to_schema(
        outcomes.withColumn("error_code", code), _JOURNAL_TYPES, keep
    )


def _build_member_journal(
    star: Star, requests: DataFrame, dimension: Dimension
) -> DataFrame:
    outcomes = validate_member_requests(star.members(dimension), requests, dimension)
    return materialize(as_journal(outcomes), "journal")


def build_sale_journal(findings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build a journal row for each sale call from its resolved state."""
    proposed_fields = ", ".join(
        f"if(kind = 'insert' OR column = '{name}', given.{name}, found.{name}) AS {name}"
        for name in SALE_COLUMNS
    )
    is_delete = F.col("kind") == "delete"
    first_error = F.coalesce(
        "early_error",
        F.when(F.expr("kind = 'insert' AND present"), rules.INVOICE_EXISTS),
        F.when(F.expr("kind != 'insert' AND NOT present"), rules.UNKNOWN_INVOICE),
        "value_error",
        rules.first_violation_message("proposed"),
        "key_error",
        F.when(F.col("target_taken"), rules.PRIMARY_KEY),
        *[
            F.when(
                is_delete & ~has_parent("found", dimension),
                rules.PARENT_MISSING[dimension.kind],
            )
            for dimension in DIMENSIONS
        ],
    )
    current_fields = ", ".join(f"found.{name}" for name in SALE_COLUMNS)
    outcomes = (
        findings.selectExpr(
            "*", f"if(kind != 'delete', struct({proposed_fields}), NULL) AS proposed"
        )
        .withColumn("error_message", first_error)
        .selectExpr(
            "*",
            f"if(error_message IS NULL AND present, struct({current_fields}), NULL) AS before",
            "if(error_message IS NULL, proposed, NULL) AS after",
            "if(error_message IS NULL, found.origin_id, NULL) AS origin_id",
        )
    )
    return as_journal(outcomes, keep)
