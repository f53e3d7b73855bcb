"""Convert sale requests to calls: typed rows with all checks applied that need no stored invoice.

A call has these columns besides the request's ``kind``, ``seq``, ``requested_at`` and ``sent_id``:

- ``step``: the tie-breaker, by kind, for requests with equal ``seq``.
- ``key``: the invoice ID to look up; null if the call fails before the lookup or has no ID.
- ``column``: the column that an update sets.
- ``given``: the call's input values, as a tracked row.
- ``early_error``, ``value_error``, ``key_error``: errors ranked, respectively, before the lookup,
  between the lookup and the value rules, and after the rules.
- ``sound``: whether the call could succeed against some state of the fact table.
- ``target``: the new invoice ID, if the call is a ``sound`` update that changes the key.

A tracked row is a struct of the ten sale values, the ``seq`` from which each of its dimension IDs
has a parent row (null if it never does), and ``origin_id``, its invoice ID before the first call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.distributed.membership import keep_matching
from tillbook.functions import rules
from tillbook.functions.parsing import coerce, parse_value, sale_column
from tillbook.schema import (
    CATEGORY,
    DELETE_FIELDS,
    DIMENSIONS,
    REQUEST_KINDS,
    SALE_COLUMNS,
    SALE_FIELDS,
    UPDATE_FIELDS,
    Dimension,
    Star,
    typed_schema,
)

Parents = Mapping[Dimension, DataFrame]

_MIN_SEQ = -(2**63)


def since_column(dimension: Dimension) -> str:
    return f"{dimension.kind}_since"


# Maps each tracked row field to the sale column whose update sets it.
CELLS: dict[str, str | None] = {
    **{column: column for column in SALE_COLUMNS},
    **{since_column(dimension): dimension.id_column for dimension in DIMENSIONS},
    "origin_id": None,
}

_TRACKED_ROW = (
    f"struct<{typed_schema(SALE_FIELDS)}, "
    "category_since bigint, payment_since bigint, origin_id string>"
)
_CALL_TYPES = {
    "kind": "string",
    "seq": "bigint",
    "step": "int",
    "requested_at": "timestamp_ntz",
    "sent_id": "string",
    "key": "string",
    "column": "string",
    "given": _TRACKED_ROW,
    "early_error": "string",
    "value_error": "string",
    "key_error": "string",
}


def conform_to_schema(
    df: DataFrame, types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in ``types``, filling missing ones with typed nulls, plus ``keep``."""
    existing = set(df.columns)
    return df.selectExpr(
        *[
            name if name in existing else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in types.items()
        ],
        *keep,
    )


def collect_parent_ids(
    star: Star, journals: Mapping[Dimension, DataFrame] | None = None
) -> Parents:
    """Return each dimension's stored and newly added IDs, with the ``seq`` they are valid from."""
    parents = {}
    for dimension in DIMENSIONS:
        valid_from = F.lit(_MIN_SEQ).alias(since_column(dimension))
        parents[dimension] = star.members(dimension).select(
            dimension.id_column, valid_from
        )
        if journals and dimension in journals:
            added_ids = (
                journals[dimension]
                .filter("error_message IS NULL")
                .select("sent_id", "seq")
            )
            parents[dimension] = parents[dimension].union(added_ids)
    return parents


def has_parent(row_column: str, dimension: Dimension) -> Column:
    """Check whether the tracked row's dimension ID has a parent row at the time of the call."""
    return F.expr(f"({row_column}.{since_column(dimension)} <= seq) IS TRUE")


def _with_tracked_row(
    sales: DataFrame, parents: Parents, origin: str = "string(NULL)"
) -> DataFrame:
    """Add ``given``, the tracked row struct built from the sale columns."""
    for dimension, parent_ids in parents.items():
        sales = skew_aware_join(sales, parent_ids, dimension.id_column)
    fields = [
        f"{origin} AS {field}" if field == "origin_id" else field for field in CELLS
    ]
    return sales.selectExpr("*", f"struct({', '.join(fields)}) AS given")


def explode_referenced_keys() -> Column:
    """Explode a call into one row per invoice ID that it reads or writes."""
    return F.expr("explode(if(target IS NULL, array(key), array(key, target))) AS key")


def referenced_invoice_ids(requests: DataFrame) -> DataFrame:
    """Return every ``invoice_id`` that the requests, valid or not, might read or write."""
    ids = [F.col("invoice_id")]
    if {"column_name", "new_value"} <= set(requests.columns):
        ids.append(
            F.when(
                sale_column(F.col("column_name")) == "invoice_id", F.col("new_value")
            )
        )
    # Spark estimates the size of exploded rows from their input, so drop the other columns first.
    id_arrays = requests.select(F.array(*ids).alias("ids"))
    return id_arrays.select(F.explode("ids").alias("invoice_id")).dropna()


def lookup_stored_rows(
    sales: DataFrame, calls: DataFrame, parents: Parents, *, screen: bool = True
) -> DataFrame:
    """Return ``(key, given)`` for the stored invoices that the calls reference."""
    ids = calls.select(explode_referenced_keys()).toDF("invoice_id")
    matched_sales = keep_matching(sales, ids, screen=screen)
    return _with_tracked_row(matched_sales, parents, origin="invoice_id").selectExpr(
        "invoice_id AS key", "given"
    )


def _key_error(sets_invoice_id: Column) -> Column:
    fk_violations = [
        F.col(dimension.id_column).isNotNull() & ~has_parent("given", dimension)
        for dimension in DIMENSIONS
    ]
    return F.coalesce(
        F.when(sets_invoice_id & F.col("invoice_id").isNull(), rules.PRIMARY_KEY),
        *[F.when(violation, rules.FOREIGN_KEY) for violation in fk_violations],
    )


def _invalid_value_error() -> Column:
    return F.when(F.expr("bad_columns IS NOT NULL"), rules.INVALID_VALUE)


def _prepare_insert_calls(requests: DataFrame, parents: Parents) -> DataFrame:
    category_missing = ~has_parent("given", CATEGORY)
    return _with_tracked_row(coerce(requests, SALE_FIELDS), parents).withColumns(
        {
            "key": F.col("invoice_id"),
            "early_error": _invalid_value_error().when(
                category_missing, rules.UNKNOWN_CATEGORY
            ),
            "key_error": _key_error(F.lit(True)),
        }
    )


def pivot_new_value(updates: DataFrame) -> DataFrame:
    """Pivot the typed ``new_value`` into the sale column named by ``column``; null the other nine.

    ``value_error`` is set if ``column_name`` is unknown or the value cannot be parsed. Request
    column names and values are treated as data and never interpolated into SQL.
    """
    column = F.col("column")
    raw_value = F.col("new_value")
    values = {
        f.name: F.when(column == f.name, parse_value(raw_value, f)) for f in SALE_FIELDS
    }
    parse_failed = F.expr(
        " AND ".join(["new_value != ''", *[f"{name} IS NULL" for name in values]])
    )
    error = F.when(column.isNull(), rules.UNKNOWN_COLUMN).when(
        parse_failed, rules.INVALID_VALUE
    )
    resolved = updates.withColumn("column", sale_column(F.col("column_name")))
    return resolved.withColumns(values).withColumn("value_error", error)


def _prepare_update_calls(requests: DataFrame, parents: Parents) -> DataFrame:
    coerced = coerce(requests, UPDATE_FIELDS).withColumns(
        {"key": F.col("invoice_id"), "early_error": _invalid_value_error()}
    )
    tracked = _with_tracked_row(pivot_new_value(coerced), parents)
    return tracked.withColumn("key_error", _key_error(F.col("column") == "invoice_id"))


def _prepare_delete_calls(requests: DataFrame, _parents: Parents) -> DataFrame:
    return coerce(requests, DELETE_FIELDS).withColumns(
        {"key": F.col("invoice_id"), "early_error": _invalid_value_error()}
    )


_PREPARERS = {
    "insert": _prepare_insert_calls,
    "update": _prepare_update_calls,
    "delete": _prepare_delete_calls,
}
SALE_KINDS = tuple(_PREPARERS)


def prepare_calls(
    requests: Mapping[str, DataFrame], parents: Parents, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one call per request; ``keep`` lists the request columns to pass through."""
    prepared = []
    for kind, table in requests.items():
        step = REQUEST_KINDS.index(kind)
        metadata_exprs = [
            f"'{kind}' AS kind",
            f"{step} AS step",
            "invoice_id AS sent_id",
        ]
        tagged = table.selectExpr("*", *metadata_exprs)
        prepared.append(
            conform_to_schema(_PREPARERS[kind](tagged, parents), _CALL_TYPES, keep)
        )
    first_error = F.coalesce(
        "early_error",
        "value_error",
        rules.first_violation_message("given"),
        "key_error",
    )
    changes_key = F.expr("sound AND given.invoice_id != key")
    return (
        union_all(prepared)
        .withColumn("key", F.expr("if(early_error IS NULL, key, NULL)"))
        .withColumn("sound", first_error.isNull() & F.col("key").isNotNull())
        .withColumn("target", F.when(changes_key, F.col("given.invoice_id")))
    )
