"""Build the change log and the reject table, which together cover every request."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.changes.journal import filter_accepted, filter_rejected
from tillbook.distributed.joins import union_all
from tillbook.functions.formatting import format_value
from tillbook.schema import REQUEST_FIELDS, REQUEST_KINDS, SALE_FIELDS, Requests

# Log message text: labels in column order, and the confirmation for each request kind.
_SALE_LABELS = (
    "Invoice No",
    "Customer ID",
    "Gender",
    "Age",
    "Category ID",
    "Quantity",
    "Price",
    "Payment Method ID",
    "Invoice Date",
    "Shopping Mall",
)
_MEMBER_LABELS = {
    "category": ("Category ID", "Category Name"),
    "payment": ("Payment Method ID", "Payment Method"),
}
_INSERTED = "New Record Inserted:"
_UPDATED = "Record Updated:"
_PREVIOUS = "-" * 43 + "\nPrevious Values:"
_DELETED = "Record Deleted:"
_CONFIRMATIONS = {
    "category": "Record inserted successfully.",
    "payment": "Record inserted successfully.",
    "insert": "Record inserted successfully.",
    "update": "Record updated successfully.",
    "delete": "Record deleted successfully.",
}


def _format_listing(
    title: str, labels: tuple[str, ...], values: list[Column]
) -> Column:
    """Format the title and one ``Label: value`` line per value; nulls render as empty strings."""
    parts = [F.lit(title)]
    for label, value in zip(labels, values):
        parts += [F.lit(f"\n{label}: "), value]
    return F.concat_ws("", *parts)


def _format_sale_listing(title: str, row_column: str) -> Column:
    values = [
        format_value(F.col(f"{row_column}.{field.name}"), field)
        for field in SALE_FIELDS
    ]
    return _format_listing(title, _SALE_LABELS, values)


def _format_message(kind: str) -> Column:
    if kind == "insert":
        return _format_sale_listing(_INSERTED, "after")
    if kind == "update":
        new = _format_sale_listing(_UPDATED, "after")
        old = _format_sale_listing(_PREVIOUS, "before")
        return F.concat_ws("\n", new, old, F.lit(""))
    if kind == "delete":
        return _format_listing(_DELETED, _SALE_LABELS, [F.col("sent_id")])
    return _format_listing(
        _INSERTED, _MEMBER_LABELS[kind], [F.col("sent_id"), F.col("sent_name")]
    )


def change_log(journal: DataFrame, kinds: Collection[str] = REQUEST_KINDS) -> DataFrame:
    """Return the accepted requests with their typed rows, a ``message`` and a ``confirmation``.

    No-op updates are logged too. Pass the ``kinds`` present in the journal to avoid planning
    message expressions for the others.
    """

    def dispatch_by_kind(get_text: Callable[[str], Column | str]) -> Column:
        return F.coalesce(
            *[F.when(F.col("kind") == kind, get_text(kind)) for kind in kinds]
        )

    text_columns = {
        "message": dispatch_by_kind(_format_message),
        "confirmation": dispatch_by_kind(_CONFIRMATIONS.get),
    }
    return filter_accepted(journal).withColumns(text_columns)


def reject_table(journal: DataFrame, requests: Requests) -> DataFrame:
    """Return rejected requests with error code, message and raw ``arguments`` for correction."""
    argument_dfs = []
    for kind, table in requests.tables().items():
        map_entries = ", ".join(
            f"'{field.name}', {field.name}" for field in REQUEST_FIELDS[kind]
        )
        argument_dfs.append(
            table.selectExpr(
                f"'{kind}' AS kind", "seq", f"map({map_entries}) AS arguments"
            )
        )
    return filter_rejected(journal).join(
        union_all(argument_dfs), ["kind", "seq"], "left"
    )


def outcome_summary(journal: DataFrame) -> DataFrame:
    """Count accepted and rejected requests per day and kind."""
    day = F.col("requested_at").cast("date").alias("request_day")
    return journal.groupBy(day, "kind").agg(
        F.count_if(F.col("error_message").isNull()).alias("n_accepted"),
        F.count("error_message").alias("n_rejected"),
    )
