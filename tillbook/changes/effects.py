"""Apply accepted changes to a star schema, roll them back and trace their history.

``changes`` is the accepted part of a journal, or a change log spanning any number of batches.
Changes are ordered by ``seq``, except that a batch takes effect as a unit at its ``first_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_all
from tillbook.distributed.membership import annotate_matching, keep_matching
from tillbook.distributed.ordering import with_running_columns
from tillbook.functions.parsing import blank_to_null
from tillbook.schema import (
    CATEGORY,
    PAYMENT,
    REQUEST_KINDS,
    SALE_COLUMNS,
    Dimension,
    Star,
)
from tillbook.sources.snapshots import TOMBSTONE_COLUMN, apply_patch

_VALUE_COLUMNS = SALE_COLUMNS[1:]
STEP = f"find_in_set(kind, '{','.join(REQUEST_KINDS)}')"


def _row_images_by_key(changes: DataFrame) -> DataFrame:
    """Return the ``before`` and ``after`` row images per change and affected invoice ID.

    A key change produces two rows: a delete of the old ID and an insert of the new one.
    """
    ids_expr = (
        "if(before.invoice_id != after.invoice_id, array(before.invoice_id, after.invoice_id), "
        "array(coalesce(before.invoice_id, after.invoice_id)))"
    )
    return (
        changes.filter("before.invoice_id IS NOT NULL OR after.invoice_id IS NOT NULL")
        .selectExpr("*", f"explode({ids_expr}) AS invoice_id")
        .selectExpr(
            "invoice_id",
            "kind",
            "first_seq" if "first_seq" in changes.columns else "seq AS first_seq",
            "seq",
            f"{STEP} AS step",
            "if(before.invoice_id = invoice_id, before, NULL) AS before",
            "if(after.invoice_id = invoice_id, after, NULL) AS after",
        )
    )


def _build_patch(changes: DataFrame, agg_expr: str) -> DataFrame:
    row_images = (
        _row_images_by_key(changes)
        .groupBy("invoice_id")
        .agg(F.expr(agg_expr).alias("row"))
    )
    values = [f"row.{name}" for name in _VALUE_COLUMNS]
    return row_images.selectExpr(
        "invoice_id", *values, f"row IS NULL AS {TOMBSTONE_COLUMN}"
    )


def forward_patch(changes: DataFrame) -> DataFrame:
    """Return each affected invoice ID's row after its last change, or a tombstone if absent."""
    return _build_patch(changes, "max_by(after, struct(first_seq, seq, step))")


def backward_patch(changes: DataFrame) -> DataFrame:
    """Return each affected invoice ID's row before its first change, or a tombstone if absent."""
    return _build_patch(changes, "min_by(before, struct(first_seq, seq, step))")


def added_members(changes: DataFrame, dimension: Dimension) -> DataFrame:
    return changes.filter(F.col("kind") == dimension.kind).select(
        F.col("sent_id").alias(dimension.id_column),
        blank_to_null(F.col("sent_name")).alias(dimension.name_column),
    )


def apply_changes(star: Star, changes: DataFrame) -> Star:
    """Return the star schema with the changes applied."""
    return Star(
        apply_patch(star.sales, forward_patch(changes), ["invoice_id"]),
        star.category.unionByName(added_members(changes, CATEGORY)),
        star.payment.unionByName(added_members(changes, PAYMENT)),
    )


def undo_changes(star: Star, changes: DataFrame) -> Star:
    """Roll back the changes, which must be the most recent ones applied to ``star``."""
    return Star(
        apply_patch(star.sales, backward_patch(changes), ["invoice_id"]),
        star.category.join(
            added_members(changes, CATEGORY), CATEGORY.id_column, "left_anti"
        ),
        star.payment.join(
            added_members(changes, PAYMENT), PAYMENT.id_column, "left_anti"
        ),
    )


def net_changes(
    old_sales: DataFrame, new_sales: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` invoice IDs with their latest values.

    Only IDs that appear in the changes between the two fact table versions are compared.
    """
    affected_ids = _row_images_by_key(changes).select("invoice_id")
    before, after = (
        keep_matching(sales, affected_ids).select(
            "invoice_id", F.struct(*SALE_COLUMNS).alias(name)
        )
        for name, sales in (("before", old_sales), ("after", new_sales))
    )
    return (
        before.join(after, "invoice_id", "full")
        .filter("NOT before <=> after")
        .selectExpr(
            "coalesce(after, before) AS row",
            "if(before IS NULL, 'added', if(after IS NULL, 'removed', 'changed')) AS net_change",
        )
        .select("row.*", "net_change")
    )


def version_history(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of every sale (SCD Type 2), with the calls that opened and closed it.

    ``sales`` is the fact table before the changes. Only the affected invoices are sorted.
    """
    row_images = _row_images_by_key(changes)
    # In reverse call order, the previous row is the next change and the first change comes last.
    with_reverse_order = row_images.selectExpr(
        "*", "~seq AS reverse_seq", "-step AS reverse_step"
    ).drop("before")
    with_next_change = with_running_columns(
        with_reverse_order,
        ["invoice_id"],
        ["reverse_seq", "reverse_step"],
        previous={"closer": F.struct("kind", "seq")},
    )
    new_versions = with_next_change.filter("after IS NOT NULL").selectExpr(
        "after.*", "kind AS opened_by", "seq AS from_seq", "closer"
    )
    first_changes = row_images.groupBy("invoice_id").agg(
        F.expr("min_by(struct(kind, seq), struct(seq, step))").alias("closer")
    )
    stored = sales.withColumn("opened_by", F.lit("stored"))
    stored = annotate_matching(stored, first_changes, ["invoice_id"])
    return union_all([stored, new_versions]).selectExpr(
        *SALE_COLUMNS,
        "opened_by",
        "from_seq",
        "closer.kind AS closed_by",
        "closer.seq AS to_seq",
    )


def key_lineage(changes: DataFrame) -> DataFrame:
    """Return the original and final ID of each stored invoice rekeyed within a single journal."""
    return (
        changes.filter(
            "origin_id IS NOT NULL AND before.invoice_id != after.invoice_id"
        )
        .groupBy(F.col("origin_id").alias("original_id"))
        .agg(
            F.max_by("after.invoice_id", "seq").alias("final_id"),
            F.count("*").alias("n_changes"),
            F.max("seq").alias("last_seq"),
        )
    )
