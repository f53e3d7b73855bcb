"""Primary and foreign key checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.schema import DIMENSIONS, Star

STAR_KEYS = {"sales": "invoice_id", **{d.kind: d.id_column for d in DIMENSIONS}}


def primary_key_violations(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, key_value, n_rows)`` for null or duplicate keys.

    Each input DataFrame must contain only the key column.
    """
    return union_all(
        keys.toDF("key_value")
        .groupBy("key_value")
        .agg(F.count("*").alias("n_rows"))
        .filter("key_value IS NULL OR n_rows > 1")
        .select(F.lit(name).alias("table_name"), "key_value", "n_rows")
        for name, keys in keys_by_table.items()
    )


def foreign_key_violations(star: Star) -> DataFrame:
    """Return ``(invoice_id, column_name, key_value)`` for each orphaned non-null foreign key."""
    sales, orphan_exprs = star.sales, []
    for dimension in DIMENSIONS:
        column = dimension.id_column
        parent_keys = star.members(dimension).selectExpr(
            column, f"true AS known_{column}"
        )
        sales = skew_aware_join(sales, parent_keys.distinct(), column)
        orphan_exprs.append((column, f"if(known_{column}, NULL, {column})"))
    stack_args = ", ".join(f"'{column}', {expr}" for column, expr in orphan_exprs)
    return (
        sales.filter(" OR ".join(f"{expr} IS NOT NULL" for _, expr in orphan_exprs))
        .selectExpr(
            "invoice_id",
            f"stack({len(orphan_exprs)}, {stack_args}) AS (column_name, key_value)",
        )
        .filter("key_value IS NOT NULL")
    )


def count_bad_keys(star: Star) -> dict[str, int]:
    """Count rows violating primary keys (by table) and foreign keys (by column); empty if none."""
    keys_by_table = {
        name: table.select(STAR_KEYS[name]) for name, table in star.tables().items()
    }
    pk_violations = (
        primary_key_violations(keys_by_table).groupBy("table_name").agg(F.sum("n_rows"))
    )
    fk_violations = foreign_key_violations(star).groupBy("column_name").count()
    return dict(pk_violations.union(fk_violations).collect())
