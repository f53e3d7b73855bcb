"""Pre-load checks for a staged delivery: profiling, load outcomes, reconciliation and diffs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.groups import count_variants
from tillbook.distributed.joins import skew_aware_join
from tillbook.distributed.membership import keep_matching
from tillbook.functions.measures import money_or_zero
from tillbook.functions.parsing import blank_to_null
from tillbook.operators.dimensions import to_flat
from tillbook.schema import STAGED_COLUMNS, STAGED_FIELDS, Star, Text

HAS_DIMENSION_NAMES = "category IS NOT NULL AND payment_method IS NOT NULL"
LOADED = "loaded"

_LOAD_OUTCOME_SQL = f"""
    CASE WHEN category IS NULL THEN 'no_category'
         WHEN payment_method IS NULL THEN 'no_payment'
         WHEN invoice_id IS NULL THEN 'null_key'
         WHEN variants > 1 THEN 'conflict'
         ELSE '{LOADED}' END"""


def assign_load_outcomes(staged: DataFrame) -> DataFrame:
    """Deduplicate staged rows, adding each row's count (``copies``) and load outcome (``fate``).

    A row is ``loaded`` unless it is missing a dimension name (``no_category``, ``no_payment``) or
    its invoice ID (``null_key``), or a different row with both names has that ID (``conflict``).
    """
    flagged = staged.selectExpr(*STAGED_COLUMNS, f"{HAS_DIMENSION_NAMES} AS named")
    variant_counts = count_variants(flagged, ["invoice_id", "named"])
    return variant_counts.selectExpr(
        *STAGED_COLUMNS, "copies", f"{_LOAD_OUTCOME_SQL} AS fate"
    )


def reconcile(staged: DataFrame) -> DataFrame:
    """Sum row counts and amounts by mall and load outcome.

    Extra copies of a row that has both dimension names are reported as ``repeat``.
    """
    outcome_counts = (
        assign_load_outcomes(staged)
        .selectExpr("*", f"if({HAS_DIMENSION_NAMES}, copies - 1, 0) AS spare")
        .selectExpr(
            "shopping_mall",
            "quantity * price AS amount",
            "stack(2, fate, copies - spare, 'repeat', spare) AS (fate, n_rows)",
        )
        .filter("n_rows > 0")
    )
    amount = F.expr("sum(amount * CAST(n_rows AS decimal(18,0)))")
    return outcome_counts.groupBy("shopping_mall", "fate").agg(
        F.sum("n_rows").alias("n_rows"), money_or_zero(amount).alias("amount")
    )


def profile(staged: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, top value count and max text bytes."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in STAGED_COLUMNS)
    unpivoted = staged.selectExpr(
        f"stack({len(STAGED_COLUMNS)}, {stack_args}) AS (column_name, value)"
    )
    # Add a zero count per column so that every column is profiled even if the delivery is empty.
    zero_counts = staged.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(STAGED_COLUMNS))), F.lit(None), F.lit(0)
    )
    is_text = F.col("column_name").isin(
        [f.name for f in STAGED_FIELDS if isinstance(f, Text)]
    )
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0))").alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.expr("max(if(value IS NULL, 0, count))").alias("top_count"),
            F.max(F.when(is_text, F.octet_length("value"))).alias("max_bytes"),
        )
    )


def diff_with_stored(staged: DataFrame, star: Star) -> DataFrame:
    """Return the staged row count and changed columns for each staged invoice already stored."""
    matched_sales = keep_matching(star.sales, staged.select("invoice_id"))
    compare_columns = STAGED_COLUMNS[1:]
    stored = to_flat(replace(star, sales=matched_sales)).select(
        "invoice_id", F.struct(*compare_columns).alias("stored")
    )
    changed_columns = [
        F.expr(f"if(every({name} <=> stored.{name}), NULL, '{name}')")
        for name in compare_columns
    ]
    return (
        skew_aware_join(staged, stored, "invoice_id", "inner")
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("n_staged"),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .withColumn("changed_columns", blank_to_null(F.col("changed_columns")))
    )
