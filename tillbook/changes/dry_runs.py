"""Dry runs: validate each row or request independently, without modifying the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.changes.calls import pivot_new_value
from tillbook.distributed.joins import skew_aware_join
from tillbook.distributed.membership import keep_matching
from tillbook.functions import rules
from tillbook.schema import DIMENSIONS, Dimension, Star
from tillbook.sources.scratch import materialize


def _with_error(
    df: DataFrame, message: Column, code: int = rules.REJECTED_CODE
) -> DataFrame:
    return df.withColumns(
        {"error_code": F.when(message.isNotNull(), code), "error_message": message}
    )


def _flag_existing_members(
    df: DataFrame, members: DataFrame, column: str
) -> tuple[DataFrame, Column]:
    """Return the flagged rows and a predicate for whether ``column`` has a match in ``members``."""
    flag_column = f"_known_{column}"
    lookup = members.select(column).distinct().withColumn(flag_column, F.lit(True))
    return skew_aware_join(df, lookup, column), F.col(flag_column).isNotNull()


def find_rule_violations(sales: DataFrame) -> DataFrame:
    """Return the typed sales that fail an insert's value rules, each with its first violation."""
    return _with_error(sales, rules.first_violation_message()).filter(
        "error_message IS NOT NULL"
    )


def check_updates(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Evaluate the value rules on the full row that each parseable update would produce."""
    keyed = updates.filter("invoice_id != ''").withColumn("key", F.col("invoice_id"))
    rule_columns = list(rules.RULE_MESSAGES)
    typed = pivot_new_value(keyed).select(
        "seq", "key", "column", "value_error", *rule_columns
    )
    # Materialize before filtering; predicate pushdown would repeat the parsing for every column.
    parsed = materialize(typed, "updates").filter("value_error IS NULL")
    stored = sales.select(
        F.col("invoice_id").alias("key"), F.struct(*rule_columns).alias("old")
    )
    stored = keep_matching(stored, parsed.select("key"))
    proposed = skew_aware_join(parsed, stored, "key", "inner").selectExpr(
        "seq",
        "key AS invoice_id",
        *[
            f"if(column = '{name}', {name}, old.{name}) AS {name}"
            for name in rule_columns
        ],
    )
    checked = _with_error(
        proposed, rules.first_violation_message(), rules.UPDATE_VIOLATION_CODE
    )
    return checked.drop(*rule_columns)


def find_undeletable_sales(star: Star) -> DataFrame:
    """Return invoices with a null or orphaned category or payment method, checked in that order."""
    sales, errors = star.sales, []
    for dimension in DIMENSIONS:
        sales, exists = _flag_existing_members(
            sales, star.members(dimension), dimension.id_column
        )
        errors.append(F.when(~exists, rules.PARENT_MISSING[dimension.kind]))
    return (
        _with_error(sales, F.coalesce(*errors))
        .filter("error_message IS NOT NULL")
        .select("invoice_id", "error_code", "error_message")
    )


def find_member_conflicts(
    star: Star, requests: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return requests whose ID (checked first) or name is in the dimension, ignoring blanks."""
    errors = []
    for column, message in (
        (dimension.id_column, rules.ID_EXISTS_IN_DRY_RUN[dimension.kind]),
        (dimension.name_column, rules.NAME_EXISTS[dimension.kind]),
    ):
        requests, exists = _flag_existing_members(
            requests, star.members(dimension), column
        )
        errors.append(F.when(exists & (F.col(column) != ""), message))
    return (
        _with_error(requests, F.coalesce(*errors))
        .filter("error_message IS NOT NULL")
        .select(
            F.lit(dimension.kind).alias("dimension"),
            "seq",
            "error_code",
            "error_message",
        )
    )
