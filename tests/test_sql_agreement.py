"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.tables import assert_same_rows, physical_plan, run_sql
from tillbook.queries import analytics, changes, checks, loading, reports, streams

CASES = {
    name.removesuffix("_SQL").lower(): (module, statement)
    for module in (reports, loading, checks, changes, analytics, streams)
    for name, statement in vars(module).items()
    if name.endswith("_SQL") and hasattr(module, name.removesuffix("_SQL").lower())
}

# Queries that switch strategy when a key is skewed or a table is too large to broadcast.
SKEW_SENSITIVE = (
    "retrieve_sales",
    "search_summary",
    "cleanse_star",
    "sales_fact",
    "load_star_schema",
    "merge_staged_into_star",
    "load_reconciliation",
    "staged_vs_stored_diff",
    "foreign_key_violations",
    "validate_sales_update",
    "suspected_double_entries",
    "price_outliers",
    "insert_sales_rejects",
    "delete_sales_rejects",
    "customer_loyalty_scores",
    "customer_purchase_history",
    "approx_frequent_customers",
    "stream_quick_reversals",
)


def described(column: pa.Field) -> str:
    return f"{column.name} {column.type}"


def check_matches_sql(spark, name, input_dir):
    module, statement = CASES[name]
    result = getattr(module, name)(spark, input_dir)
    expected = run_sql(input_dir, statement)
    schemas = to_arrow_schema(result.schema), expected.schema
    actual_fields, expected_fields = (
        list(map(described, schema)) for schema in schemas
    )
    assert actual_fields == expected_fields
    assert_same_rows(result, expected)
    return result


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, data_dir, name):
    plan = physical_plan(check_matches_sql(spark, name, data_dir))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.thorough
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    check_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", SKEW_SENSITIVE)
def test_query_matches_sql_with_skew_handling(spark, odd_dir, tiny_tasks, name):
    check_matches_sql(spark, name, odd_dir)
