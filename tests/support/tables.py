"""Helpers to write test tables, load them into Python and compare results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import settings
from tillbook.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(8,2)": pa.decimal128(8, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write Parquet tables from tuples in column order. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_tuples(rows: DataFrame | pa.Table | Iterable[Iterable]) -> list[tuple]:
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows are equal as multisets, with a relative tolerance for floats only."""
    actual, expected = collect_tuples(actual), collect_tuples(expected)
    unexpected, missing = (
        sorted(
            diff.elements(),
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )
        for diff in (
            Counter(actual) - Counter(expected),
            Counter(expected) - Counter(actual),
        )
    )
    approx_missing = [
        tuple(pytest.approx(v, rel=1e-11) if isinstance(v, float) else v for v in row)
        for row in missing
    ]
    assert (
        unexpected == approx_missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that counts rows read across all later scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_udf = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    return df.filter(count_udf()), rows_read


def make_filler_sales(n_sales: int = 20_000) -> list[tuple]:
    """Generate sales that no request or feed references, to make the fact table the largest."""
    return [
        (f"Q{n}", f"C{n}", "Male", 30, "1", 1, None, "1", None, None)
        for n in range(n_sales)
    ]


def scan_metric(df: DataFrame, metric_name: str) -> int:
    """Run a query that has one scan and no shuffle, and return the named scan metric."""
    assert df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(metric_name).value()
