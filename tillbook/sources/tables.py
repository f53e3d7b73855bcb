"""Read the Parquet tables in a data folder using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import (
    CATEGORY,
    PAYMENT,
    REQUEST_FIELDS,
    REQUEST_KINDS,
    SALE_FIELDS,
    STAGED_FIELDS,
    Requests,
    Star,
    text_schema,
    typed_schema,
)


def _request_schema(kind: str) -> str:
    batch_id_ddl = "batch_id bigint, " if kind == "insert" else ""
    return f"seq bigint, {text_schema(REQUEST_FIELDS[kind])}, {batch_id_ddl}requested_at timestamp_ntz"


SCHEMAS = {
    "invoices": typed_schema(SALE_FIELDS),
    "categories": typed_schema(CATEGORY.fields),
    "payment_methods": typed_schema(PAYMENT.fields),
    "staged_invoices": typed_schema(STAGED_FIELDS),
    "import_lines": "line_id bigint, file_name string, line_text string",
    "search_requests": (
        "search_id bigint, column_name string, comparison string, search_value string"
    ),
    **{f"{kind}_requests": _request_schema(kind) for kind in REQUEST_KINDS},
    "batch_requests": (
        f"seq bigint, kind string, {text_schema(SALE_FIELDS)}, column_name string, "
        "new_value string, category_name string, payment_method string, batch_id bigint, "
        "requested_at timestamp_ntz"
    ),
}
STAR_TABLES = {
    "sales": "invoices",
    "category": "categories",
    "payment": "payment_methods",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of part files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(
        **{
            role: read_table(spark, data_dir, name)
            for role, name in STAR_TABLES.items()
        }
    )


def read_requests(spark: SparkSession, data_dir: str, *kinds: str) -> Requests:
    """Read the change requests of the given kinds, defaulting to all five."""
    return Requests(
        **{
            kind: read_table(spark, data_dir, f"{kind}_requests")
            for kind in kinds or REQUEST_KINDS
        }
    )
