"""Queries that load invoice files and staged batches into a published star schema."""

from __future__ import annotations

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_all
from tillbook.distributed.membership import annotate_matching
from tillbook.operators import audits, deliveries
from tillbook.operators.dimensions import build_dimension, to_fact, to_flat
from tillbook.plans import end_to_end, exports, importing, loading
from tillbook.queries import reports
from tillbook.queries.sql_parts import (
    AMOUNT,
    FACT_COLUMNS,
    FLAT_COLUMNS,
    HAS_CATEGORY,
    HAS_PAYMENT,
    DENORMALIZED_INVOICES,
    PARSED_LINES,
    select_loadable_rows,
)
from tillbook.schema import CATEGORY, DIMENSIONS, PAYMENT, SALE_COLUMNS, STAGED_COLUMNS
from tillbook.sources.flat_files import restore_files
from tillbook.sources.scratch import scratch_path
from tillbook.sources.tables import read_star, read_table, table_path


def _read_staged_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_invoices")


def _read_import_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return restore_files(
        read_table(spark, data_dir, "import_lines"), scratch_path(spark, "files")
    )


def import_flat_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the invoice files into a typed staging table, quarantining invalid lines."""
    imported = importing.import_lines(
        _read_import_lines(spark, data_dir), scratch_path(spark, "import")
    )
    return imported.read("staging").select(*STAGED_COLUMNS)


IMPORT_FLAT_FILE_SQL = (
    f"SELECT {FLAT_COLUMNS} FROM ({PARSED_LINES}) WHERE outcome = 'loaded'"
)


def import_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines rejected by the import, with their source file and rejection reason."""
    lines = read_table(spark, data_dir, "import_lines")
    return importing.import_lines(lines, scratch_path(spark, "import")).read(
        "quarantine"
    )


IMPORT_QUARANTINE_SQL = f"""
SELECT line_id, file_name, line_text, outcome AS reason,
    string_split(bad_columns, ',')[1] AS column_name
FROM ({PARSED_LINES}) WHERE outcome NOT IN ('skipped', 'loaded')"""


def resume_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file statistics after a partial import, a resumed run and a no-op rerun."""
    lines = read_table(spark, data_dir, "import_lines")
    output = scratch_path(spark, "import")
    half_file_count = ceil(lines.select("file_name").distinct().count() / 2)
    importing.import_archive(
        lines,
        output,
        min(half_file_count, importing.MAX_FILES_PER_RUN) or 1,
        max_runs=1,
    )
    importing.import_archive(lines, output)
    return importing.import_archive(lines, output).read("files")


RESUME_IMPORT_SQL = f"""
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'loaded') AS n_loaded,
    count(*) FILTER (outcome NOT IN ('skipped', 'loaded')) AS n_rejected,
    coalesce(sum({AMOUNT}) FILTER (outcome = 'loaded'), 0) AS loaded_amount
FROM ({PARSED_LINES}) GROUP BY ALL"""


def category_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension from the staged invoices."""
    return build_dimension(_read_staged_invoices(spark, data_dir), CATEGORY)


CATEGORY_DIM_SQL = """
SELECT (row_number() OVER (ORDER BY category NULLS LAST))::VARCHAR AS category_id,
    category AS category_name
FROM staged_invoices GROUP BY category"""


def payment_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment method dimension from the staged invoices."""
    return build_dimension(_read_staged_invoices(spark, data_dir), PAYMENT)


PAYMENT_DIM_SQL = """
SELECT (row_number() OVER (ORDER BY payment_method NULLS LAST))::VARCHAR AS payment_method_id,
    payment_method
FROM staged_invoices GROUP BY payment_method"""


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the staged invoices by resolving names to stored dimension IDs."""
    star = read_star(spark, data_dir)
    return to_fact(
        _read_staged_invoices(spark, data_dir), {d: star.members(d) for d in DIMENSIONS}
    )


SALES_FACT_SQL = f"""
SELECT {FACT_COLUMNS} FROM staged_invoices
JOIN categories ON category = category_name JOIN payment_methods USING (payment_method)"""


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema from the staged invoices and return its denormalized fact table."""
    return to_flat(
        loading.load_star(
            _read_staged_invoices(spark, data_dir), scratch_path(spark, "star")
        ).star()
    )


LOAD_STAR_SCHEMA_SQL = select_loadable_rows("staged_invoices")


def publish_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize two attempts to replace the live star schema: the raw batch, then the cleaned one."""
    output = scratch_path(spark, "star")
    loading.register_star(spark, data_dir, output)
    publish_results = loading.validate_and_publish_delivery(
        _read_staged_invoices(spark, data_dir), output
    )
    return union_all(
        result.summary().selectExpr(f"{attempt} AS attempt", "*")
        for attempt, result in enumerate(publish_results, start=1)
    )


PUBLISH_STAR_SQL = """
WITH sales AS (
    SELECT invoice_id IS NULL OR count(*) OVER (PARTITION BY invoice_id) > 1 AS bad
    FROM staged_invoices WHERE category IS NOT NULL AND payment_method IS NOT NULL),
sizes(table_name, offered, bad, stored) AS (
    SELECT 'sales', count(*), count(*) FILTER (bad), (SELECT count(*) FROM invoices) FROM sales
    UNION ALL SELECT 'category', count(DISTINCT [category]), 0, (SELECT count(*) FROM categories)
    FROM staged_invoices
    UNION ALL SELECT 'payment', count(DISTINCT [payment_method]), 0,
        (SELECT count(*) FROM payment_methods)
    FROM staged_invoices)
SELECT 1 AS attempt, table_name, offered AS candidate_rows, bad AS bad_key_rows,
    max(bad) OVER () = 0 AS published, if(max(bad) OVER () = 0, offered, stored) AS live_rows
FROM sizes
UNION ALL SELECT 2, table_name, offered - bad, 0, true, offered - bad FROM sizes"""


def layout_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table, laid out for lookups by date, category or payment method."""
    sales = read_table(spark, data_dir, "invoices")
    published = loading.publish_sales_with_layout(sales, scratch_path(spark, "layout"))
    return published.read("sales").select(*SALE_COLUMNS)


LAYOUT_SALES_SQL = f"SELECT {FACT_COLUMNS} FROM invoices"


def merge_staged_into_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged invoices and return denormalized sales with each row's merge action."""
    merged = loading.merge_delivery(
        read_star(spark, data_dir),
        _read_staged_invoices(spark, data_dir),
        scratch_path(spark, "star"),
    )
    *unchanged_dfs, patched_df = merged.pieces("sales")
    patched_df = annotate_matching(
        patched_df, merged.read("merged"), ["invoice_id"], screen=not unchanged_dfs
    )
    sales = union_all([patched_df, *unchanged_dfs])
    return to_flat(replace(merged.star(), sales=sales)).fillna({"action": "kept"})


MERGE_STAGED_INTO_STAR_SQL = f"""
WITH incoming AS ({LOAD_STAR_SCHEMA_SQL})
SELECT *, if(invoice_id IN (SELECT invoice_id FROM invoices), 'replaced', 'inserted') AS action
FROM incoming
UNION ALL SELECT *, 'kept' FROM ({DENORMALIZED_INVOICES}) ANTI JOIN incoming USING (invoice_id)"""


def cleanse_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Every stored sale with its fate, after publishing a star without those that fail an audit."""
    star = read_star(spark, data_dir)
    cleansed = loading.cleanse_star(star, output or scratch_path(spark, "star"))
    valid_sales = cleansed.read("sales").withColumn("fate", F.lit(audits.KEPT))
    return valid_sales.union(cleansed.read("quarantined_sales"))


CLEANSE_STAR_SQL = f"""
SELECT {FACT_COLUMNS}, CASE
    WHEN category_id IS NOT NULL AND NOT {HAS_CATEGORY}
        OR payment_method_id IS NOT NULL AND NOT {HAS_PAYMENT} THEN 'no_parent'
    WHEN gender NOT IN ('Male', 'Female') THEN 'bad_gender'
    WHEN age NOT BETWEEN 0 AND 100 THEN 'bad_age'
    WHEN quantity <= 0 THEN 'bad_quantity'
    WHEN price <= 0 THEN 'bad_price'
    WHEN customer_id IS NOT NULL AND invoice_date IS NOT NULL
        AND row_number() OVER (PARTITION BY {", ".join(SALE_COLUMNS[1:])} ORDER BY invoice_id) > 1
        THEN 'double_entry'
    ELSE 'kept' END AS fate
FROM invoices"""


def export_flat_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the star schema as CSV invoice files and read them back using the import rules."""
    output = output or scratch_path(spark, "export")
    exported = exports.export_invoice_files(read_star(spark, data_dir), output)
    return exports.read_invoice_files(exported)


EXPORT_FLAT_FILE_SQL = rf"""
SELECT invoice_id, nullif(customer_id, '') AS customer_id, nullif(gender, '') AS gender, age,
    nullif(category, '') AS category, quantity, price, nullif(payment_method, '') AS payment_method,
    invoice_date, nullif(shopping_mall, '') AS shopping_mall
FROM ({DENORMALIZED_INVOICES})
WHERE (strlen(invoice_id) NOT BETWEEN 1 AND 7 OR strlen(customer_id) > 7 OR strlen(gender) > 6
    OR strlen(category) > 15 OR strlen(payment_method) > 11 OR strlen(shopping_mall) > 25
    OR age NOT BETWEEN -999 AND 999 OR quantity NOT BETWEEN -9999 AND 9999
    OR year(invoice_date) NOT BETWEEN 1 AND 9999
    OR regexp_matches(concat({FLAT_COLUMNS}), '[\r\n]')) IS NOT TRUE"""


def file_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the invoice files, load the star schema and return all twelve reports."""
    published = end_to_end.run_pipeline_from_lines(
        _read_import_lines(spark, data_dir),
        scratch_path(spark, "reports"),
        source=table_path(data_dir, "import_lines"),
    )
    return end_to_end.read_reports(published)


FILE_TO_REPORTS_SQL = f"""
WITH invoices AS (
    SELECT * RENAME (category AS category_id, payment_method AS payment_method_id)
    FROM ({select_loadable_rows(f"({IMPORT_FLAT_FILE_SQL})")})),
categories AS (SELECT DISTINCT category_id, category_id AS category_name FROM invoices),
payment_methods AS (
    SELECT DISTINCT payment_method_id, payment_method_id AS payment_method FROM invoices)
SELECT 1 AS report, #1 AS group_1, #2 AS group_2, #3::DOUBLE AS value_1, NULL::DOUBLE AS value_2
FROM ({reports.PAYMENT_BY_AGE_GROUP_SQL})
UNION ALL SELECT 2, #1, #2, #3, NULL FROM ({reports.SALES_BY_GENDER_AGE_GROUP_SQL})
UNION ALL SELECT 3, #1, NULL, #2, #3 FROM ({reports.AGE_BY_GENDER_SQL})
UNION ALL SELECT 4, #1, NULL, #2, NULL FROM ({reports.AVG_QUANTITY_BY_AGE_GROUP_SQL})
UNION ALL SELECT 5, #1, #2, #3, NULL FROM ({reports.UNITS_BY_GENDER_CATEGORY_SQL})
UNION ALL SELECT 6, #1, #2, #3, NULL FROM ({reports.ANNUAL_REVENUE_BY_MALL_SQL})
UNION ALL SELECT 7, #1, NULL, #2, NULL FROM ({reports.TOTAL_REVENUE_BY_MALL_SQL})
UNION ALL SELECT 8, #1, NULL, #2, NULL FROM ({reports.SALES_COUNT_BY_MALL_SQL})
UNION ALL SELECT 9, #1, NULL, #2, NULL FROM ({reports.REPEAT_CUSTOMERS_SQL})
UNION ALL SELECT 10, #1, NULL, #2, NULL FROM ({reports.PAYMENT_POPULARITY_SQL})
UNION ALL SELECT 11, #1, NULL, #2, #3 FROM ({reports.CATEGORY_AVERAGES_SQL})
UNION ALL SELECT 12, #1, NULL, #2, NULL FROM ({reports.TOTAL_SALES_BY_CATEGORY_SQL})"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged row counts and amounts by mall and outcome (loaded or the drop reason)."""
    return deliveries.reconcile(_read_staged_invoices(spark, data_dir))


LOAD_RECONCILIATION_SQL = f"""
SELECT shopping_mall,
    CASE WHEN category IS NULL THEN 'no_category' WHEN payment_method IS NULL THEN 'no_payment'
         WHEN copy > 1 THEN 'repeat' WHEN invoice_id IS NULL THEN 'null_key'
         WHEN loads THEN 'loaded' ELSE 'conflict' END AS fate,
    count(*) AS n_rows, coalesce(sum({AMOUNT}), 0) AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY {FLAT_COLUMNS}) AS copy,
          invoice_id IN (SELECT invoice_id FROM ({LOAD_STAR_SCHEMA_SQL})) AS loads
      FROM staged_invoices)
GROUP BY ALL"""


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column: null count, cardinality, skew and maximum byte length."""
    return deliveries.profile(_read_staged_invoices(spark, data_dir))


STAGING_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS n_null,
        count(v) AS n_distinct, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
        (max(strlen(v::VARCHAR)) FILTER (typeof(v) = 'VARCHAR'))::INTEGER AS max_bytes
    FROM (SELECT {name} AS v, count(*) AS n FROM staged_invoices GROUP BY ALL)"""
    for name in STAGED_COLUMNS
)


def staged_vs_stored_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored invoices that also appear in staging and list the columns that would change."""
    return deliveries.diff_with_stored(
        _read_staged_invoices(spark, data_dir), read_star(spark, data_dir)
    )


_CHANGED_COLUMNS = ", ".join(
    f"if(bool_or(s.{name} IS DISTINCT FROM i.{name}), '{name}', NULL)"
    for name in STAGED_COLUMNS[1:]
)
STAGED_VS_STORED_DIFF_SQL = f"""
SELECT invoice_id, count(*) AS n_staged, nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns
FROM staged_invoices s JOIN ({DENORMALIZED_INVOICES}) i USING (invoice_id) GROUP BY invoice_id"""
