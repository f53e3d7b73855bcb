"""Read-only type, key and business rule checks, and data quality audits of the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.changes import dry_runs
from tillbook.distributed.joins import union_all
from tillbook.functions.parsing import coerce, parse_date
from tillbook.operators import audits, integrity
from tillbook.queries.sql_parts import (
    RULE_VIOLATION_MESSAGE,
    FACT_COLUMNS,
    HAS_CATEGORY,
    HAS_PAYMENT,
    TYPED_INSERTS,
    ascii_lower,
    select_typed_rows,
)
from tillbook.schema import DIMENSIONS, SALE_COLUMNS, SALE_FIELDS
from tillbook.sources.tables import read_star, read_table


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast insert requests to their declared types and list the columns with invalid values."""
    inserts = read_table(spark, data_dir, "insert_requests")
    return coerce(inserts.select("seq", *SALE_COLUMNS), SALE_FIELDS)


COERCE_TYPES_SQL = f"SELECT seq, {FACT_COLUMNS}, bad_columns FROM ({TYPED_INSERTS})"


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each insert request's date and flag it as ``ok``, ``missing`` or ``invalid``."""
    status = (
        "if(invoice_date IS NOT NULL, 'ok', if(date_text != '', 'invalid', 'missing'))"
    )
    return (
        read_table(spark, data_dir, "insert_requests")
        .selectExpr("seq", "invoice_date AS date_text")
        .withColumn("invoice_date", parse_date(F.col("date_text")))
        .withColumn("status", F.expr(status))
    )


PARSE_INVOICE_DATES_SQL = f"""
SELECT seq, sent.invoice_date AS date_text, invoice_date,
    CASE WHEN coalesce(sent.invoice_date, '') = '' THEN 'missing'
         WHEN invoice_date IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM ({TYPED_INSERTS})"""

_PRIMARY_KEYS = {
    "staged_invoices": "invoice_id",
    "invoices": "invoice_id",
    "categories": "category_id",
    "payment_methods": "payment_method_id",
}


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the staging table and the stored star schema."""
    return integrity.primary_key_violations(
        {
            name: read_table(spark, data_dir, name).select(key)
            for name, key in _PRIMARY_KEYS.items()
        }
    )


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS n_rows
    FROM {name} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for name, key in _PRIMARY_KEYS.items()
)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales whose category or payment method ID has no matching dimension row."""
    return integrity.foreign_key_violations(read_star(spark, data_dir))


FOREIGN_KEY_VIOLATIONS_SQL = f"""
SELECT invoice_id, 'category_id' AS column_name, category_id AS key_value
FROM invoices WHERE category_id IS NOT NULL AND NOT {HAS_CATEGORY}
UNION ALL SELECT invoice_id, 'payment_method_id', payment_method_id
FROM invoices WHERE payment_method_id IS NOT NULL AND NOT {HAS_PAYMENT}"""


def validate_sales_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that violate a business rule. Bulk loads do not enforce these rules."""
    return dry_runs.find_rule_violations(read_table(spark, data_dir, "staged_invoices"))


VALIDATE_SALES_INSERT_SQL = f"""
SELECT *, -20001 AS error_code, {RULE_VIOLATION_MESSAGE} AS error_message
FROM staged_invoices WHERE error_message IS NOT NULL"""


def validate_sales_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each parseable update request independently and validate the resulting row."""
    return dry_runs.check_updates(
        read_table(spark, data_dir, "invoices"),
        read_table(spark, data_dir, "update_requests"),
    )


_NEW_VALUES = ", ".join(
    f"if(target = '{name}', new_value, NULL) AS {name}" for name in SALE_COLUMNS
)
_PROPOSED_VALUES = ", ".join(
    f"if(u.sent.target = '{name}', u.{name}, i.{name}) AS {name}"
    for name in ("gender", "age", "quantity", "price")
)
VALIDATE_SALES_UPDATE_SQL = f"""
WITH named AS (
    SELECT seq, invoice_id AS key, new_value, {ascii_lower("column_name")} AS target
    FROM update_requests WHERE invoice_id <> '' AND target IN {SALE_COLUMNS}),
proposed AS (
    SELECT u.sent.seq, i.invoice_id, {_PROPOSED_VALUES}
    FROM ({select_typed_rows(f"(SELECT *, {_NEW_VALUES} FROM named)")}) u
    JOIN invoices i ON i.invoice_id = u.sent.key WHERE bad_columns IS NULL)
SELECT seq, invoice_id, if(message IS NULL, NULL, -20002) AS error_code, message AS error_message
FROM (SELECT *, {RULE_VIOLATION_MESSAGE} AS message FROM proposed)"""


def validate_sales_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales whose deletion would be rejected, with the rejection reason."""
    return dry_runs.find_undeletable_sales(read_star(spark, data_dir))


VALIDATE_SALES_DELETE_SQL = f"""
SELECT invoice_id, -20001 AS error_code,
    CASE WHEN NOT {HAS_CATEGORY} THEN 'Cannot delete: Category does not exist'
         ELSE 'Cannot delete: Payment method does not exist' END AS error_message
FROM invoices WHERE NOT ({HAS_CATEGORY} AND {HAS_PAYMENT})"""


def validate_dimension_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category and payment method inserts that conflict with an existing ID or name."""
    star = read_star(spark, data_dir)
    return union_all(
        dry_runs.find_member_conflicts(
            star, read_table(spark, data_dir, f"{d.kind}_requests"), d
        )
        for d in DIMENSIONS
    )


VALIDATE_DIMENSION_INSERTS_SQL = """
SELECT * FROM (
    SELECT 'category' AS dimension, seq, -20001 AS error_code, CASE
        WHEN nullif(category_id, '') IN (SELECT category_id FROM categories)
        THEN 'Insert fail. Category ID exist.'
        WHEN nullif(category_name, '') IN (SELECT category_name FROM categories)
        THEN 'Insert fail. Category name exist.' END AS error_message
    FROM category_requests)
WHERE error_message IS NOT NULL
UNION ALL SELECT 'payment', seq, -20001, 'Insert fail. Payment method exists.' FROM payment_requests
WHERE nullif(payment_method_id, '') IN (SELECT payment_method_id FROM payment_methods)
   OR nullif(payment_method, '') IN (SELECT payment_method FROM payment_methods)"""


def stored_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored sales that violate each business rule, per mall."""
    return audits.count_rule_violations(read_table(spark, data_dir, "invoices"))


STORED_RULE_AUDIT_SQL = f"""
SELECT shopping_mall, count(*) AS num_sales,
    count(*) FILTER (gender NOT IN ('Male', 'Female')) AS bad_gender,
    count(*) FILTER (age NOT BETWEEN 0 AND 100) AS bad_age,
    count(*) FILTER (quantity <= 0) AS bad_quantity,
    count(*) FILTER (price <= 0) AS bad_price,
    count({RULE_VIOLATION_MESSAGE}) AS bad_any
FROM invoices GROUP BY ALL"""


def frozen_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales that violate multiple rules, so every single-column update is rejected."""
    return audits.find_unrepairable_sales(read_table(spark, data_dir, "invoices"))


NON_UPDATABLE_SALES_SQL = """
SELECT invoice_id, concat_ws(',',
    if(gender NOT IN ('Male', 'Female'), 'gender', NULL),
    if(age NOT BETWEEN 0 AND 100, 'age', NULL),
    if(quantity <= 0, 'quantity', NULL), if(price <= 0, 'price', NULL)) AS broken_columns
FROM invoices WHERE contains(broken_columns, ',')"""


def mall_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map mall name variants, which split a mall's totals, to the most frequent spelling."""
    return audits.find_name_variants(
        read_table(spark, data_dir, "invoices"), "shopping_mall"
    )


MALL_NAME_VARIANTS_SQL = """
SELECT shopping_mall AS variant, first(shopping_mall) OVER same AS usual_name, count(*) AS num_sales
FROM invoices GROUP BY shopping_mall
WINDOW same AS (
    PARTITION BY lower(nfc_normalize(trim(shopping_mall, ' ')))
    ORDER BY count(*) DESC, shopping_mall)
QUALIFY shopping_mall <> usual_name"""


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose gender or age is inconsistent across their sales."""
    return audits.find_attribute_conflicts(read_table(spark, data_dir, "invoices"))


CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT customer_id, count(*) AS num_purchases, count(DISTINCT gender) AS n_genders,
    min(year(invoice_date) - age) AS first_birth_year,
    max(year(invoice_date) - age) AS last_birth_year
FROM invoices WHERE customer_id IS NOT NULL GROUP BY ALL
HAVING n_genders > 1 OR last_birth_year - first_birth_year > 1"""


def suspected_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate sales that differ only in invoice ID."""
    return audits.find_duplicate_sales(read_table(spark, data_dir, "invoices"))


SUSPECTED_DUPLICATES_SQL = f"""
SELECT invoice_id, min(invoice_id) OVER same AS first_invoice_id, count(*) OVER same AS n_entries
FROM invoices WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
WINDOW same AS (PARTITION BY {", ".join(SALE_COLUMNS[1:])}) QUALIFY n_entries > 1"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far outside their category's interquartile range."""
    return audits.price_outliers(read_table(spark, data_dir, "invoices"))


PRICE_OUTLIERS_SQL = """
WITH priced AS (
    SELECT invoice_id, category_id, price, count(*) OVER (PARTITION BY category_id) AS n,
        row_number() OVER (PARTITION BY category_id ORDER BY price) AS place
    FROM invoices WHERE category_id IS NOT NULL AND price IS NOT NULL)
SELECT invoice_id, category_id, price,
    max(price) FILTER (place = ceil(n / 4)) OVER category AS lower_quartile,
    max(price) FILTER (place = ceil(3 * n / 4)) OVER category AS upper_quartile
FROM priced WINDOW category AS (PARTITION BY category_id)
QUALIFY greatest(price - upper_quartile, lower_quartile - price)
    > 3 * (upper_quartile - lower_quartile)"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% sample of sales, stratified by mall and year, for manual review."""
    return audits.draw_audit_sample(read_table(spark, data_dir, "invoices"))
