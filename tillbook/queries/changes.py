"""Queries that apply change requests to the star schema and return tables, rejects, logs or history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.changes import effects
from tillbook.changes.journal import filter_accepted, build_journal, filter_rejected
from tillbook.changes.logs import change_log, outcome_summary
from tillbook.distributed.joins import union_all
from tillbook.functions.parsing import blank_to_null
from tillbook.plans import end_to_end, maintenance, totals
from tillbook.queries.checks import VALIDATE_SALES_DELETE_SQL
from tillbook.queries.sql_parts import VALIDATED_INSERTS, FACT_COLUMNS, format_column
from tillbook.schema import CATEGORY, PAYMENT, Dimension
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize, scratch_path
from tillbook.sources.snapshots import Snapshot, publish_table
from tillbook.sources.tables import read_requests, read_star, read_table

SAVEPOINT_TIME = datetime(2025, 1, 15)


def _build_journal(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return build_journal(
        read_star(spark, data_dir), read_requests(spark, data_dir, *kinds)
    )


def _apply_requests(spark: SparkSession, data_dir: str, *kinds: str) -> Snapshot:
    star = read_star(spark, data_dir)
    requests = read_requests(spark, data_dir, *kinds)
    return maintenance.apply_requests(
        star, requests, scratch_path(spark, "star"), batch=data_dir
    )


def _get_rejects(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return filter_rejected(_build_journal(spark, data_dir, kind)).selectExpr(
        "seq", "sent_id AS invoice_id", "error_code", "error_message"
    )


def _get_change_log(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Materialize and return the change log, including its typed row images."""
    return materialize(
        change_log(_build_journal(spark, data_dir, *kinds), kinds), "change-log"
    )


def insert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply insert requests and return the fact table, published with the rejects and change log."""
    return _apply_requests(spark, data_dir, "insert").read("sales")


INSERT_SALES_SQL = f"""
SELECT {FACT_COLUMNS} FROM invoices
UNION ALL SELECT {FACT_COLUMNS} FROM ({VALIDATED_INSERTS}) WHERE error_message IS NULL"""


def insert_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected insert requests, each with its first validation error."""
    return _get_rejects(spark, data_dir, "insert")


INSERT_SALES_REJECTS_SQL = f"""
SELECT seq, sent.invoice_id, if(error_message LIKE 'Invalid data:%', -20001, NULL) AS error_code,
    error_message
FROM ({VALIDATED_INSERTS}) WHERE error_message IS NOT NULL"""


def sales_insert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log message for each inserted sale."""
    return _get_change_log(spark, data_dir, "insert").select(
        "seq", "after.invoice_id", "message"
    )


SALES_INSERT_LOG_SQL = rf"""
SELECT seq, invoice_id, concat(
    E'New Record Inserted:\nInvoice No: ', invoice_id, E'\nCustomer ID: ', customer_id,
    E'\nGender: ', gender, E'\nAge: ', age, E'\nCategory ID: ', category_id,
    E'\nQuantity: ', quantity, E'\nPrice: ', {format_column("price")},
    E'\nPayment Method ID: ', payment_method_id, E'\nInvoice Date: ', {format_column("invoice_date")},
    E'\nShopping Mall: ', shopping_mall) AS message
FROM ({VALIDATED_INSERTS}) WHERE error_message IS NULL"""


def update_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply update requests and return the fact table, published with the rejects and change log."""
    return _apply_requests(spark, data_dir, "update").read("sales")


def update_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected update requests, each with its first validation error."""
    return _get_rejects(spark, data_dir, "update")


def sales_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log message for each accepted update, with the old and new invoice IDs."""
    return _get_change_log(spark, data_dir, "update").selectExpr(
        "seq",
        "before.invoice_id AS old_invoice_id",
        "after.invoice_id AS new_invoice_id",
        "message",
    )


def delete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete requests and return the fact table, published with the rejects and change log."""
    return _apply_requests(spark, data_dir, "delete").read("sales")


_DECIDED_DELETES = f"""
SELECT seq, invoice_id, CASE
    WHEN strlen(invoice_id) > 7 THEN 'INVALID_VALUE'
    WHEN invoice_id <> '' AND blocked.error_message IS NOT NULL THEN blocked.error_message
    WHEN invoice_id <> '' AND invoice_id IN (SELECT invoice_id FROM invoices)
        AND seq = min(seq) OVER (PARTITION BY invoice_id) THEN NULL
    ELSE 'Invalid data: Invoice ID does not exists' END AS refusal
FROM delete_requests LEFT JOIN ({VALIDATE_SALES_DELETE_SQL}) blocked USING (invoice_id)"""

DELETE_SALES_SQL = f"""
SELECT {FACT_COLUMNS} FROM invoices
ANTI JOIN (SELECT * FROM ({_DECIDED_DELETES}) WHERE refusal IS NULL) USING (invoice_id)"""


def delete_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected delete requests, each with its first validation error."""
    return _get_rejects(spark, data_dir, "delete")


DELETE_SALES_REJECTS_SQL = f"""
SELECT seq, invoice_id, if(refusal = 'INVALID_VALUE', NULL, -20001) AS error_code,
    refusal AS error_message
FROM ({_DECIDED_DELETES}) WHERE refusal IS NOT NULL"""


def sales_delete_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log message for each deleted sale."""
    return _get_change_log(spark, data_dir, "delete").select(
        "seq", "before.invoice_id", "message"
    )


SALES_DELETE_LOG_SQL = rf"""
SELECT seq, invoice_id, E'Record Deleted:\nInvoice No: ' || invoice_id AS message
FROM ({_DECIDED_DELETES}) WHERE refusal IS NULL"""


def _dimension_insert_outcomes(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    snapshot = _apply_requests(spark, data_dir, dimension.kind)
    return union_all([snapshot.read("rejects"), snapshot.read("change_log")]).select(
        "seq",
        blank_to_null(F.col("sent_id")).alias(dimension.id_column),
        blank_to_null(F.col("sent_name")).alias(dimension.name_column),
        "error_code",
        "error_message",
    )


def insert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of each category request, after publishing the extended dimension."""
    return _dimension_insert_outcomes(spark, data_dir, CATEGORY)


def insert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of each payment method request, after publishing the extended dimension."""
    return _dimension_insert_outcomes(spark, data_dir, PAYMENT)


def dimension_insert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log message for each inserted category and payment method."""
    log = _get_change_log(spark, data_dir, "category", "payment")
    return log.selectExpr("kind AS dimension", "seq", "message")


def apply_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply insert batches atomically and return each one's commit status and inserted row count."""
    snapshot = maintenance.apply_insert_batches(
        read_star(spark, data_dir),
        read_table(spark, data_dir, "insert_requests"),
        scratch_path(spark, "star"),
        batch=data_dir,
    )
    return maintenance.read_insert_batches(snapshot)


def all_or_nothing_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply mixed batches atomically and return each one's commit status with its error or effect."""
    snapshot = maintenance.apply_mixed_batches(
        read_star(spark, data_dir),
        read_table(spark, data_dir, "batch_requests"),
        output or scratch_path(spark, "star"),
        batch=data_dir,
    )
    return snapshot.read("mixed_batches")


def replay_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all five request kinds in global sequence order and return the fact table."""
    return _apply_requests(spark, data_dir).read("sales")


def all_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests rejected when all five kinds run in global sequence order."""
    rejected = filter_rejected(_build_journal(spark, data_dir))
    return rejected.select("kind", "seq", "sent_id", "error_code", "error_message")


def request_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected requests per day and kind when run in global sequence order."""
    return outcome_summary(_build_journal(spark, data_dir))


def invoice_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return ``version_history``, with every version of each sale across all requests."""
    sales = read_table(spark, data_dir, "invoices")
    changes = filter_accepted(_build_journal(spark, data_dir))
    history = effects.version_history(sales, changes)
    return publish_table(
        history, output or scratch_path(spark, "history"), "version_history"
    )


def invoice_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and final ID of each invoice rekeyed by update requests."""
    return effects.key_lineage(
        filter_accepted(_build_journal(spark, data_dir, "update"))
    )


def rollback_to_savepoint(
    spark: SparkSession, data_dir: str, moment: datetime = SAVEPOINT_TIME
) -> DataFrame:
    """Apply all requests, roll back to the last one before ``moment`` and return the fact table."""
    snapshot = _apply_requests(spark, data_dir)
    savepoint = maintenance.savepoint_before(read_requests(spark, data_dir), moment)
    return maintenance.roll_back(spark, snapshot.root, savepoint).read("sales")


def refresh_mall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored totals per year and mall, incrementally refreshed from accepted updates."""
    output = scratch_path(spark, "totals")
    _, journal = run_concurrently(
        spark,
        [
            lambda: totals.store_mall_totals(
                read_table(spark, data_dir, "invoices"), output
            ),
            lambda: _build_journal(spark, data_dir, "update"),
        ],
    )
    snapshot = totals.refresh_mall_totals(
        filter_accepted(journal), output, batch=data_dir
    )
    return totals.read_mall_totals(snapshot)


def full_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery, run every request, search and report, and return the transcript."""
    snapshot = end_to_end.run_session(
        read_table(spark, data_dir, "staged_invoices"),
        read_requests(spark, data_dir),
        read_table(spark, data_dir, "search_requests"),
        scratch_path(spark, "session"),
    )
    return snapshot.read("transcript")
