"""Streaming job backfills: replay whole tables in batches, restarting the query after each."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.changes.effects import net_changes
from tillbook.plans.loading import register_star
from tillbook.queries.sql_parts import (
    AMOUNT,
    RULE_VIOLATION_MESSAGE,
    VALIDATED_INSERTS,
    FACT_COLUMNS,
    FLAT_COLUMNS,
    PARSED_LINES,
    TYPED_INSERTS,
)
from tillbook.sources.scratch import scratch_path
from tillbook.sources.tables import read_requests, read_star, read_table
from tillbook.streaming import request_feed, sales_feed
from tillbook.streaming.backfill import backfill


def _prepare_stream_inputs(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[list[DataFrame], str]:
    return [read_table(spark, data_dir, name) for name in names], scratch_path(
        spark, "stream"
    )


def stream_import_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed import lines and return the latest parseable version of each invoice."""
    snapshot = backfill(
        sales_feed.start_import,
        *_prepare_stream_inputs(spark, data_dir, "import_lines"),
    )
    return snapshot.read("staging")


STREAM_IMPORT_UPSERT_SQL = f"""
SELECT {FLAT_COLUMNS}, line_id FROM ({PARSED_LINES})
WHERE outcome = 'loaded' AND invoice_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY invoice_id)"""


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension from streamed sales, with totals per category."""
    inputs = _prepare_stream_inputs(spark, data_dir, "staged_invoices")
    return sales_feed.read_category_totals(
        backfill(sales_feed.start_category_totals, *inputs)
    )


def stream_daily_mall_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated sales and revenue by day and mall, including all late rows."""
    inputs = _prepare_stream_inputs(spark, data_dir, "staged_invoices")
    return backfill(sales_feed.start_daily_revenue, *inputs).read("daily_revenue")


STREAM_DAILY_MALL_REVENUE_SQL = f"""
SELECT invoice_date, shopping_mall,
    count(*) AS num_sales, sum(price) AS price_total, sum({AMOUNT}) AS amount
FROM (SELECT DISTINCT * FROM staged_invoices WHERE invoice_date IS NOT NULL) GROUP BY ALL"""


def stream_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with more than one distinct invoice in the stream."""
    inputs = _prepare_stream_inputs(spark, data_dir, "staged_invoices")
    return sales_feed.read_repeat_customers(
        backfill(sales_feed.start_customer_purchases, *inputs)
    )


STREAM_REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, count(DISTINCT invoice_id) AS num_purchases,
    min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
FROM staged_invoices WHERE invoice_id IS NOT NULL GROUP BY ALL HAVING num_purchases > 1"""


def stream_insert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales added by streamed inserts, using the earliest valid request per invoice."""
    start_query = partial(request_feed.start_inserting, read_star(spark, data_dir))
    return backfill(
        start_query, *_prepare_stream_inputs(spark, data_dir, "insert_requests")
    ).read("added_sales")


STREAM_INSERT_SALES_SQL = f"""
SELECT {FACT_COLUMNS}, seq FROM ({VALIDATED_INSERTS}) WHERE error_message IS NULL"""


def stream_apply_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all five request kinds and return the net invoice inserts, deletes and updates."""
    initial_snapshot = register_star(spark, data_dir, scratch_path(spark, "stream"))
    requests_df = request_feed.union_requests(read_requests(spark, data_dir))
    start_query = partial(request_feed.start_applying, None)
    snapshot = backfill(
        start_query, [requests_df], initial_snapshot.root, in_order_of="seq"
    )
    return net_changes(
        initial_snapshot.read("sales"),
        snapshot.read("sales"),
        snapshot.read("change_log"),
    )


def stream_hourly_input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed insert requests per hour that fail parsing or violate a validation rule."""
    inputs = _prepare_stream_inputs(spark, data_dir, "insert_requests")
    return backfill(request_feed.start_input_quality, *inputs).read("input_quality")


STREAM_HOURLY_INPUT_QUALITY_SQL = f"""
SELECT date_trunc('hour', sent.requested_at) AS hour_start, count(*) AS n_requests,
    count(bad_columns) AS n_unfit,
    count({RULE_VIOLATION_MESSAGE}) FILTER (bad_columns IS NULL) AS n_rule_breaking
FROM ({TYPED_INSERTS}) WHERE sent.requested_at IS NOT NULL GROUP BY ALL"""


def stream_quick_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delete requests made within 24 hours after an insert request for the same invoice."""
    inputs = _prepare_stream_inputs(
        spark, data_dir, "insert_requests", "delete_requests"
    )
    snapshot = backfill(request_feed.start_quick_reversals, *inputs)
    return snapshot.read("reversals").drop("inserted_at")


STREAM_QUICK_REVERSALS_SQL = """
SELECT d.seq AS delete_seq, invoice_id, i.seq AS insert_seq,
    (epoch_us(d.requested_at) - epoch_us(i.requested_at)) // 1000000 AS gap_seconds
FROM delete_requests d JOIN insert_requests i USING (invoice_id)
WHERE invoice_id <> ''
    AND d.requested_at BETWEEN i.requested_at AND i.requested_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY d.seq ORDER BY i.requested_at DESC, i.seq DESC) = 1"""
