"""Streaming jobs for invoices. Late rows are never dropped, and arrival order does not matter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.distributed.joins import null_safe_join
from tillbook.functions.measures import amount_sum, revenue_measures
from tillbook.functions.rules import PRIMARY_KEY
from tillbook.operators.deliveries import HAS_DIMENSION_NAMES
from tillbook.operators.dimensions import build_dimension, extend_sequential_dimension
from tillbook.plans.totals import append_partial_totals
from tillbook.schema import CATEGORY, STAGED_COLUMNS
from tillbook.session import run_concurrently
from tillbook.sources.flat_files import parse_lines
from tillbook.sources.scratch import materialize
from tillbook.sources.snapshots import Draft, Snapshot
from tillbook.streaming.runtime import Sink, publish_batches, track_seen_keys


def start_import(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert the line with the highest ``line_id`` for each invoice into ``staging``.

    Lines that fail parsing or have no invoice ID go to ``quarantine``.
    """
    missing_key_reason = F.when(F.col("invoice_id").isNull(), PRIMARY_KEY)
    parsed_df = parse_lines(lines).filter("NOT skipped")
    parsed_df = parsed_df.withColumn("reason", F.coalesce("reason", missing_key_reason))

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        batch = materialize(batch, "lines")
        rejected_df = batch.filter("reason IS NOT NULL").select(
            *lines.columns, "reason", "column_name"
        )
        latest_df = (
            batch.filter("reason IS NULL")
            .groupBy("invoice_id")
            .agg(F.max_by(F.struct(*STAGED_COLUMNS, "line_id"), "line_id").alias("row"))
            .select("row.*")
        )
        run_concurrently(
            draft.spark,
            [
                lambda: draft.append("quarantine", rejected_df),
                lambda: draft.upsert(
                    "staging", latest_df, ["invoice_id"], keep_highest=["line_id"]
                ),
            ],
        )

    return publish_batches(parsed_df, sink, stage_batch)


def start_category_totals(staged: DataFrame, sink: Sink) -> StreamingQuery:
    """Extend the ``category`` dimension with new names and maintain ``category_totals``."""

    def build_or_extend_dimension(draft: Draft, batch: DataFrame) -> DataFrame:
        if "category" not in draft:
            return build_dimension(batch, CATEGORY)
        return extend_sequential_dimension(draft.read("category"), batch, CATEGORY)

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        delta = batch.groupBy("category").agg(
            F.count_if(F.expr(HAS_DIMENSION_NAMES)).alias("num_sales"),
            amount_sum(f"if({HAS_DIMENSION_NAMES}, 1, NULL)").alias(
                "total_sales_amount"
            ),
        )
        run_concurrently(
            draft.spark,
            [
                lambda: draft.replace(
                    "category", build_or_extend_dimension(draft, batch)
                ),
                lambda: append_partial_totals(
                    draft, "category_totals", delta, ["category"]
                ),
            ],
        )

    return publish_batches(staged, sink, stage_batch)


def read_category_totals(snapshot: Snapshot) -> DataFrame:
    totals = snapshot.read("category_totals").withColumnRenamed(
        "category", "category_name"
    )
    return null_safe_join(snapshot.read("category"), totals, ["category_name"], "inner")


def start_daily_revenue(staged: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``daily_revenue`` per day and mall from deduplicated rows with an invoice date."""

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        keys = ["invoice_date", "shopping_mall"]
        delta = batch.filter("is_new").groupBy(*keys).agg(*revenue_measures())
        append_partial_totals(draft, "daily_revenue", delta, keys)

    rows = track_seen_keys(
        staged.filter("invoice_date IS NOT NULL"), list(STAGED_COLUMNS)
    )
    return publish_batches(rows, sink, stage_batch)


def start_customer_purchases(staged: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``customers``: distinct invoice count and first and last purchase per customer."""
    date_aggs = {"first_purchase": "min", "last_purchase": "max"}

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        delta = batch.groupBy("customer_id").agg(
            F.count_if("is_new").alias("num_purchases"),
            *[
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in date_aggs.items()
            ],
        )
        append_partial_totals(
            draft, "customers", delta, ["customer_id"], merge=date_aggs
        )

    invoices = track_seen_keys(
        staged.filter("invoice_id IS NOT NULL"),
        ["customer_id", "invoice_id"],
        *[
            F.expr(f"{agg_func}(invoice_date) AS {name}")
            for name, agg_func in date_aggs.items()
        ],
    )
    return publish_batches(invoices, sink, stage_batch)


def read_repeat_customers(snapshot: Snapshot) -> DataFrame:
    return snapshot.read("customers").filter("num_purchases > 1")
