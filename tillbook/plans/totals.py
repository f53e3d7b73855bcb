"""Materialized totals, updated incrementally from changes without rescanning the fact table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import amount_sum, price_sum, year_label
from tillbook.plans.maintenance import publish_once
from tillbook.sources.snapshots import Draft, Snapshot

_MALL_YEAR_KEYS = ["year", "shopping_mall"]


def append_partial_totals(
    draft: Draft,
    table_name: str,
    delta: DataFrame,
    keys: Sequence[str],
    merge: Mapping[str, str] | None = None,
) -> None:
    """Add partial totals, one row per key, to a table without reading it.

    Non-key columns are summed unless ``merge`` maps them to another SQL aggregate function.
    """
    default_aggs = {name: "sum" for name in delta.columns if name not in keys}
    draft.upsert(table_name, delta, keys, totals={**default_aggs, **(merge or {})})


def _signed_totals(sales: DataFrame) -> DataFrame:
    """Aggregate by year and mall, weighted by ``sign``. The counts distinguish null sums from zero."""
    return (
        sales.groupBy(F.year("invoice_date").alias("year"), "shopping_mall")
        .agg(
            F.sum("sign").alias("num_sales"),
            F.expr("sum(if(price IS NULL, 0, sign))").alias("n_prices"),
            F.expr("sum(if(price IS NULL OR quantity IS NULL, 0, sign))").alias(
                "n_amounts"
            ),
            price_sum("sign").alias("price_total"),
            amount_sum("sign").alias("amount"),
        )
        .withColumn("year", year_label(F.col("year")))
    )


def store_mall_totals(sales: DataFrame, output: str) -> Snapshot:
    """Publish the ``mall_totals`` table from a full scan of the fact table."""
    draft = Draft(sales.sparkSession, output)
    draft.replace("mall_totals", _signed_totals(sales.selectExpr("*", "1 AS sign")))
    return draft.publish()


def refresh_mall_totals(changes: DataFrame, output: str, *, batch: str) -> Snapshot:
    """Subtract before-images from the totals and add after-images. Idempotent per ``batch``."""
    signed_rows = changes.selectExpr("stack(2, before, -1, after, 1) AS (row, sign)")
    delta = _signed_totals(
        signed_rows.filter("row IS NOT NULL").select("row.*", "sign")
    )
    return publish_once(
        changes.sparkSession,
        output,
        f"{batch} in mall totals",
        lambda draft, _: append_partial_totals(
            draft, "mall_totals", delta, _MALL_YEAR_KEYS
        ),
    )


def read_mall_totals(snapshot: Snapshot) -> DataFrame:
    """Return totals per year and mall, equivalent to a full recompute from the fact table."""
    return (
        snapshot.read("mall_totals")
        .filter("num_sales > 0")
        .selectExpr(
            *_MALL_YEAR_KEYS,
            "num_sales",
            "if(n_prices > 0, price_total, NULL) AS price_total",
            "if(n_amounts > 0, amount, NULL) AS amount",
        )
    )
