"""Aggregations based on sketches whose size is independent of the number of sales or customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join
from tillbook.functions.measures import MONEY, PRICE_CENTS
from tillbook.operators.customers import dated_purchases
from tillbook.sources.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
_DISTINCT_PRECISION = 14
# Gives a rank error of about 0.07% at about 100 KB per sketch.
_QUANTILE_PRECISION = 4096
_BUCKETS_PER_HEAVY_CUSTOMER = 64


def customer_sketches(sales: DataFrame) -> DataFrame:
    """Return the sales count and a HyperLogLog ``sketch`` of customers per mall and month."""
    return (
        dated_purchases(sales)
        .filter("shopping_mall IS NOT NULL")
        .groupBy("shopping_mall", F.trunc("invoice_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("num_sales"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), _DISTINCT_PRECISION).alias(
                "sketch"
            ),
        )
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers at ``month``, ``mall`` and ``all`` grains."""
    grain = "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'mall' ELSE 'all' END"
    return (
        sketches.rollup("shopping_mall", "month_start")
        .agg(
            F.expr(grain).alias("grain"),
            F.sum("num_sales").alias("num_sales"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_customers"),
        )
        .select("grain", "shopping_mall", "month_start", "num_sales", "est_customers")
    )


def amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the sale amount (quantity times price) per category ID.

    The KLL sketch stores integer cents, so every estimate is the exact amount of an actual sale.
    """
    cents = F.expr(f"quantity * {PRICE_CENTS}")
    sketch = F.kll_sketch_agg_bigint(cents, _QUANTILE_PRECISION)
    estimates = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([pct / 100 for pct in percentiles])
    )
    return (
        sales.filter("quantity IS NOT NULL AND price IS NOT NULL")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("num_sales"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .selectExpr("*", "explode(estimates) AS (pct, cents)")
        .selectExpr(
            "category_id",
            "pct",
            "num_sales",
            f"CAST(cents * 0.01 AS {MONEY}) AS est_amount",
        )
    )


def frequent_customers(sales: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return heavy hitters: customers with at least ``1 / one_in`` of sales with a customer ID.

    The first pass counts sales in a fixed number of hash buckets. A heavy hitter's bucket must
    also meet the threshold, and at most ``one_in`` buckets can, so the second pass counts only the
    few customers in those buckets. There are no false negatives, and the counts are exact.
    """
    bucket = F.pmod(F.xxhash64("customer_id"), one_in * _BUCKETS_PER_HEAVY_CUSTOMER)
    bucketed = sales.filter("customer_id IS NOT NULL").select(
        "customer_id", bucket.alias("bucket")
    )
    bucket_counts = materialize(bucketed.groupBy("bucket").count(), "buckets")
    total = bucket_counts.agg(F.sum("count")).first()[0] or 0
    meets_threshold = F.col("count") * one_in >= total
    return (
        skew_aware_join(
            bucketed, bucket_counts.filter(meets_threshold), "bucket", "left_semi"
        )
        .groupBy("customer_id")
        .count()
        .filter(meets_threshold)
        .selectExpr("customer_id", "count AS est_purchases", f"{total}L AS total_sales")
    )
