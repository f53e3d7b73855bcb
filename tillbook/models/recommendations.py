"""Recommend new categories to customers using item-to-item collaborative filtering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.distributed.ordering import number_rows
from tillbook.models.features import dated_before
from tillbook.operators.baskets import overlaps, get_customer_items
from tillbook.session import run_concurrently, get_shuffle_partitions
from tillbook.sources.scratch import materialize


def recommend_categories(sales: DataFrame, cutoff: date, top_k: int = 3) -> DataFrame:
    """Return ``(customer_id, place, category_id)`` for top categories not bought before ``cutoff``.

    Categories are compared by the cosine similarity of their buyer sets. A candidate's score is the
    sum of its similarities to the customer's categories, with ties broken by popularity. Each
    distinct basket is scored once, so that cost grows far more slowly than the customer count.
    """
    customer_items, categories = get_customer_items(
        sales.filter(dated_before(cutoff)), "category_id"
    )
    # From here on, categories are identified by their rank by number of buyers.
    ranks = number_rows(categories, [F.desc("n_owners"), "item"], "rank")
    customer_items = skew_aware_join(customer_items, ranks, "item", "inner").selectExpr(
        "owner", "rank AS item"
    )
    baskets = customer_items.groupBy("owner").agg(
        F.sort_array(F.collect_list("item")).alias("basket")
    )
    similarities, baskets = run_concurrently(
        sales.sparkSession,
        [
            lambda: materialize(
                _cosine_similarities(customer_items, ranks), "similarities"
            ),
            lambda: materialize(baskets, "baskets"),
        ],
    )
    distinct_baskets = (
        baskets.select("basket")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    distinct_baskets = materialize(distinct_baskets, "baskets")

    # Negated ranks add enough popular fallback candidates, with zero similarity, to fill the top k.
    items_sql = (
        f"explode(concat(basket, sequence(-1L, -size(basket) - {top_k}L))) AS item"
    )
    score_window = Window.partitionBy("id").orderBy(F.desc("score"), "rank")
    repartitioned = distinct_baskets.repartition(
        get_shuffle_partitions(sales.sparkSession), "id"
    )
    top_candidates = (
        skew_aware_join(
            repartitioned.selectExpr("id", items_sql), similarities, "item", "inner"
        )
        .groupBy("id", "rank")
        .agg(
            F.sum("similarity").alias("score"),
            F.expr("any(item = rank)").alias("bought"),
        )
        .filter("NOT bought")
        .withColumn("place", F.row_number().over(score_window))
        .filter(F.col("place") <= top_k)
    )
    recommendations = skew_aware_join(top_candidates, ranks, "rank", "inner").join(
        distinct_baskets, "id"
    )
    recommendations = materialize(
        recommendations.selectExpr("basket", "place", "item AS category_id"), "picks"
    )
    return skew_aware_join(baskets, recommendations, "basket", "inner").selectExpr(
        "owner AS customer_id", "place", "category_id"
    )


def _cosine_similarities(customer_items: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(item, rank, similarity)``, scaled by 1e9 to integers for order-independent sums."""
    pairs = overlaps(customer_items, ranks.select("rank", "n_owners")).selectExpr(
        "a", "b", "bigint(1e9 * n_both / sqrt(double(n_a) * n_b)) AS cosine"
    )
    aliases = "AS (item, rank, similarity)"
    return union_all(
        [
            pairs.selectExpr(f"stack(2, a, b, cosine, b, a, cosine) {aliases}"),
            ranks.selectExpr(f"stack(2, rank, rank, 0L, -rank, rank, 0L) {aliases}"),
        ]
    )
