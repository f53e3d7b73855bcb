"""Market basket analysis: categories bought by the same customers, and customer overlap by mall."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.components import connected_components
from tillbook.distributed.cooccurrence import count_cooccurrences
from tillbook.distributed.groups import with_group_totals
from tillbook.distributed.joins import skew_aware_join
from tillbook.sources.scratch import materialize


def get_customer_items(sales: DataFrame, item: str) -> tuple[DataFrame, DataFrame]:
    """Return distinct customer-item pairs ``(owner, item)`` and counts ``(item, n_owners)``."""
    customer_items = sales.selectExpr("customer_id AS owner", f"{item} AS item")
    customer_items = customer_items.filter("owner IS NOT NULL AND item IS NOT NULL")
    customer_items = materialize(customer_items.distinct(), "patronage")
    return customer_items, materialize(
        customer_items.groupBy("item").agg(F.count("*").alias("n_owners")), "items"
    )


def overlaps(customer_items: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Return ``(a, b, n_both, n_a, n_b)`` for item pairs ``a < b`` that share a customer."""
    pairs = count_cooccurrences(customer_items, item_counts.count())
    return pairs.join(item_counts.toDF("a", "n_a"), "a").join(
        item_counts.toDF("b", "n_b"), "b"
    )


def category_affinity(sales: DataFrame) -> DataFrame:
    """Compute the shared customer count and lift for pairs of categories."""
    customer_items, category_counts = get_customer_items(sales, "category_id")
    n_customers = customer_items.select("owner").distinct().count()
    return overlaps(customer_items, category_counts).selectExpr(
        "a AS category_a",
        "b AS category_b",
        "n_both",
        f"double(n_both) * {n_customers} / (double(n_a) * n_b) AS lift",
    )


def frequent_category_sets(
    sales: DataFrame, min_customers: int = 20, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find category itemsets of any size that meet both ``min_customers`` and ``min_support``."""
    customer_items, category_counts = get_customer_items(sales, "category_id")
    min_count = max(
        min_customers,
        ceil(customer_items.select("owner").distinct().count() * min_support),
    )
    # Infrequent categories cannot be in a frequent itemset. Pruning them bounds the basket size.
    frequent_items = skew_aware_join(
        customer_items,
        category_counts.filter(F.col("n_owners") >= min_count),
        "item",
        "left_semi",
    )
    baskets = (
        frequent_items.groupBy("owner")
        .agg(F.collect_list("item").alias("items"))
        .select("items")
    )
    baskets = materialize(baskets, "baskets")
    # Subtract 0.5 so that floating-point error cannot shift the count threshold.
    support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    return itemsets.filter(F.col("freq") >= min_count).selectExpr(
        "array_join(sort_array(items), ',') AS category_ids",
        "size(items) AS set_size",
        "freq AS n_customers",
    )


def trade_areas(sales: DataFrame, min_overlap: Fraction = Fraction(1, 10)) -> DataFrame:
    """Group malls into trade areas, the connected components of the customer overlap graph.

    Two malls are linked if their customer sets have Jaccard similarity of at least ``min_overlap``.
    An area is named after its first mall in byte order.
    """
    customer_items, mall_counts = get_customer_items(sales, "shopping_mall")
    edges = overlaps(customer_items, mall_counts).filter(
        f"n_both * {min_overlap.denominator} >= (n_a + n_b - n_both) * {min_overlap.numerator}"
    )
    components = connected_components(edges).withColumnRenamed("node", "item")
    mall_components = mall_counts.join(components, "item", "left").selectExpr(
        "item AS shopping_mall",
        "n_owners AS n_customers",
        "coalesce(component, item) AS component",
    )
    aggregations = {"area": F.min("shopping_mall"), "area_size": F.count("*")}
    return with_group_totals(mall_components, ["component"], aggregations).drop(
        "component"
    )
