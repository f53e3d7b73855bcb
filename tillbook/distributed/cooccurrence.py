"""Exact co-occurrence counts for item pairs, such as customers who bought from two categories."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ITEMS = 256


def count_cooccurrences(
    owner_items: DataFrame, n_items: int, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return ``(a, b, n_both)`` for items ``a < b`` sharing an owner in ``(owner, item)`` rows.

    The ``n_items`` distinct items are hashed into tiles of about ``tile_size``, which bounds the
    work per row even for an owner with every item. Each owner's rows are aggregated into one item
    set per tile, and owners with identical sets are counted together. Pairs are then generated once
    per distinct set, rather than per sale or per owner, and pre-aggregated before the shuffle.
    """
    n_tiles = max(1, ceil(n_items / tile_size))
    baskets = owner_items.groupBy(
        "owner", F.pmod(F.xxhash64("item"), n_tiles).alias("tile")
    ).agg(F.sort_array(F.collect_set("item")).alias("items"))
    pairs = (
        baskets.filter("size(items) > 1")
        .groupBy("items")
        .count()
        .selectExpr("count", "items", "posexplode(items) AS (place, a)")
        .selectExpr("count", "a", "explode(slice(items, place + 2, size(items))) AS b")
    )
    if n_tiles > 1:
        pairs = pairs.unionByName(
            baskets.join(baskets.toDF("owner", "other_tile", "other_items"), "owner")
            .filter("tile < other_tile")
            .groupBy("items", "other_items")
            .count()
            .selectExpr("count", "other_items", "explode(items) AS x")
            .selectExpr("count", "x", "explode(other_items) AS y")
            .selectExpr("count", "least(x, y) AS a", "greatest(x, y) AS b")
        )
    return pairs.groupBy("a", "b").agg(F.sum("count").alias("n_both"))
