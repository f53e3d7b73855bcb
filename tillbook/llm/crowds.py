"""Candidate pruning for hot MinHash buckets of documents that overlap but aren't near-duplicates.

Shared boilerplate, such as a footer or licence, puts many documents in the same buckets, where
pairwise comparison is quadratic. Most can be pruned by counting instead: a document's overlap with
one in another component is limited to the shingles that occur in multiple components. With too few
of those, it cannot form a new edge. This bound always holds, so pruning never loses an edge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import list_array, map_texts
from tillbook.llm.documents import ROW_KEY, NarrowTable, with_texts
from tillbook.llm.minhash import LshConfig, shingle_hashes
from tillbook.llm.words import offsets
from tillbook.sources.scratch import materialize


def prune_hot_buckets(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, config: LshConfig
) -> DataFrame:
    """Keep the members that could still match one from another ``component`` in their bucket.

    Returns ``bucket``, ``band``, ``node``, ``weight``, a new ``hub`` and its ``reach`` (the total
    weight of its buckets). The hub is the remaining member with the fewest shingles: if a shared
    passage makes a document match any other member, it also matches the hub.
    """
    numerator, denominator = config.threshold.as_integer_ratio()
    hot_nodes = members.select("node", "component").distinct()
    hot_nodes = materialize(
        hot_nodes.join(nodes.select("node", "n_shingles", *ROW_KEY), "node"), "crowd"
    )
    overlaps = _overlap_upper_bounds(with_texts(hot_nodes, docs), config.shingle_words)
    candidates = members.join(
        overlaps.filter(f"{denominator} * overlap >= {numerator} * n_shingles"), "node"
    )
    candidates = materialize(candidates, "hopeful")

    smallest_member = F.expr(
        "min(struct(n_shingles AS hub_shingles, node AS hub)) AS smallest"
    )
    buckets = candidates.groupBy("bucket").agg(
        smallest_member, F.sum("weight").alias("total")
    )
    hub_weight = F.sum("total").over(Window.partitionBy("smallest.hub")).alias("reach")
    hubs = NarrowTable(buckets.select("bucket", "smallest.*", hub_weight), "hubs")
    return (
        hubs.join_to(candidates, "bucket", "inner")
        .filter(
            f"{denominator} * overlap >= {numerator} * (n_shingles + hub_shingles - overlap)"
        )
        .select("bucket", "band", "node", "weight", "hub", "reach")
    )


def _overlap_upper_bounds(hot_nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``node``, ``n_shingles`` and ``overlap``, its count of cross-component shingles."""

    def extract_shingles(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = list(shingle_hashes(texts, shingle_words))
        return [
            list_array(
                offsets(list(map(len, shingle_sets))),
                np.concatenate(shingle_sets).view(np.int64),
            )
        ]

    passthrough_cols = ["node", "component", "n_shingles"]
    shingles_df = materialize(
        map_texts(
            hot_nodes, passthrough_cols, extract_shingles, "shingles array<bigint>"
        ),
        "shingles",
    )
    exploded_df = shingles_df.select(
        *passthrough_cols, F.explode("shingles").alias("shingle")
    )
    flagged_df = exploded_df.groupBy("shingle").agg(
        F.expr("min(component) != max(component) AS is_common")
    )
    common_shingles = NarrowTable(
        flagged_df.filter("is_common").select("shingle"), "common-shingles"
    )
    by_node = common_shingles.join_to(exploded_df, "shingle", "left_semi").groupBy(
        "node", "n_shingles"
    )
    return by_node.agg(F.count("*").alias("overlap"))
