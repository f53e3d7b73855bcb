"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join
from tillbook.session import get_max_task_rows
from tillbook.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Node = str | int


def connected_components(edges: DataFrame, *, many_repeats: bool = True) -> DataFrame:
    """Return ``(node, component)`` labels for the undirected edges ``(a, b)``.

    Nodes are non-null strings or numbers, and a component's label is one of its nodes. Self-loops
    are ignored. Each iteration merges nodes into neighbours and shrinks the graph by a constant
    factor, regardless of its diameter. Once the edges fit in one task, union-find labels the rest.
    Set ``many_repeats=False`` to skip the initial edge deduplication and save a shuffle.
    """
    edges = _normalize_edges(edges, many_repeats)
    contractions: list[DataFrame] = []
    while edges.count() > get_max_task_rows(edges.sparkSession):
        contractions.append(_choose_parents(edges, seed=len(contractions)))
        for endpoint in "ab":
            parents = contractions[-1].withColumnRenamed("node", endpoint)
            edges = (
                skew_aware_join(edges, parents, endpoint, "inner")
                .drop(endpoint)
                .withColumnRenamed("parent", endpoint)
            )
        edges = _normalize_edges(edges)

    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.groupBy().applyInArrow(
        _label_remainder, f"node {node_type}, component {node_type}"
    )
    for parents in reversed(contractions):
        parent_labels = materialize(
            labels.withColumnRenamed("node", "parent"), "components"
        )
        labelled = skew_aware_join(parents, parent_labels, "parent")
        labels = labelled.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame, many_repeats: bool = True) -> DataFrame:
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct() if many_repeats else normalized, "edges")


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    min_hash_endpoint = F.expr(f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("parent")
    )
    min_hash_parent = F.expr(f"min_by(parent, xxhash64({seed}, parent))")
    return materialize(
        candidates.groupBy("node").agg(min_hash_parent.alias("parent")), "parents"
    )


def _label_remainder(edges: pa.Table) -> pa.Table:
    parents: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    nodes = list(parents)
    return pa.table({"node": nodes, "component": [find_root(node) for node in nodes]})
