"""Near-duplicate detection: banded MinHash, sequential Bayesian pruning and exact verification.

Only the connected components are needed, so pairs that are already connected are not compared:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each bucket's members are compared with its hub, the most central member. This connects a
   near-duplicate cluster of any size with a few comparisons per document.
3. Hot buckets, which have many members outside their hub's component (outsiders), are pruned by
   shingle counts (see ``crowds``), unless comparing them directly is cheaper. Their remaining
   members are compared with a second hub.
4. The remaining outsiders are compared with every member of their bucket. This covers every
   candidate pair that could still merge two components.

All rounds run in tiles of bounded size. Each tile is filtered by signature first, and texts are
fetched only for the remaining candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.components import connected_components
from tillbook.llm.batches import map_texts
from tillbook.llm.crowds import prune_hot_buckets
from tillbook.llm.documents import (
    ROW_KEY,
    NarrowTable,
    semi_join_documents,
    row_key_columns,
    with_texts,
    anti_join_documents,
)
from tillbook.llm.minhash import (
    SKETCH_SCHEMA,
    CANDIDATE_COLUMNS,
    LshConfig,
    verify_tile_candidates,
    build_lsh_config,
    find_tile_candidates,
    compute_sketches,
)
from tillbook.sources.scratch import materialize

# A document's weight is its shingle count plus this overhead, which also bounds the rows per tile.
_ROW_WEIGHT = 400
# A bucket is replicated once per block of outsiders. With more blocks than this, it is hot.
_LARGE_BUCKET_BLOCKS = 4


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    miss_probability: float = 1e-5,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A document's shingle set holds its
    distinct sequences of ``shingle_words`` words, or one shingle of all its words if it has fewer.
    Two documents share an edge if the Jaccard similarity of their sets is at least ``threshold``.
    ``component_id`` is the smallest ID in the connected component, and that document is kept.

    Every edge is verified on the full sets. A pair exactly at the threshold is missed with
    probability at most ``miss_probability``, and more similar pairs far less often. A task holds
    two blocks of about ``block_shingles`` at a time; this setting does not affect the result.

    A text that is null or has no words has an empty set, matches nothing and is kept. A row with a
    null ID also matches nothing and is kept, with a null ``component_id``. Rows that share an ID
    are evaluated on their own texts, and duplicate rows get the same result. Other columns are
    ignored.
    """
    config = build_lsh_config(shingle_words, threshold, miss_probability)
    sketches = map_texts(
        docs,
        row_key_columns(),
        lambda texts: compute_sketches(texts, config),
        SKETCH_SCHEMA,
    )
    sketches = materialize(sketches, "sketches")
    nodes = _deduplicate_shingle_sets(sketches)

    def update_components(current: NarrowTable, tiles: DataFrame) -> NarrowTable:
        candidates = _find_candidates(tiles, nodes, config)
        if candidates.isEmpty():
            return current
        return _compute_components(
            _verify_candidates(candidates, docs, config).union(current.rows)
        )

    members = _find_shared_buckets(nodes, block_shingles)
    hub_candidates = _find_candidates(
        _build_hub_tiles(members, block_shingles), nodes, config
    )
    components = _compute_components(_verify_candidates(hub_candidates, docs, config))
    placed = _place(members.filter("node != hub"), components)
    grids = _compute_block_grids(placed, block_shingles)
    is_hot = F.col("rows") > _LARGE_BUCKET_BLOCKS
    if _should_prune(grids.rows.filter(is_hot), nodes, block_shingles):
        unresolved = grids.join_to(placed, "bucket", "inner")
        hot_members = prune_hot_buckets(unresolved.filter(is_hot), nodes, docs, config)
        components = update_components(
            components, _build_hub_tiles(hot_members, block_shingles)
        )
        reassigned = _assign_blocks_by_heaviest_component(
            hot_members.filter("node != hub"), components
        )
        other_members = unresolved.filter(~is_hot).select(reassigned.columns)
        placed = materialize(other_members.union(reassigned), "members")
        grids = _compute_block_grids(placed, block_shingles)
    components = update_components(components, _outsider_tiles(placed, grids))

    labelled = _assign_component_ids(nodes, components).join_to(sketches, "set_digest")
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    Kept rows with the same ID and text are deduplicated to one arbitrary row.
    """
    row_counts = find_near_duplicates(docs, **options).groupBy(*ROW_KEY, "kept").count()
    duplicate_keys = materialize(row_counts.filter("NOT kept OR count > 1"), "surplus")
    unique_docs = anti_join_documents(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(docs, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set.

    Each node holds its document count (``copies``) and the sketch of its first document.
    """
    first = F.min(F.struct(*ROW_KEY, "n_shingles", "buckets", "signature")).alias(
        "first"
    )
    by_set = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "set_digest"
    )
    sets = by_set.agg(first, F.count("*").alias("copies"))
    node = F.monotonically_increasing_id().alias("node")
    return materialize(sets.select(node, "set_digest", "copies", "first.*"), "nodes")


def _find_shared_buckets(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Find the buckets with at least two members and select a hub for each.

    Returns ``bucket``, ``band``, ``node``, ``weight``, ``hub`` and the hub's ``reach``. A node's
    reach is the total weight of its buckets. The hub is the member with the highest reach,
    typically the original that the others were copied from.
    """
    weight = F.least(F.col("n_shingles") + _ROW_WEIGHT, F.lit(block_shingles)).alias(
        "weight"
    )
    members = nodes.select(
        "node", weight, F.posexplode("buckets").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.sum("weight").alias("total"), F.count("*").alias("n")
    )
    buckets = NarrowTable(buckets.filter("n > 1").drop("n"), "buckets")
    reach = F.sum("total").over(Window.partitionBy("node"))
    shared = buckets.join_to(members, "bucket", "inner").withColumn("reach", reach)
    shared = materialize(shared.drop("total"), "members")
    hubs = shared.groupBy("bucket").agg(
        F.expr("max(struct(reach, node AS hub)) AS best")
    )
    hubs = NarrowTable(hubs.select("bucket", "best.*"), "hubs")
    return hubs.join_to(shared.drop("reach"), "bucket", "inner")


def _build_hub_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that each compare a hub with one block of its buckets' members.

    The hub's ``reach`` bounds the members' total weight, so it determines the number of blocks.
    """
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("reach") / block_shingles))
    non_hubs = members.filter("node != hub").withColumn(
        "tile", F.xxhash64("hub", block)
    )
    unpivot_expr = "stack(2, hub, true, node, false) AS (node, is_probe)"
    tiles = non_hubs.selectExpr("tile", unpivot_expr).distinct()
    return tiles.selectExpr("*", "node AS component", "0 AS band", "false AS mutual")


def _place(members: DataFrame, components: NarrowTable) -> DataFrame:
    """Add each member's ``component``, and set ``mutual`` if it is outside its hub's component."""
    members = components.join_to(members, "hub", names=["hub", "of_hub"])
    return components.join_to(members, "node").selectExpr(
        "bucket",
        "band",
        "node",
        "weight",
        "coalesce(component, node) AS component",
        "coalesce(component != of_hub, true) AS mutual",
    )


def _assign_blocks_by_heaviest_component(
    members: DataFrame, components: NarrowTable
) -> DataFrame:
    """Like ``_place``, but set ``mutual`` for members outside the bucket's heaviest component."""
    placed = _place(members, components)
    weights = placed.groupBy("bucket", "component").agg(F.sum("weight").alias("share"))
    heaviest = weights.groupBy("bucket").agg(
        F.expr("max(struct(share, component)).component AS core")
    )
    joined = NarrowTable(heaviest, "cores").join_to(placed, "bucket", "inner")
    return joined.withColumn("mutual", F.expr("component != core")).drop("core")


def _build_probe_sides(placed: DataFrame) -> DataFrame:
    """Emit a target row for every member, plus a probe row for every outsider."""
    return placed.selectExpr(
        "*", "explode(if(mutual, array(true, false), array(false))) is_probe"
    )


def _compute_block_grids(placed: DataFrame, block_shingles: int) -> NarrowTable:
    """Compute the block grid size (``rows``, ``columns``) of each multi-component bucket."""
    by_bucket = _build_probe_sides(placed).groupBy("bucket")
    grids = by_bucket.agg(
        F.expr(f"ceil(sum(weight) FILTER (WHERE is_probe) / {block_shingles}) AS rows"),
        F.expr(
            f"ceil(sum(weight) FILTER (WHERE NOT is_probe) / {block_shingles}) AS columns"
        ),
        F.expr("min(component) != max(component) AS is_divided"),
    )
    return NarrowTable(grids.filter("is_divided").drop("is_divided"), "grids")


def _should_prune(grids: DataFrame, nodes: DataFrame, block_shingles: int) -> bool:
    """Return whether the tiles (two blocks each) cost more than pruning (two corpus scans)."""
    (n_tiles,) = grids.selectExpr("sum(rows * columns)").first()
    corpus_weight = nodes.selectExpr(f"sum(n_shingles + {_ROW_WEIGHT})")
    return n_tiles is not None and n_tiles * block_shingles > corpus_weight.first()[0]


def _outsider_tiles(placed: DataFrame, grids: NarrowTable) -> DataFrame:
    """Build tiles that each compare a block of a bucket's outsiders with a block of its members."""
    block_expr = "pmod(xxhash64(node), if(is_probe, rows, columns))"
    other_block_expr = "explode(sequence(0, if(is_probe, columns, rows) - 1)) AS facing"
    tile_expr = f"xxhash64(bucket, if(is_probe, {block_expr}, facing), if(is_probe, facing, {block_expr})) AS tile"
    replicated = grids.join_to(
        _build_probe_sides(placed), "bucket", "inner"
    ).selectExpr("*", other_block_expr)
    return replicated.selectExpr(
        tile_expr, "node", "is_probe", "component", "band", "mutual"
    )


def _find_candidates(
    tiles: DataFrame, nodes: DataFrame, config: LshConfig
) -> DataFrame:
    """Prune tiles by signature, keeping the probes that have ``partners`` and those partners."""
    with_sketches = tiles.join(nodes.drop("set_digest", "copies"), "node")
    fields = [
        f"{name} {dtype}"
        for name, dtype in with_sketches.select(CANDIDATE_COLUMNS).dtypes
    ]
    schema = ", ".join([*fields, "partners array<bigint>"])
    candidates = with_sketches.groupBy("tile").applyInArrow(
        lambda tile: find_tile_candidates(tile, config), schema
    )
    return materialize(candidates, "survivors")


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, config: LshConfig
) -> DataFrame:
    """Return the edges ``(a, b)`` confirmed by exact Jaccard similarity."""
    tiles = with_texts(candidates, docs).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: verify_tile_candidates(tile, config), "a bigint, b bigint"
    )


def _compute_components(edges: DataFrame) -> NarrowTable:
    return NarrowTable(connected_components(edges, many_repeats=False), "components")


def _assign_component_ids(nodes: DataFrame, components: NarrowTable) -> NarrowTable:
    """Map each ``set_digest`` with a duplicate or an edge to its component's minimum ``doc_id``."""
    labelled = components.join_to(
        nodes.select("node", "set_digest", "copies", "doc_id"), "node"
    )
    by_component = labelled.filter("component IS NOT NULL").groupBy("component")
    min_ids = NarrowTable(
        by_component.agg(F.min("doc_id").alias("name")), "component-names"
    )
    with_ids = min_ids.join_to(
        labelled.filter("copies > 1 OR component IS NOT NULL"), "component"
    )
    by_digest = with_ids.select(
        "set_digest", F.coalesce("name", "doc_id").alias("component_id")
    )
    return NarrowTable(by_digest, "set-names")
