"""Check that skew-aware primitives match their naive equivalents and balance partitions."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import ceil
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.tables import assert_same_rows, physical_plan, collect_tuples
from tillbook.distributed import groups, membership
from tillbook.distributed.claims import find_losing_contenders
from tillbook.distributed.components import connected_components
from tillbook.distributed.cooccurrence import count_cooccurrences
from tillbook.distributed.joins import (
    find_hot_keys,
    is_small,
    null_safe_join,
    skew_aware_join,
)
from tillbook.distributed.ordering import (
    exact_quantiles,
    number_rows,
    with_running_columns,
)
from tillbook.session import settings
from tillbook.sources.scratch import materialize

N_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: half have key 0, a sixth have a null key and the rest span many keys."""
    df = spark.range(0, N_ROWS, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 != 0 THEN id % 101 END AS key",
        "if(id % 400 < 390, NULL, id) AS rare",
        "id * 7919 % 500 AS value",
    )
    return materialize(df, "test")


@pytest.fixture
def fixed_partitions(spark, tiny_tasks):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_partition_share(df):
    return (
        max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())
        / N_ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join(spark, skewed, fixed_partitions, how):
    lookup_df = spark.range(120).selectExpr(
        "nullif(id % 60, 7) AS key", "id AS payload"
    )
    assert_same_rows(
        skew_aware_join(skewed, lookup_df, "key", how),
        skewed.join(lookup_df, "key", how),
    )
    null_safe_df = skew_aware_join(skewed, lookup_df, "key", how, null_is_key=True)
    assert_same_rows(null_safe_df, null_safe_join(skewed, lookup_df, ["key"], how))


def test_hot_keys_are_spread_across_partitions(spark, skewed, fixed_partitions):
    lookup_df = spark.range(101).toDF("key")
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert largest_partition_share(skew_aware_join(skewed, lookup_df, "key")) < 0.3


def test_detects_hot_key_in_highly_compressed_data(spark):
    single_key_df = materialize(
        spark.range(200_000).selectExpr("'same' AS key"), "test"
    )
    assert (
        is_small(single_key_df, share=0.01)
        and len(find_hot_keys(single_key_df, ["key"])) == 1
    )


def test_only_small_tables_are_broadcast(spark, skewed):
    assert "Broadcast" in physical_plan(
        skew_aware_join(skewed, spark.range(10**3).toDF("key"), "key")
    )
    assert "Broadcast" not in physical_plan(
        skew_aware_join(skewed, spark.range(10**9).toDF("key"), "key")
    )


def test_bloom_filter_membership_matches_exact_join(spark, skewed, monkeypatch):
    # An undersized Bloom filter yields many false positives that only the exact join can remove.
    monkeypatch.setattr(membership, "_FILTER_WORDS", 8)
    keys_df = materialize(skewed.filter("id < 300").select("key", "value"), "test")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        for filter_fn, how in (
            (membership.keep_matching, "semi"),
            (membership.drop_matching, "anti"),
        ):
            assert "bit_or" in physical_plan(filter_fn(skewed, keys_df))
            assert_same_rows(
                filter_fn(skewed, keys_df),
                null_safe_join(skewed, keys_df, keys_df.columns, how),
            )
        annotations_df = keys_df.withColumn("note", F.lit(1))
        annotated_df = membership.annotate_matching(
            skewed, annotations_df, keys_df.columns
        )
        assert_same_rows(
            annotated_df,
            null_safe_join(skewed, annotations_df, keys_df.columns, "left"),
        )


@pytest.mark.parametrize("full_filter_bytes", [0, 2**28], ids=["exact", "filter"])
def test_flagging_preserves_rows_without_false_negatives(
    skewed, monkeypatch, full_filter_bytes
):
    monkeypatch.setattr(membership, "_FULL_FILTER_BYTES", full_filter_bytes)
    subset_df = skewed.filter("id < 300").select("key", "value")
    keys_df = materialize(subset_df.union(subset_df), "test")
    flagged_df = membership.flag_candidate_matches(skewed, keys_df, "suspect")
    assert ("bit_or" in physical_plan(flagged_df)) == bool(full_filter_bytes)
    assert_same_rows(flagged_df.drop("suspect"), skewed)
    unflagged_df = flagged_df.filter("NOT suspect")
    assert (
        not unflagged_df.isEmpty()
        and null_safe_join(unflagged_df, keys_df, keys_df.columns, "semi").isEmpty()
    )


def test_running_columns_match_window_functions(skewed, fixed_partitions):
    assert_same_rows(
        groups.split_hot_keys(skewed, ["key"]).hot,
        skewed.filter("key = 0 OR key IS NULL"),
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*", F.sum("value").over(window), F.last("rare", True).over(preceding_window)
    )
    result_df = with_running_columns(
        skewed,
        ["key"],
        ["id"],
        totals={"total": F.col("value")},
        previous={"last": F.col("rare")},
    )
    assert_same_rows(result_df, expected_df)


def test_group_totals_and_variants(skewed, fixed_partitions):
    window = Window.partitionBy("key")
    totals_df = groups.with_group_totals(skewed, ["key"], {"first": F.min("id")})
    assert_same_rows(totals_df, skewed.select("*", F.min("id").over(window)))
    distinct_df = skewed.groupBy("key", "value").count()
    variants_df = groups.count_variants(skewed.select("key", "value"), ["key"])
    assert_same_rows(variants_df, distinct_df.select("*", F.count("*").over(window)))


def test_row_numbers_span_partitions(skewed, fixed_partitions):
    numbered_df = number_rows(
        skewed.select("value", "id"), [F.desc("value"), "id"], "number"
    )
    sorted_rows = sorted(
        collect_tuples(skewed.select("value", "id")), key=lambda row: (-row[0], row[1])
    )
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )


def test_exact_quantiles(skewed, tiny_tasks):
    values_by_key = dict(
        collect_tuples(skewed.groupBy("key").agg(F.sort_array(F.collect_list("value"))))
    )
    expected = {
        key: [v[ceil(j * len(v) / 5) - 1] for j in range(1, 5)]
        for key, v in values_by_key.items()
    }
    assert (
        dict(collect_tuples(exact_quantiles(skewed, ["key"], "value", 5))) == expected
    )


def test_connected_components_of_path_star_and_pair_graphs(spark, tiny_tasks):
    edges = [(f"path {n}", f"path {n + 1}") for n in range(500)]
    edges += [("star 0", f"star {n}") for n in range(200)]
    edges += [(f"pair{n} a", f"pair{n} b") for n in range(100)] * 2 + [
        ("loop 0", "loop 0")
    ]
    labels = collect_tuples(
        connected_components(spark.createDataFrame(edges, "a string, b string"))
    )
    assert len(labels) == len(dict(labels)) == 501 + 200 + 200
    assert all(node.split()[0] == label.split()[0] for node, label in labels)
    assert len({label for _, label in labels}) == 102


def test_key_conflicts_with_hot_keys_and_long_chains(spark, tiny_tasks):
    rng = Random(0)
    requested_keys = [
        {f"{chain} {n}", f"{chain} {n + 1}"} for n in range(60) for chain in "abcd"
    ]
    requested_keys += [
        {rng.choice(["hot", f"x{n}"]), f"y{rng.randrange(80)}"} for n in range(200)
    ]
    # Key sets too large for one slice: the first conflicts on its last key and the second succeeds.
    large_key_set = {f"many {n}" for n in range(150)}
    requested_keys += [
        {"d 60", "z"},
        large_key_set | {"z"},
        large_key_set,
        {"many 0"},
        {"many 99"},
    ]
    claimed_keys, rejected = set(), []
    for seq, keys in enumerate(requested_keys):
        if claimed_keys & keys:
            rejected.append((seq,))
        else:
            claimed_keys |= keys
    claims = [(seq, key) for seq, keys in enumerate(requested_keys) for key in keys]
    assert_same_rows(
        find_losing_contenders(
            spark.createDataFrame(claims, "turn bigint, key string")
        ),
        rejected,
    )


@pytest.mark.parametrize("tile_items", [256, 4])
def test_cooccurrence_counts(spark, tile_items):
    rng = Random(0)
    baskets = [range(20)] + [
        sorted(rng.sample(range(20), rng.randint(1, 4))) for _ in range(200)
    ]
    owner_items = [
        (owner, item) for owner, items in enumerate(baskets) for item in items
    ] * 2
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    pairs_df = count_cooccurrences(
        spark.createDataFrame(owner_items, "owner int, item int"), 20, tile_items
    )
    assert_same_rows(pairs_df, [(*pair, count) for pair, count in expected.items()])
