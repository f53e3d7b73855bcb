"""Test atomic multi-table publishing and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.tables import assert_same_rows, collect_tuples
from tillbook.session import run_concurrently
from tillbook.sources import snapshots
from tillbook.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    temporary_scratch,
)
from tillbook.sources.snapshots import MAX_PIECES, TOMBSTONE_COLUMN, Draft, Snapshot


def test_writes_are_invisible_until_published(spark, store):
    for version in range(1, 6):
        draft = Draft(spark, store)
        draft.replace("replaced", spark.range(version))
        draft.append("appended", spark.range(1))
        assert Snapshot(spark, store).version == version - 1
        draft.publish({f"mark {version}": True})
    for version, snapshot in (
        (5, Snapshot(spark, store)),
        (2, Snapshot(spark, store, 2)),
    ):
        assert (
            snapshot.read("replaced").count()
            == snapshot.read("appended").count()
            == version
        )
        assert len(snapshot.marks) == version
        assert len(snapshot.folders()) == 1 + version


def test_conflicting_publish_of_same_version_fails(spark, store):
    first = Draft(spark, store)
    second = Draft(spark, store)
    first.replace("numbers", spark.range(1))
    second.replace("numbers", spark.range(2))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert Snapshot(spark, store).read("numbers").count() == 1


def test_missing_table_error_includes_table_name(spark, store):
    with pytest.raises(KeyError, match="no table 'sales'"):
        Snapshot(spark, store).star()


@pytest.fixture(params=[0.25, 99.0], ids=["folded in", "merged with each other"])
def few_patches(request, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_PIECES", 2)
    monkeypatch.setattr(snapshots, "FOLDING_SHARE", request.param)


def test_upsert_inserts_updates_and_deletes_rows(spark, store, few_patches):
    draft, expected = Draft(spark, store), {}
    for patch in (
        {"a": 1, "b": 1, None: 1},
        {"a": 0, "c": 2},
        {None: 3},
        {"b": 0, "c": 0},
        {"a": 5},
    ):
        rows = [(key, value, value == 0) for key, value in patch.items()]
        draft.upsert(
            "t",
            spark.createDataFrame(rows, f"k string, v int, {TOMBSTONE_COLUMN} boolean"),
            ["k"],
        )
        expected = {key: value for key, value in (expected | patch).items() if value}
        assert_same_rows(draft.read("t"), expected.items())


def test_upsert_keep_highest_retains_max_row_per_key(spark, store, few_patches):
    draft = Draft(spark, store)
    for rows in ([("a", 9), ("b", 1)], [("a", 2), ("b", 7)], [("b", 3)], [("c", 1)]):
        draft.upsert(
            "t",
            spark.createDataFrame(rows, "k string, v int"),
            ["k"],
            keep_highest=["v"],
        )
    assert dict(collect_tuples(draft.read("t"))) == {"a": 9, "b": 7, "c": 1}


def test_upsert_merges_partial_aggregates(spark, store, few_patches):
    draft = Draft(spark, store)
    for n in range(1, 6):
        df = spark.range(0, n, 1, 1).selectExpr(
            "nullif(id, 0) AS k", "1L AS n", f"{n} AS first"
        )
        draft.upsert("t", df, ["k"], totals={"n": "sum", "first": "min"})
    assert_same_rows(draft.read("t"), [(k or None, 5 - k, k + 1) for k in range(5)])


def test_compaction_bounds_directory_count_and_patch_size(spark, store):
    draft, n_rows = Draft(spark, store), 2_000

    def count_rows(folders):
        files = (file for folder in folders for file in Path(folder).glob("*.parquet"))
        return sum(pq.read_metadata(file).num_rows for file in files)

    for batch_number in range(1, 41):
        df = spark.range(0, n_rows, 1, 1).selectExpr(
            f"xxhash64(id, {batch_number}) AS k"
        )
        writes = [lambda: draft.append("log", df), lambda: draft.upsert("t", df, ["k"])]
        run_concurrently(spark, writes)
        assert (
            len(draft.folders("log")) <= MAX_PIECES
            and len(draft.folders("t")) <= MAX_PIECES + 1
        )
        *patch_row_counts, _ = sorted(
            count_rows([folder]) for folder in draft.folders("t")
        )
        assert sum(patch_row_counts) <= n_rows * max(1, batch_number / 4)
    for name in ("log", "t"):
        assert draft.read(name).distinct().count() == 40 * n_rows
        assert count_rows(Path(store, "data").glob(f"{name}-*")) <= 6 * 40 * n_rows


def test_temporary_scratch_removes_only_its_own_tables(spark):
    def write_scratch_table():
        return Path(urlparse(materialize(spark.range(1), "test").inputFiles()[0]).path)

    existing_path = write_scratch_table()
    with temporary_scratch(spark):
        temp_paths = run_concurrently(spark, [write_scratch_table, write_scratch_table])
        assert all(path.exists() for path in temp_paths)
    assert not any(path.exists() for path in temp_paths)
    assert existing_path.exists() and write_scratch_table().exists()


def test_scratch_path_requires_shared_directory_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(cluster_session, "test")
    cluster_session.conf[CHECKPOINT_SETTING] = "hdfs:///shared/"
    assert scratch_path(cluster_session, "test").startswith(
        "hdfs:///shared/tillbook-app/test-"
    )
