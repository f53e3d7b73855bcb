"""Versioned snapshots that publish changes to multiple Parquet tables atomically.

Jobs write to new folders under ``<root>/data`` and then commit a manifest,
``<root>/versions/<n>.json``, which lists each table's folders. Readers use the latest version.
Nothing is ever overwritten or deleted, so a failed job leaves only unreferenced folders. A root
supports one writer at a time; a second writer that started from the same version fails to publish.

Compaction limits fragmentation: small folders are merged, and patches are compacted into the base
table once they reach a fraction of its size. Per-batch cost therefore doesn't grow with the number
of earlier batches.
"""

from __future__ import annotations

import dataclasses
import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_all
from tillbook.distributed.membership import drop_matching, keep_matching
from tillbook.schema import SALE_COLUMNS, Star
from tillbook.session import run_concurrently
from tillbook.sources.filesystem import FileSystem

TOMBSTONE_COLUMN = "_removed"
MAX_PIECES = 8
FOLDING_SHARE = 0.25

# Folders of at least this size don't benefit from compaction.
_TARGET_FOLDER_BYTES = 2**30
_log = logging.getLogger(__name__)

Rewrite = Callable[[DataFrame], object]


@dataclass(frozen=True)
class _Table:
    """Table metadata: base ``folders`` and ordered ``patches`` that each hold one row per key."""

    columns: dict[str, str]
    folders: list[str]
    partition_by: str | None = None
    patches: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    keep_highest: list[str] = field(default_factory=list)
    totals: dict[str, str] = field(default_factory=dict)


def apply_patch(
    rows: DataFrame, patch: DataFrame, keys: Sequence[str], *, screen: bool = True
) -> DataFrame:
    """Upsert ``patch`` into ``rows``, deleting keys whose ``TOMBSTONE_COLUMN`` is true."""
    return drop_matching(rows, patch.select(*keys), screen=screen).unionByName(
        _drop_tombstones(patch)
    )


def _drop_tombstones(patch: DataFrame) -> DataFrame:
    if TOMBSTONE_COLUMN not in patch.columns:
        return patch
    return patch.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)


class Snapshot:
    """The tables under ``root`` as of a given version, by default the latest. Version 0 is empty.

    ``marks`` holds metadata that jobs commit with their tables, such as the batches they applied.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self.version = self._latest_version() if version is None else version
        manifest = {"tables": {}, "marks": {}}
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._version_path(self.version))
            )
        self._tables = {
            name: _Table(**table) for name, table in manifest["tables"].items()
        }
        self.marks: dict[str, Any] = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(
                f"version {self.version} of {self.root} has no table {name!r}"
            )
        table = self._tables[name]
        base_df = self._scan(table, table.folders)
        if not table.patches:
            return base_df
        patches = self._patches(table, table.patches)
        patched_keys = union_all(patches).select(*table.keys)
        if table.keep_highest or table.totals:
            patches.insert(0, keep_matching(base_df, patched_keys))
        return drop_matching(base_df, patched_keys).unionByName(
            _drop_tombstones(_merge_patches(patches, table))
        )

    def pieces(self, name: str) -> list[DataFrame]:
        """Return one DataFrame per folder, oldest first, or a single one for a patched table."""
        table = self._tables[name]
        if table.patches or len(table.folders) < 2:
            return [self.read(name)]
        return [self._scan(table, [folder]) for folder in table.folders]

    def star(self) -> Star:
        sales = self.read("sales").select(*SALE_COLUMNS)
        return Star(sales, self.read("category"), self.read("payment"))

    def columns(self, name: str) -> list[str]:
        return list(self._tables[name].columns)

    def rows_written(self, name: str) -> int:
        """Count the rows scanned to read the table, including those superseded by patches."""
        table = self._tables[name]
        scans = [self._scan(table, table.folders), *self._patches(table, table.patches)]
        return union_all(scans).count()

    def fragmented(self) -> list[str]:
        """List the tables that have been appended to or patched since their last full rewrite."""
        return [
            name for name, t in self._tables.items() if len(t.folders) > 1 or t.patches
        ]

    def folders(self, *names: str) -> set[str]:
        """Return the named tables' folders, or by default all folders that cleanup must retain."""
        tables = [self._tables[name] for name in names or self._tables]
        return {
            self._path(folder)
            for table in tables
            for folder in table.folders + table.patches
        }

    def _path(self, folder: str) -> str:
        """Resolve a folder. Managed paths are relative so the root can move; links are absolute."""
        return f"{self.root}/{folder}" if folder.startswith("data/") else folder

    def _scan(self, table: _Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in table.columns.items())
        paths = [self._path(folder) for folder in folders]
        # Spark's partition discovery supports only one base path per read.
        path_groups = [[path] for path in paths] if table.partition_by else [paths]
        scans = (
            self.spark.read.schema(schema).parquet(*group) for group in path_groups
        )
        return union_all(scans).selectExpr(*table.columns)

    def _patches(self, table: _Table, folders: Sequence[str]) -> list[DataFrame]:
        patch_table = _Table({**table.columns, TOMBSTONE_COLUMN: "boolean"}, [])
        return [self._scan(patch_table, [folder]) for folder in folders]

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so there is no need to list every manifest.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _merge_patches(patches: Sequence[DataFrame], table: _Table) -> DataFrame:
    """Merge an ordered sequence of patches into one row per key."""
    if len(patches) == 1:
        return patches[0]
    combined_df = union_all(
        patch.withColumn("_place", F.lit(i)) for i, patch in enumerate(patches)
    )
    grouped = combined_df.groupBy(*table.keys)
    if table.totals:
        agg_exprs = [
            F.expr(f"{agg_fn}({name}) AS {name}")
            for name, agg_fn in table.totals.items()
        ]
        return grouped.agg(*agg_exprs)
    sort_key = F.struct(*map(F.expr, table.keep_highest), "_place")
    top_row = F.max_by(F.struct(*table.columns, TOMBSTONE_COLUMN), sort_key)
    return grouped.agg(top_row.alias("row")).select("row.*")


class Draft(Snapshot):
    """The uncommitted next version of ``root``.

    A draft reads its own writes; other readers see them only after ``publish``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        """Start a draft from the latest version."""
        super().__init__(spark, root)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Create or replace the table with ``rows`` and return a scan of the written data."""
        folder = self._write(name, rows, partition_by, **options)
        self._tables[name] = _Table(dict(rows.dtypes), [folder], partition_by)
        return self.read(name)

    def link(self, name: str, path: str, columns: Mapping[str, str]) -> None:
        """Register external Parquet data as the table without copying it. It must be immutable."""
        self._tables[name] = _Table(
            dict(columns), [FileSystem(self.spark, path).full_name(path)]
        )

    def new_folder(self, name: str) -> str:
        """Allocate a path for non-Parquet files that replace the previous ones on publish."""
        self._tables[name] = _Table({}, [f"data/{name}-{uuid4().hex}"])
        return self.folders(name).pop()

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        rewrite: Rewrite | None = None,
    ) -> None:
        """Append ``rows``, whose keys (if any) must be new. Uses ``upsert`` for a patched table."""
        table = self._tables.get(name, _Table(dict(rows.dtypes), [], partition_by))
        if table.patches:
            # A patch may hold a tombstone for one of these keys, so apply the new rows after it.
            self.upsert(name, rows, table.keys, rewrite=rewrite)
        else:
            self._add(name, table, [self._write_piece(name, table, rows)])

    def append_split(
        self, rows: DataFrame, destination: Column, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``destination``, in a single pass.

        ``tables`` maps each table name to its columns. Returns the appended rows by table.
        """
        folder = self._write("split", rows.withColumn("part", destination), "part")
        dtypes, appended_by_table = dict(rows.dtypes), {}
        for name, columns in tables.items():
            partition_folder = f"{folder}/part={name}"
            new_folders = (
                [partition_folder]
                if self._files.exists(f"{self.root}/{partition_folder}")
                else []
            )
            new_table = _Table({column: dtypes[column] for column in columns}, [])
            self._add(name, self._tables.get(name, new_table), new_folders)
            appended_by_table[name] = self._scan(new_table, new_folders)
        return appended_by_table

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        keep_highest: Sequence[str] = (),
        totals: Mapping[str, str] | None = None,
        rewrite: Rewrite | None = None,
    ) -> None:
        """Upsert one row per key by writing a patch. A true ``TOMBSTONE_COLUMN`` deletes the key.

        Keeps the latest row per key, or the one ranked highest by the ``keep_highest`` expressions.
        With ``totals``, rows are instead aggregated by key using each column's named SQL function.
        Patches are merged on read until compacted into the base table, by ``rewrite`` if given.
        """
        if name not in self:
            self.replace(name, _drop_tombstones(rows))
            return
        previous_table = self._tables[name]
        self._tables[name] = table = dataclasses.replace(
            previous_table,
            patches=[*previous_table.patches, self._write(name, rows)],
            keys=list(keys),
            keep_highest=list(keep_highest),
            totals=dict(totals or {}),
        )
        if len(table.patches) == 1:
            return
        patch_sizes = self._sizes(table.patches)
        if sum(patch_sizes) >= FOLDING_SHARE * sum(self._sizes(table.folders)):
            (rewrite or partial(self.rewrite, name))(self.read(name))
        elif len(patch_sizes) > MAX_PIECES:
            start = _find_compaction_start(patch_sizes)
            retained = table.patches[:start]
            to_compact = table.patches[start:]
            merged_folder = self._write(
                name, _merge_patches(self._patches(table, to_compact), table)
            )
            self._tables[name] = dataclasses.replace(
                table, patches=[*retained, merged_folder]
            )

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Replace an existing table's data with ``rows``, preserving its partitioning."""
        table = self._tables[name]
        folder = self._write_piece(name, table, rows)
        self._tables[name] = _Table(table.columns, [folder], table.partition_by)

    def absorb(self, name: str, source_name: str) -> None:
        """Prepend the folders of ``source_name`` to ``name`` and drop the source table.

        No data is copied. Neither table may have patches.
        """
        table = self._tables[name]
        source_folders = self._tables.pop(source_name).folders
        self._tables[name] = dataclasses.replace(
            table, folders=[*source_folders, *table.folders]
        )

    def forget(self, *names: str) -> None:
        """Drop tables from the next version. Earlier versions keep them."""
        for name in names:
            self._tables.pop(name, None)

    def publish(self, marks: Mapping[str, object] | None = None) -> Snapshot:
        """Atomically commit all pending writes and ``marks`` as a new version."""
        manifest = {
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "marks": {**self.marks, **(marks or {})},
        }
        self._files.create_text(
            self._version_path(self.version + 1), json.dumps(manifest, indent=1)
        )
        _log.info("published version %d of %s", self.version + 1, self.root)
        return Snapshot(self.spark, self.root, self.version + 1)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: object,
    ) -> str:
        folder = f"data/{name}-{uuid4().hex}"
        rows.write.save(
            f"{self.root}/{folder}", "parquet", partitionBy=partition_by, **options
        )
        return folder

    def _write_piece(self, name: str, table: _Table, rows: DataFrame) -> str:
        output_df = (
            rows.hint("rebalance", table.partition_by) if table.partition_by else rows
        )
        return self._write(name, output_df, table.partition_by)

    def _add(self, name: str, table: _Table, new_folders: list[str]) -> None:
        folders = [*table.folders, *new_folders]
        recent_folders = folders[-MAX_PIECES - 1 :]
        if (
            len(recent_folders) > MAX_PIECES
            and max(sizes := self._sizes(recent_folders)) < _TARGET_FOLDER_BYTES
        ):
            to_compact = recent_folders[_find_compaction_start(sizes) :]
            folders[-len(to_compact) :] = [
                self._write_piece(name, table, self._scan(table, to_compact))
            ]
        self._tables[name] = dataclasses.replace(table, folders=folders)

    def _sizes(self, folders: Sequence[str]) -> list[int]:
        return [self._files.size(self._path(folder)) for folder in folders]


def publish_table(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Create or replace a single table, publish it, and return a scan of the written data."""
    draft = Draft(rows.sparkSession, root)
    draft.replace(name, rows)
    return draft.publish().read(name)


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first folder to compact.

    Select the newest two, then add older ones while each is no larger than the selection's total.
    """
    start = len(sizes) - 2
    while start and sizes[start - 1] <= sum(sizes[start:]):
        start -= 1
    return start
