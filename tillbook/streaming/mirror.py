"""Mirror the fact table in the streaming state store so each batch looks up only its own invoices.

A batch that modifies the fact table also writes a numbered changelog entry to a directory read by
the same stream. The next batch feeds that entry into a stateful aggregation, which keeps the latest
row per invoice and emits the rows that the batch requests.

The first entry is a full snapshot of the fact table, as is the first entry after another job (such
as a rollback) publishes to the store. A batch falls back to the fact table whenever the state is
missing the latest entry, so the mirror is only an optimization and never affects results.

Passing a row through the state store is far more expensive than scanning it. The mirror is
therefore not initialized while batches are large relative to the fact table, since the scan is then
a small share of each batch's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_all
from tillbook.schema import SALE_COLUMNS, SALE_FIELDS, Star, typed_schema
from tillbook.session import get_max_task_rows
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.snapshots import TOMBSTONE_COLUMN, Draft, Snapshot, apply_patch
from tillbook.streaming.runtime import Sink, read_inbox, write_once

# Tracks the entry numbers of the latest full snapshot (``whole``) and the latest entry (``last``),
# and the store ``version`` whose fact table those entries reproduce.
_MIRROR_METADATA_KEY = "mirror"
# A null sale is a tombstone. Each entry has a sentinel row with a null ID to confirm its ingestion.
_ENTRY_SCHEMA = (
    f"entry bigint, invoice_id string, sale struct<{typed_schema(SALE_FIELDS)}>"
)
# Break-even point: scanning up to this many sales per request costs no more than a state lookup.
_SCANNED_PER_REQUEST = 50


def should_use_mirror(draft: Draft, star: Star, requests: DataFrame) -> bool:
    """Return whether the mirror is already active, is cheap to build, or avoids a costly scan."""
    if _MIRROR_METADATA_KEY in draft.marks:
        return True
    n_sales = draft.rows_written("sales") if "sales" in draft else star.sales.count()
    return (
        n_sales <= get_max_task_rows(draft.spark)
        or n_sales > _SCANNED_PER_REQUEST * requests.count()
    )


def can_serve_lookups(spark: SparkSession, sink: Sink) -> bool:
    """Return whether a run starting now can benefit from ``look_up_sales``.

    Without a trigger interval, a run sees only the entries written before it started.
    """
    snapshot = Snapshot(spark, sink.root)
    return (
        bool(sink.interval)
        or snapshot.marks.get(_MIRROR_METADATA_KEY, {}).get("version")
        == snapshot.version
    )


def look_up_sales(invoice_ids: DataFrame, root: str) -> DataFrame:
    """Stream the latest ``entry`` and ``sale`` for the IDs in each row's ``invoice_ids``."""
    spark = invoice_ids.sparkSession
    changelog_path = f"{root}/mirror"
    FileSystem(spark, root).make_folder(changelog_path)
    keys_df = invoice_ids.selectExpr(
        "explode(concat(invoice_ids, array(NULL))) AS invoice_id"
    )
    by_invoice = union_all(
        [read_inbox(spark, changelog_path, _ENTRY_SCHEMA), keys_df]
    ).groupBy("invoice_id")
    latest_df = by_invoice.agg(
        F.max("entry").alias("entry"),
        F.max_by("sale", "entry").alias("sale"),
        F.expr("any(entry IS NULL) AS was_asked"),
    )
    return latest_df.filter("was_asked AND entry IS NOT NULL").select("entry", "sale")


def resolve_star_from_lookup(draft: Draft, lookup_df: DataFrame | None) -> Star | None:
    """Return the draft's star restricted to the ``look_up_sales`` results, if they are up to date.

    Every batch must call this, because it carries the mirror metadata forward to the version being
    published. Pass ``None`` if the batch performed no lookup.
    """
    metadata = draft.marks.pop(_MIRROR_METADATA_KEY, None)
    if metadata is None or metadata["version"] != draft.version:
        return None
    draft.marks[_MIRROR_METADATA_KEY] = {**metadata, "version": draft.version + 1}
    if (
        lookup_df is None
        or lookup_df.agg(F.max("entry")).first()[0] != metadata["last"]
    ):
        return None
    sales = lookup_df.filter(
        f"entry >= {metadata['whole']} AND sale IS NOT NULL"
    ).select("sale.*")
    return Star(sales, draft.read("category"), draft.read("payment"))


def append_changelog_entry(draft: Draft, star: Star, patch: DataFrame) -> None:
    """Append the draft's fact table patch to the changelog, or seed it with a full snapshot."""
    entry_id = draft.version + 1
    metadata = draft.marks.get(_MIRROR_METADATA_KEY)
    sale = F.struct(*SALE_COLUMNS)
    if metadata:
        rows = patch.select(
            "invoice_id", F.when(~F.col(TOMBSTONE_COLUMN), sale).alias("sale")
        )
    else:
        metadata = {"whole": entry_id}
        rows = apply_patch(star.sales, patch, ["invoice_id"]).select(
            "invoice_id", sale.alias("sale")
        )
    sentinel_df = draft.spark.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS invoice_id"
    )
    rows = union_all([rows.filter("invoice_id IS NOT NULL"), sentinel_df])
    entry_df = rows.selectExpr(f"{entry_id}L AS entry", "*")
    write_once(entry_df, f"{draft.root}/mirror/{entry_id}", unfinished_in=draft.root)
    draft.marks[_MIRROR_METADATA_KEY] = {
        **metadata,
        "last": entry_id,
        "version": entry_id,
    }
