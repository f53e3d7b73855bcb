"""Export fixed-width listings and re-importable invoice files as UTF-8 text.

A listing consists of ``header.txt`` and a ``lines`` folder of part files. Reading the parts in name
order preserves a sorted listing's order. Existing listings are never overwritten, and the header is
written last, so it also serves as a completion marker.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_all
from tillbook.operators.dimensions import to_flat
from tillbook.operators.listings import Listing, report_listing, search_results_listing
from tillbook.operators.reports import REPORTS
from tillbook.schema import STAGED_COLUMNS, Star
from tillbook.session import run_concurrently, settings
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.flat_files import (
    parse_lines,
    read_lines,
    unwritable_reason,
    write_files,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.snapshots import Draft, Snapshot

# Keeping one writer open per search avoids a per-task sort, which would spill to disk.
# A task that sees more searches than this limit falls back to sorting its remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "256"}


def export_listing(listing: Listing, folder: str) -> DataFrame:
    """Write a listing to a new folder and return the lines read back from it."""
    spark = listing.lines.sparkSession
    listing.lines.write.text(f"{folder}/lines")
    FileSystem(spark, folder).create_text(f"{folder}/header.txt", listing.header + "\n")
    return spark.read.text(f"{folder}/lines").toDF("line")


def export_reports(
    star: Star,
    folder: str,
    report_numbers: Iterable[int] = tuple(REPORTS),
    extra_digits: int = 0,
) -> DataFrame:
    """Write each report to ``<folder>/<name>`` and read it back as ``(report, line)`` rows."""

    def export_report(number: int) -> DataFrame:
        listing = report_listing(star, number, extra_digits)
        lines = export_listing(listing, f"{folder}/{REPORTS[number].__name__}")
        return lines.select(F.lit(number).alias("report"), "line")

    return union_all(
        run_concurrently(
            star.sales.sparkSession, [partial(export_report, n) for n in report_numbers]
        )
    )


def export_searches(sales: DataFrame, searches: DataFrame, folder: str) -> DataFrame:
    """Write and return the rows of ``search_results_listing``, with numbers right-aligned.

    Lines go to ``<folder>/lines/search_id=<id>``; headers use the same layout under ``headers``.
    """
    header, results = search_results_listing(sales, searches, figures_right=True)
    # The results can be many times larger than the fact table, so use stronger compression.
    results = materialize(results, "answers", compression="zstd")
    with settings(sales.sparkSession, _CONCURRENT_WRITERS_CONF):
        results.drop("invoice_id").write.partitionBy("search_id").text(
            f"{folder}/lines"
        )
    headers = searches.select("search_id", F.lit(header).alias("line"))
    headers.write.partitionBy("search_id").text(f"{folder}/headers")
    return results


def export_invoice_files(star: Star, output: str) -> Snapshot:
    """Publish the fact table to the ``invoice_files`` folder, with IDs resolved to names.

    Invoices that would not round-trip through the import are written in full to the ``unexported``
    table with a ``reason``. Both outputs replace those of any previous export under ``output``.
    """
    draft = Draft(star.sales.sparkSession, output)
    flat = to_flat(star).withColumn("reason", unwritable_reason())
    write_tasks = [
        lambda: write_files(
            flat.filter("reason IS NULL"), draft.new_folder("invoice_files")
        ),
        lambda: draft.replace("unexported", flat.filter("reason IS NOT NULL")),
    ]
    run_concurrently(draft.spark, write_tasks)
    return draft.publish()


def read_invoice_files(snapshot: Snapshot) -> DataFrame:
    """Read the exported invoices using the import parser."""
    (folder,) = snapshot.folders("invoice_files")
    parsed = parse_lines(read_lines(snapshot.spark, folder))
    return parsed.filter("NOT skipped").select(*STAGED_COLUMNS)
