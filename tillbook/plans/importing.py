"""Import invoice lines into the ``staging``, ``quarantine`` and ``skipped`` tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from hashlib import sha256
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.distributed.ordering import number_rows
from tillbook.functions.measures import amount_sum, money_or_zero
from tillbook.schema import STAGED_COLUMNS
from tillbook.sources.flat_files import (
    STANDARD_FORMAT,
    FileFormat,
    list_hidden_files,
    list_files,
    parse_lines,
    read_lines,
)
from tillbook.sources.scratch import materialize, temporary_scratch
from tillbook.sources.snapshots import Draft, Snapshot

MAX_FILES_PER_RUN = 10_000

_HIDDEN_FILES = "hidden files"
_log = logging.getLogger(__name__)


def stage_lines(
    draft: Draft, lines: DataFrame, form: FileFormat
) -> dict[str, DataFrame]:
    """Append each ``(file_name, line_text, ...)`` row to one of the three import tables.

    Lines are parsed and written once. Rejected lines keep their raw text and other input columns.
    """
    rejected_text = F.expr("if(reason IS NULL, NULL, line_text)")
    parsed = parse_lines(lines, form).withColumn("line_text", rejected_text)
    destination = F.expr(
        "if(skipped, 'skipped', if(reason IS NULL, 'staging', 'quarantine'))"
    )
    columns_by_table = {
        "staging": [*STAGED_COLUMNS, "file_name"],
        "quarantine": [*lines.columns, "reason", "column_name"],
        "skipped": ["file_name"],
    }
    return draft.append_split(parsed, destination, columns_by_table)


def restage_lines(draft: Draft, lines: DataFrame, form: FileFormat) -> None:
    """Drop previously imported data from the draft, then run ``stage_lines``."""
    draft.forget("staging", "quarantine", "skipped", "files")
    stage_lines(draft, lines, form)


def import_lines(
    lines: DataFrame, output: str, form: FileFormat = STANDARD_FORMAT
) -> Snapshot:
    """Import the lines in a single batch, replacing any previous import under ``output``."""
    draft = Draft(lines.sparkSession, output)
    restage_lines(draft, lines, form)
    return draft.publish()


def import_archive(
    lines: DataFrame,
    output: str,
    max_files: int = MAX_FILES_PER_RUN,
    form: FileFormat = STANDARD_FORMAT,
    max_runs: int | None = None,
) -> Snapshot:
    """Incrementally import new files from a table of lines, up to ``max_files`` per run.

    Lines are partitioned by run once, so the table is scanned twice regardless of the run count.
    If ``max_runs`` is reached, the job stops and leaves the remaining files for the next call.
    """

    def make_reader(file_runs: DataFrame) -> Callable[[int], DataFrame]:
        partitioned = materialize(
            skew_aware_join(lines, file_runs, "file_name", "inner"),
            "lines",
            partition_by="run",
        )
        return lambda run: partitioned.filter(F.col("run") == run).select(
            *lines.columns
        )

    return _import_in_runs(
        lines.select("file_name"), make_reader, output, max_files, form, max_runs
    )


def import_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    max_files: int = MAX_FILES_PER_RUN,
    form: FileFormat = STANDARD_FORMAT,
) -> Snapshot:
    """Incrementally import new files from a folder, without opening already imported files."""
    report_hidden_files(spark, folder, output)
    files = list_files(spark, folder)
    lines = read_lines(spark, folder)

    def make_reader(file_runs: DataFrame) -> Callable[[int], DataFrame]:
        def read_run(run: int) -> DataFrame:
            names = [
                row.file_name for row in file_runs.filter(F.col("run") == run).collect()
            ]
            return lines.filter(F.col("file_name").isin(names))

        return read_run

    return _import_in_runs(
        files.select("file_name"), make_reader, output, max_files, form, None
    )


def report_hidden_files(spark: SparkSession, folder: str, output: str) -> None:
    """Record hidden files in ``unread_files``; they can't be imported until they are renamed."""
    names = list_hidden_files(spark, folder)
    draft = Draft(spark, output)
    digest = sha256("\n".join(names).encode()).hexdigest() if names else None
    if names:
        _log.warning(
            "unread_files lists %d hidden files, such as %s", len(names), names[0]
        )
    if digest != draft.marks.get(_HIDDEN_FILES):
        rows = [(name, "HIDDEN_NAME") for name in names]
        unread = spark.createDataFrame(rows, "file_name string, reason string")
        draft.replace("unread_files", unread)
        draft.publish({_HIDDEN_FILES: digest})


def _import_in_runs(
    files: DataFrame,
    make_reader: Callable[[DataFrame], Callable[[int], DataFrame]],
    output: str,
    max_files: int,
    form: FileFormat,
    max_runs: int | None,
) -> Snapshot:
    """Assign each pending file a ``run`` and import each run with the reader from ``make_reader``.

    The ``files`` table tracks imported files. It is published atomically with their rows, so an
    interrupted job has either both loaded and recorded a file, or done neither.
    """
    spark = files.sparkSession
    latest = Snapshot(spark, output)
    pending = files.distinct()
    if "files" in latest:
        pending = pending.join(latest.read("files"), "file_name", "left_anti")
    with temporary_scratch(spark):
        numbered = number_rows(pending, ["file_name"], "place")
        # The first import runs even with no files, so that readers get empty tables.
        n_runs = max(ceil(numbered.count() / max_files), "files" not in latest)
        if n_runs:
            read_run = make_reader(
                numbered.selectExpr("file_name", f"(place - 1) DIV {max_files} AS run")
            )
            for run in range(n_runs)[:max_runs]:
                draft = Draft(spark, output)
                draft.append(
                    "files",
                    _summarise_imported_files(stage_lines(draft, read_run(run), form)),
                )
                latest = draft.publish()
    return latest


def _summarise_imported_files(tables: dict[str, DataFrame]) -> DataFrame:
    """Return line counts by outcome and the total loaded amount for each file."""
    outcome_dfs = [
        tables["skipped"].selectExpr("file_name", "'skipped' AS outcome"),
        tables["quarantine"].selectExpr("file_name", "'rejected' AS outcome"),
        tables["staging"].selectExpr(
            "file_name", "'loaded' AS outcome", "quantity", "price"
        ),
    ]
    return (
        union_all(outcome_dfs)
        .groupBy("file_name")
        .agg(
            F.count("outcome").alias("n_lines"),
            F.expr("count_if(outcome = 'skipped')").alias("n_skipped"),
            F.expr("count_if(outcome = 'loaded')").alias("n_loaded"),
            F.expr("count_if(outcome = 'rejected')").alias("n_rejected"),
            money_or_zero(amount_sum()).alias("loaded_amount"),
        )
    )
