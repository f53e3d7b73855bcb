"""The two jobs that run everything: files to reports, and a whole session with its transcript."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_all
from tillbook.distributed.ordering import number_rows
from tillbook.operators.listings import report_listing, search_results_listing
from tillbook.operators.reports import REPORTS, SORTED_REPORTS, to_common_schema
from tillbook.plans.importing import report_hidden_files, restage_lines
from tillbook.plans.loading import load_star, stage_star
from tillbook.plans.maintenance import apply_requests
from tillbook.schema import REQUEST_KINDS, Requests, Star
from tillbook.session import run_concurrently
from tillbook.sources.flat_files import (
    STANDARD_FORMAT,
    FileFormat,
    list_files,
    read_lines,
)
from tillbook.sources.scratch import materialize, temporary_scratch
from tillbook.sources.snapshots import Draft, Snapshot

_TRANSCRIPT_SECTIONS = ("load", "request", "search", "report")


class StageFailed(Exception):
    """A stage failed and published nothing. The stages before it stay done."""

    def __init__(self, stage: str) -> None:
        super().__init__(
            f"stage {stage!r} failed; run the job again to continue from there"
        )
        self.stage = stage


def run_pipeline_from_files(
    spark: SparkSession, folder: str, output: str, form: FileFormat = STANDARD_FORMAT
) -> Snapshot:
    """Import the files in ``folder``, build the star and publish the twelve reports.

    A second run continues after the last finished stage, or starts over if the files have changed.
    """
    report_hidden_files(spark, folder, output)
    listing = "count(*) || ' files, digest ' || bit_xor(xxhash64(file_name, n_bytes, modified_at))"
    source = list_files(spark, folder).selectExpr(listing).first()[0] or "no files"
    lines = read_lines(spark, folder)
    return run_pipeline_from_lines(
        lines, output, form, source=f"{source}, read as {form}"
    )


def run_pipeline_from_lines(
    lines: DataFrame, output: str, form: FileFormat = STANDARD_FORMAT, *, source: str
) -> Snapshot:
    """Run the stages that ``output`` doesn't record as done for the input named ``source``."""
    spark = lines.sparkSession
    stages: dict[str, Callable[[Draft], None]] = {
        "import": lambda draft: restage_lines(draft, lines, form),
        "star": lambda draft: stage_star(draft, draft.read("staging"), lay_out=True),
        "reports": stage_reports,
    }
    for place, (name, stage) in enumerate(stages.items(), start=1):
        draft = Draft(spark, output)
        if draft.marks.get("source") == source and draft.marks["stages done"] >= place:
            continue
        try:
            with temporary_scratch(spark):
                stage(draft)
        except Exception as error:
            raise StageFailed(name) from error
        draft.publish({"source": source, "stages done": place})
    return Snapshot(spark, output)


def stage_reports(draft: Draft) -> None:
    """Write each report on the draft's star as a table under the report's name."""
    star = draft.star()

    def write(report: Callable[[Star], DataFrame]) -> None:
        draft.replace(report.__name__, report(star))

    run_concurrently(
        draft.spark, [partial(write, report) for report in REPORTS.values()]
    )


def read_reports(snapshot: Snapshot) -> DataFrame:
    """All twelve published reports as one table."""
    return union_all(
        to_common_schema(n, snapshot.read(report.__name__))
        for n, report in REPORTS.items()
    )


def run_session(
    staged: DataFrame, requests: Requests, searches: DataFrame, output: str
) -> Snapshot:
    """Load a new star, apply the requests, then run the searches and reports on the result.

    Everything that an operator would see is published as the table ``transcript``. Its rows are
    numbered by ``entry_no`` and hold a ``section``; an ``item``, which is the request's ``seq`` or
    the number of the search or report; and ``text``, which for a log message has several lines.
    """
    loaded = load_star(staged, output)
    apply_requests(None, requests, output, batch="session")
    draft = Draft(staged.sparkSession, output)
    # Thirteen scans follow, so the changes are folded into the fact once.
    draft.replace("sales", draft.read("sales"))
    with temporary_scratch(draft.spark):
        draft.replace("transcript", _build_transcript(loaded, draft, searches))
    return draft.publish()


def _build_transcript(
    loaded: Snapshot, changed: Snapshot, searches: DataFrame
) -> DataFrame:
    star = changed.star()
    parts = run_concurrently(
        changed.spark,
        [
            lambda: _load_entries(loaded),
            lambda: _request_entries(changed),
            lambda: _search_entries(star, searches),
            *[partial(_report_entries, star, number) for number in REPORTS],
        ],
    )
    section_order = F.find_in_set("section", F.lit(",".join(_TRANSCRIPT_SECTIONS)))
    numbered = number_rows(
        union_all(parts), [section_order, "item", "place", "text"], "entry_no"
    )
    return numbered.select("entry_no", "section", "item", "text")


def _entries(
    rows: DataFrame, section: str, item: str, place: str, text: Column
) -> DataFrame:
    return rows.select(
        F.lit(section).alias("section"),
        F.expr(f"bigint({item}) AS item"),
        F.expr(f"bigint({place}) AS place"),
        text.alias("text"),
    )


def _load_entries(loaded: Snapshot) -> DataFrame:
    counts = [
        table.selectExpr(f"'Loaded ' || count(*) || ' rows into {name}.' AS text")
        for name, table in loaded.star().tables().items()
    ]
    set_aside = F.expr(
        "'Set aside ' || sum(copies) || ' rows: ' || fate || '.' AS text"
    )
    counts.append(loaded.read("set_aside").groupBy("fate").agg(set_aside))
    return materialize(
        _entries(union_all(counts), "load", "NULL", "0", F.col("text")), "entries"
    )


def _request_entries(changed: Snapshot) -> DataFrame:
    done = changed.read("change_log").selectExpr(
        "kind", "seq", r"message || '\n' || confirmation AS text"
    )
    refused = changed.read("rejects").selectExpr(
        "kind",
        "seq",
        "concat_ws(' ', 'Error', error_code) || ': ' || error_message AS text",
    )
    step = f"find_in_set(kind, '{','.join(REQUEST_KINDS)}')"
    return _entries(done.union(refused), "request", "seq", step, F.col("text"))


def _search_entries(star: Star, searches: DataFrame) -> DataFrame:
    header, answers = search_results_listing(star.sales, searches)
    entries = partial(_entries, section="search", item="search_id")
    titles = entries(searches, place="0", text=F.lit(header))
    return titles.union(entries(answers, place="1", text=F.col("line")))


def _report_entries(star: Star, number: int) -> DataFrame:
    header, lines = report_listing(star, number)
    entries = partial(_entries, section="report", item=str(number))
    place = "monotonically_increasing_id()" if number in SORTED_REPORTS else "0"
    title = entries(
        lines.sparkSession.range(0, 1, 1, 1), place="-1", text=F.lit(header)
    )
    return materialize(
        title.union(entries(lines, place=place, text=F.col("line"))), "entries"
    )
