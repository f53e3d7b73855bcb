"""CLI with one subcommand per job, for ``python -m tillbook`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.listings import sales_listing
from tillbook.operators.search import find_sales
from tillbook.plans import end_to_end, exports, importing, loading, maintenance
from tillbook.queries import analytics, changes, checks, predictions, reports, streams
from tillbook.queries import loading as loading_queries
from tillbook.schema import REQUEST_KINDS
from tillbook.session import build_session
from tillbook.sources.flat_files import HEADER, FileFormat
from tillbook.sources.snapshots import Snapshot
from tillbook.sources.tables import read_requests, read_table

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` package, keyed by name."""
    return {
        name: function
        for module in (
            reports,
            loading_queries,
            checks,
            changes,
            analytics,
            streams,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_delivery(spark: SparkSession, source: str) -> DataFrame:
    snapshot = Snapshot(spark, source)
    if "staging" in snapshot:
        return snapshot.read("staging")
    return read_table(spark, source, "staged_invoices")


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the invoice files that haven't been imported yet."""
    file_format = FileFormat(args.header, args.date_pattern)
    importing.import_folder(spark, args.files, args.store, form=file_format)


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a data folder's star schema in place, without copying it."""
    loading.register_star(spark, args.data, args.store)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the star schema with a full load from a delivery."""
    loading.load_star(_read_delivery(spark, args.delivery), args.store, lay_out=True)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a delivery into the star schema, replacing invoices that already exist."""
    loading.merge_delivery(None, _read_delivery(spark, args.delivery), args.store)


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the change requests in a data folder to the star schema."""
    requests = read_requests(spark, args.data, *args.kinds)
    maintenance.apply_requests(
        None, requests, args.store, batch=args.batch, all_or_nothing=args.all_or_nothing
    )


def _apply_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Atomically commit or roll back each mixed batch in a data folder."""
    batch_requests = read_table(spark, args.data, "batch_requests")
    maintenance.apply_mixed_batches(None, batch_requests, args.store, batch=args.batch)


def _cleanse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a copy of the star schema without the sales that fail an audit."""
    loading.cleanse_star(Snapshot(spark, args.store).star(), args.output)


def _unload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the star schema as invoice files and print the output folder."""
    exported = exports.export_invoice_files(
        Snapshot(spark, args.store).star(), args.output
    )
    print(*exported.folders("invoice_files"))


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the changes made after a savepoint."""
    maintenance.roll_back(spark, args.store, args.savepoint)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact tables fragmented by repeated changes."""
    loading.compact(spark, args.store)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the pipeline from invoice files to the twelve reports, resuming any unfinished run."""
    file_format = FileFormat(args.header, args.date_pattern)
    end_to_end.run_pipeline_from_files(spark, args.files, args.store, file_format)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the twelve reports as fixed-width text."""
    star = Snapshot(spark, args.store).star()
    exports.export_reports(star, args.output, extra_digits=args.extra_digits)


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a listing of the sales that match a single filter condition."""
    sales = Snapshot(spark, args.store).read("sales")
    matches = find_sales(sales, args.column, args.comparison, args.value)
    exports.export_listing(sales_listing(matches, args.figures_right), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a predefined query as Parquet."""
    discover_queries()[args.name](spark, args.data).write.parquet(args.output)


_ARGUMENTS = {
    "files": {"help": "folder of comma-separated invoice files"},
    "data": {"help": "data folder of Parquet tables"},
    "delivery": {"help": "store that files were imported into, or data folder"},
    "store": {"help": "folder in which tables are published"},
    "output": {"help": "new folder for the result"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "column": {"help": "a column of the fact"},
    "comparison": {"help": "=, !=, <>, ^=, <, <=, > or >="},
    "value": {"help": "text, a number, or a date like 05-AUG-2022"},
    "savepoint": {"type": int, "help": "the last seq to keep"},
    "--header": {
        "default": HEADER,
        "help": "the files' header line, if not the standard one",
    },
    "--date-pattern": {
        "help": "Spark pattern of the files' dates, if not like 05-AUG-2022"
    },
    "--batch": {
        "required": True,
        "help": "name under which these requests are applied only once",
    },
    "--kinds": {"nargs": "+", "choices": REQUEST_KINDS, "default": REQUEST_KINDS},
    "--all-or-nothing": {
        "action": "store_true",
        "help": "change nothing if any request fails",
    },
    "--figures-right": {"action": "store_true", "help": "right-align the figures"},
    "--extra-digits": {"type": int, "default": 0, "help": "widen the number masks"},
}
_COMMANDS = {
    "import": (_import, "files", "store", "--header", "--date-pattern"),
    "adopt": (_adopt, "data", "store"),
    "load": (_load, "delivery", "store"),
    "merge": (_merge, "delivery", "store"),
    "apply": (_apply, "data", "store", "--batch", "--kinds", "--all-or-nothing"),
    "apply-batches": (_apply_batches, "data", "store", "--batch"),
    "cleanse": (_cleanse, "store", "output"),
    "unload": (_unload, "store", "output"),
    "rollback": (_rollback, "store", "savepoint"),
    "compact": (_compact, "store"),
    "run": (_run, "files", "store", "--header", "--date-pattern"),
    "export": (_export, "store", "output", "--extra-digits"),
    "search": (
        _search,
        "store",
        "column",
        "comparison",
        "value",
        "output",
        "--figures-right",
    ),
    "query": (_query, "name", "data", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail sales jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except (ValueError, loading.BadKeys) as error:
        parser.exit(1, f"tillbook: {error}\n")
