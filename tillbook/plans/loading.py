"""Load, merge and publish the star schema tables ``sales``, ``category`` and ``payment``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import estimated_bytes, skew_aware_join, union_all
from tillbook.distributed.membership import flag_candidate_matches, keep_matching
from tillbook.operators.audits import KEPT, assign_audit_outcomes
from tillbook.operators.deliveries import LOADED, assign_load_outcomes
from tillbook.operators.dimensions import (
    build_dimension,
    extend_dimensions,
    to_fact,
    with_dimension_ids,
)
from tillbook.operators.integrity import count_bad_keys, primary_key_violations
from tillbook.schema import DIMENSIONS, SALE_COLUMNS, STAGED_COLUMNS, Dimension, Star
from tillbook.session import run_concurrently, settings
from tillbook.sources.layout import MONTH_COLUMN, month_partition, write_laid_out
from tillbook.sources.scratch import temporary_scratch
from tillbook.sources.snapshots import Draft, Rewrite, Snapshot, apply_patch
from tillbook.sources.tables import STAR_TABLES, read_star, table_path

# Snapshot metadata keys (``marks``): the applied batches, the last logged change, a stream's last
# processed request, and the last logged ``seq`` before a merge.
BATCHES = "batches"
LAST_CHANGE = "last change"
LAST_CALL = "last call"
MERGED_AFTER = "merged after"

# Tables that record request outcomes. Each has a ``first_seq`` column.
HISTORY_TABLES = (
    "change_log",
    "rejects",
    "insert_batches",
    "batch_invoices",
    "mixed_batches",
)


class BadKeys(Exception):
    """Raised when null, duplicate or orphaned keys prevent publishing a star schema."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        super().__init__(f"rows with bad keys: {dict(counts)}")
        self.counts = dict(counts)


@dataclass(frozen=True)
class PublishAttempt:
    """The written candidate, its key violation counts, and the live snapshot after the attempt."""

    candidate: Star
    bad_keys: dict[str, int]
    live: Snapshot

    @property
    def published(self) -> bool:
        return not self.bad_keys

    def summary(self) -> DataFrame:
        """Count candidate rows, primary key violations and live rows for each table."""

        def count_rows(name: str, candidate_df: DataFrame) -> DataFrame:
            rows = candidate_df.selectExpr("true AS offered")
            if name in self.live:
                rows = rows.union(self.live.read(name).selectExpr("false"))
            return rows.selectExpr(
                f"'{name}' AS table_name",
                "count_if(offered) AS candidate_rows",
                f"{self.bad_keys.get(name, 0)}L AS bad_key_rows",
                f"{self.published} AS published",
                "count_if(NOT offered) AS live_rows",
            )

        return union_all(
            count_rows(*table) for table in self.candidate.tables().items()
        )


def register_star(spark: SparkSession, data_dir: str, output: str) -> Snapshot:
    """Register the star schema in ``data_dir`` as the initial snapshot, without validating it.

    The tables are linked rather than copied, and no job ever writes to ``data_dir``.
    """
    draft = Draft(spark, output)
    _reset_history(draft)
    for name, table in read_star(spark, data_dir).tables().items():
        draft.link(name, table_path(data_dir, STAR_TABLES[name]), dict(table.dtypes))
    return draft.publish()


def validate_and_publish_star(candidate: Star, output: str) -> PublishAttempt:
    """Atomically replace all three live tables if the candidate passes key validation."""
    draft = Draft(candidate.sales.sparkSession, output)
    _reset_history(draft)
    draft.replace_all(candidate.tables())
    violation_counts = count_bad_keys(draft.star())
    if not violation_counts:
        draft.publish()
    return PublishAttempt(draft.star(), violation_counts, Snapshot(draft.spark, output))


def validate_and_publish_delivery(
    staged: DataFrame, output: str
) -> tuple[PublishAttempt, PublishAttempt]:
    """Try to publish a delivery as is, then again without sales that have null or duplicate keys."""
    tasks = [partial(build_dimension, staged, dimension) for dimension in DIMENSIONS]
    with temporary_scratch(staged.sparkSession):
        dim_tables = run_concurrently(staged.sparkSession, tasks)
        first_attempt = validate_and_publish_star(
            Star(to_fact(staged, dict(zip(DIMENSIONS, dim_tables))), *dim_tables),
            output,
        )
    sales = first_attempt.candidate.sales.filter("invoice_id IS NOT NULL")
    duplicate_keys = primary_key_violations({"sales": sales.select("invoice_id")})
    valid_sales = skew_aware_join(
        sales,
        duplicate_keys.selectExpr("key_value AS invoice_id"),
        "invoice_id",
        "left_anti",
    )
    return first_attempt, validate_and_publish_star(
        replace(first_attempt.candidate, sales=valid_sales), output
    )


def stage_star(draft: Draft, staged: DataFrame, *, lay_out: bool = False) -> None:
    """Build a new star schema from a delivery in the draft, or raise ``BadKeys``.

    Rows that can't be loaded go to the ``set_aside`` table. Bulk loads skip value validation.
    """
    _reset_history(draft)

    def write_dimension(dimension: Dimension) -> DataFrame:
        return draft.replace(dimension.kind, build_dimension(staged, dimension))

    dim_tables = run_concurrently(
        draft.spark, [partial(write_dimension, d) for d in DIMENSIONS]
    )
    sales = _split_loadable_rows(
        draft, staged, dict(zip(DIMENSIONS, dim_tables)), into="sales"
    )
    if lay_out:
        write_laid_out(draft, sales)
    if violation_counts := count_bad_keys(draft.star()):
        raise BadKeys(violation_counts)


def load_star(staged: DataFrame, output: str, *, lay_out: bool = False) -> Snapshot:
    """Replace the star schema under ``output`` with one built from a delivery."""
    draft = Draft(staged.sparkSession, output)
    with temporary_scratch(draft.spark):
        stage_star(draft, staged, lay_out=lay_out)
    return draft.publish()


def merge_delivery(star: Star | None, staged: DataFrame, output: str) -> Snapshot:
    """Upsert a delivery's invoices into the star schema.

    ``star`` is the initial state if ``output`` has none. Existing IDs never change. The ``merged``
    table records which invoices this merge ``inserted`` or ``replaced``. All of them are in the
    last of the fact table's segments (``pieces``).
    """
    draft = Draft(staged.sparkSession, output)
    with temporary_scratch(draft.spark):
        _stage_merge(draft, current_star(draft, star), staged)
    if last_change := draft.marks.get(LAST_CHANGE):
        draft.marks[MERGED_AFTER] = last_change[0]
    return draft.publish()


def _stage_merge(draft: Draft, star: Star, staged: DataFrame) -> None:
    extended_dims = extend_dimensions(star, staged)

    def write_dimension(dimension: Dimension) -> DataFrame:
        dim_table = draft.replace(dimension.kind, extended_dims[dimension])
        min_id = F.min(dimension.id_column).alias(dimension.id_column)
        return dim_table.groupBy(dimension.name_column).agg(min_id)

    dim_tables = run_concurrently(
        draft.spark, [partial(write_dimension, d) for d in DIMENSIONS]
    )
    incoming_sales = _split_loadable_rows(
        draft, staged, dict(zip(DIMENSIONS, dim_tables)), into="delivered"
    )
    invoice_ids = incoming_sales.select("invoice_id")
    with narrowed_star(draft, star, invoice_ids) as base_star:
        matched_sales = keep_matching(
            base_star.sales, invoice_ids, screen=not base_star.narrowed
        )
        replaced = matched_sales.selectExpr("invoice_id", "'replaced' AS action")
        actions = invoice_ids.join(replaced, "invoice_id", "left")
        run_concurrently(
            draft.spark,
            [
                lambda: patch_sales(draft, base_star, incoming_sales),
                lambda: draft.replace("merged", actions.fillna({"action": "inserted"})),
            ],
        )


def cleanse_star(star: Star, output: str) -> Snapshot:
    """Publish the star schema without sales that fail an audit, or raise ``BadKeys``.

    Failing rows go to ``quarantined_sales`` in full, with their ``fate``. No values are corrected.
    """
    draft = Draft(star.sales.sparkSession, output)
    _reset_history(draft)
    draft.forget("sales")
    destination = F.when(F.col("fate") == KEPT, "sales").otherwise("quarantined_sales")
    columns_by_table = {
        "sales": SALE_COLUMNS,
        "quarantined_sales": [*SALE_COLUMNS, "fate"],
    }
    with temporary_scratch(draft.spark):
        draft.append_split(assign_audit_outcomes(star), destination, columns_by_table)
    draft.replace_all(
        {dimension.kind: star.members(dimension) for dimension in DIMENSIONS}
    )
    if violation_counts := count_bad_keys(draft.star()):
        raise BadKeys(violation_counts)
    return draft.publish()


def publish_sales_with_layout(sales: DataFrame, output: str) -> Snapshot:
    """Replace the fact table under ``output``, writing it in the lookup-optimized layout."""
    draft = Draft(sales.sparkSession, output)
    write_laid_out(draft, sales)
    return draft.publish()


def compact(spark: SparkSession, output: str) -> Snapshot:
    """Compact each fragmented table into one segment, reapplying the fact table's layout."""
    draft = Draft(spark, output)
    tables = {name: draft.read(name) for name in draft.fragmented()}
    if "sales" in tables:
        write_laid_out(draft, tables.pop("sales"))
    run_concurrently(
        spark, [partial(draft.rewrite, *table) for table in tables.items()]
    )
    return draft.publish()


def current_star(draft: Draft, initial: Star | None) -> Star:
    """Return the draft's star schema, falling back to ``initial`` for missing tables."""
    if initial is None:
        return draft.star()
    tables = initial.tables()
    for name, table in tables.items():
        if name in draft:
            tables[name] = draft.read(name).select(*table.columns)
    return Star(**tables)


@contextmanager
def narrowed_star(draft: Draft, star: Star, invoice_ids: DataFrame) -> Iterator[Star]:
    """Yield the star schema for a block that patches the fact table and only needs ``invoice_ids``.

    A fact table missing from the draft must be copied into it. The same scan splits out candidate
    matches, so the block processes only those, and its output becomes the table's last segment.
    The split is skipped when there are as many IDs as sales, since it would save no work.
    """
    stored_ids = star.sales.select("invoice_id")
    if "sales" in draft or estimated_bytes(invoice_ids) >= estimated_bytes(stored_ids):
        yield star
        return
    sales = flag_candidate_matches(star.sales, invoice_ids, "suspect")
    destination = F.when(F.col("suspect"), "mentioned").otherwise("untouched")
    columns_by_table = dict.fromkeys(("mentioned", "untouched"), star.sales.columns)
    # Allow more concurrent writers than tables so Spark doesn't sort each task's rows by table.
    with settings(
        draft.spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(len(columns_by_table) + 1)},
    ):
        candidate_sales = draft.append_split(sales, destination, columns_by_table)[
            "mentioned"
        ]
    yield replace(star, sales=candidate_sales, narrowed=True)
    draft.forget("mentioned")
    draft.absorb("sales", "untouched")


def append_sales(draft: Draft, star: Star, new_sales: DataFrame) -> None:
    """Append sales to the current fact table without a join. Their invoice IDs must be new."""
    if "sales" in draft:
        rows, rewrite = _apply_layout(draft, new_sales)
        draft.append("sales", rows, rewrite=rewrite)
    else:
        draft.replace("sales", star.sales.unionByName(new_sales))


def patch_sales(draft: Draft, star: Star, patch: DataFrame) -> None:
    """Apply a patch to the current fact table, preserving any lookup-optimized layout."""
    if "sales" in draft:
        rows, rewrite = _apply_layout(draft, patch)
        draft.upsert("sales", rows, ["invoice_id"], rewrite=rewrite)
    else:
        patched = apply_patch(
            star.sales, patch, ["invoice_id"], screen=not star.narrowed
        )
        draft.replace("sales", patched)


def _apply_layout(draft: Draft, sales: DataFrame) -> tuple[DataFrame, Rewrite | None]:
    """If the fact table is partitioned, return sales with the month column and a rewrite callback."""
    if MONTH_COLUMN not in draft.columns("sales"):
        return sales, None
    return sales.withColumn(
        MONTH_COLUMN, month_partition(F.col("invoice_date"))
    ), partial(write_laid_out, draft)


def _reset_history(draft: Draft) -> None:
    """Clear history tables and metadata, leaving no applied batches and nothing to roll back."""
    draft.forget(
        *HISTORY_TABLES, "set_aside", "delivered", "merged", "quarantined_sales"
    )
    for key in (BATCHES, LAST_CHANGE, LAST_CALL, MERGED_AFTER):
        draft.marks.pop(key, None)


def _split_loadable_rows(
    draft: Draft,
    staged: DataFrame,
    dim_tables: Mapping[Dimension, DataFrame],
    into: str,
) -> DataFrame:
    """Write loadable rows to the table named by ``into`` as fact rows, and the rest to ``set_aside``."""
    draft.forget(into, "set_aside")
    destination = F.when(F.col("fate") == LOADED, into).otherwise("set_aside")
    columns_by_table = {
        into: SALE_COLUMNS,
        "set_aside": [*STAGED_COLUMNS, "copies", "fate"],
    }
    rows = with_dimension_ids(assign_load_outcomes(staged), dim_tables, "left")
    return draft.append_split(rows, destination, columns_by_table)[into]
