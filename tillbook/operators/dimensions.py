"""Build and extend dimension tables, and map between dimension names and surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import null_safe_join, skew_aware_join
from tillbook.distributed.ordering import number_rows
from tillbook.schema import DIMENSIONS, SALE_COLUMNS, STAGED_COLUMNS, Dimension, Star
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize


def _distinct_names(staged: DataFrame, dimension: Dimension) -> DataFrame:
    return staged.select(
        F.col(dimension.staged_column).alias(dimension.name_column)
    ).distinct()


def _number_names(names: DataFrame, dimension: Dimension) -> DataFrame:
    return number_rows(names, [F.asc_nulls_last(dimension.name_column)], "number")


def _assign_surrogate_keys(
    numbered_names: DataFrame, dimension: Dimension, after: int = 0
) -> DataFrame:
    surrogate_key = (F.col("number") + after).cast("string")
    return numbered_names.select(
        surrogate_key.alias(dimension.id_column), dimension.name_column
    )


def build_dimension(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Assign sequential IDs from ``'1'`` to the distinct names, sorted with nulls last."""
    return _assign_surrogate_keys(
        _number_names(_distinct_names(staged, dimension), dimension), dimension
    )


def extend_sequential_dimension(
    members: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append new names, including null, to a dimension with sequential IDs ``'1'`` to n."""
    new_names = null_safe_join(
        _distinct_names(staged, dimension),
        members,
        [dimension.name_column],
        "left_anti",
    )
    new_members = _assign_surrogate_keys(
        _number_names(new_names, dimension), dimension, after=members.count()
    )
    return members.unionByName(new_members)


def _distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a row per distinct value of each column, with the other columns null, in one scan."""
    values = df.groupingSets([[column] for column in columns], *columns).count()
    return materialize(values.select(*columns), "values")


def extend_dimensions(star: Star, staged: DataFrame) -> dict[Dimension, DataFrame]:
    """Extend both dimensions, scanning the staged data once and the fact table at most once."""
    names = _distinct_values(staged, [d.staged_column for d in DIMENSIONS])
    scan_fact = cache(
        lambda: _distinct_values(star.sales, [d.id_column for d in DIMENSIONS])
    )
    lock = Lock()

    def get_fact_ids() -> DataFrame:
        with lock:
            return scan_fact()

    tasks = [
        partial(extend_dimension, star, names, d, get_fact_ids) for d in DIMENSIONS
    ]
    return dict(zip(DIMENSIONS, run_concurrently(staged.sparkSession, tasks)))


def extend_dimension(
    star: Star,
    staged: DataFrame,
    dimension: Dimension,
    fact_ids: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Append new non-null names to any dimension, assigning the lowest unused numeric IDs.

    IDs found only in the fact table count as used, so orphaned sales never join to a new member.
    If provided, ``fact_ids`` is called on demand to get those IDs instead of scanning the table.
    """
    members = star.members(dimension)
    id_column = dimension.id_column
    new_names = (
        _distinct_names(staged, dimension)
        .dropna()
        .join(members, dimension.name_column, "left_anti")
    )
    new_names = _number_names(new_names, dimension)
    n_new_names = new_names.count()
    if not n_new_names:
        return members
    referenced_ids = (
        fact_ids() if fact_ids else _distinct_values(star.sales, [id_column])
    )
    used_ids = members.select(id_column).union(referenced_ids.select(id_column))
    candidate_ids = members.sparkSession.range(1, used_ids.count() + n_new_names + 1)
    unused_ids = candidate_ids.withColumn(id_column, F.expr("string(id)")).join(
        used_ids, id_column, "left_anti"
    )
    new_members = new_names.join(number_rows(unused_ids, ["id"], "number"), "number")
    return members.unionByName(new_members.select(*members.columns))


def with_dimension_ids(
    staged: DataFrame,
    dimension_tables: Mapping[Dimension, DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Look up both dimension IDs by name and add them to staged rows. Null names never match."""
    for dimension, table in dimension_tables.items():
        lookup = table.withColumnRenamed(dimension.name_column, dimension.staged_column)
        staged = skew_aware_join(staged, lookup, dimension.staged_column, how)
    return staged


def to_fact(
    staged: DataFrame, dimension_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Convert staged rows to fact rows, dropping unmatched names. Nothing else is validated."""
    return with_dimension_ids(staged, dimension_tables).select(*SALE_COLUMNS)


def to_flat(star: Star) -> DataFrame:
    """Denormalize the fact table, replacing IDs with names. Orphaned IDs get a null name."""
    sales = star.sales
    extra_columns = [name for name in sales.columns if name not in SALE_COLUMNS]
    for dimension in DIMENSIONS:
        members = star.members(dimension)
        lookup = members.withColumnRenamed(
            dimension.name_column, dimension.staged_column
        )
        sales = skew_aware_join(sales, lookup, dimension.id_column)
    return sales.select(*STAGED_COLUMNS, *extra_columns)
