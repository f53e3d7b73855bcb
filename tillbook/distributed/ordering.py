"""Running totals, row numbers and exact quantiles that scale to large or skewed groups.

A window function processes each group in a single task. To avoid that, large groups are range
partitioned into slices. The window runs within each slice, and one summary row per slice is used
to combine its results with those of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.distributed.groups import split_hot_keys
from tillbook.distributed.joins import skew_aware_join
from tillbook.session import get_shuffle_partitions, get_max_task_rows
from tillbook.sources.scratch import materialize

SLICE = "_slice"
_MAX_SLICE_FACTOR = 20
_ROW_BITS = 33


def slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of slices to use for ``n_rows`` rows.

    Slices target the per-task row limit, but grow once they would outnumber the shuffle partitions.
    """
    n_tasks = ceil(n_rows / get_max_task_rows(spark))
    return max(
        1,
        min(n_tasks, get_shuffle_partitions(spark)),
        ceil(n_tasks / _MAX_SLICE_FACTOR),
    )


def assign_range_slices(
    df: DataFrame, order_by: Sequence[str], n_slices: int
) -> DataFrame:
    """Range partition by ``order_by`` into similarly sized slices, numbered in column ``SLICE``.

    The result is materialized so that all downstream reads see the same slice boundaries.
    """
    partitioned = df.repartitionByRange(n_slices, *order_by)
    return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()), "slices")


def group_by_slice(sliced_df: DataFrame, n_slices: int) -> GroupedData:
    """Group by ``SLICE`` with one task per slice, avoiding hash partitioning collisions."""
    return sliced_df.repartitionById(n_slices, F.col(SLICE)).groupBy(SLICE)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, without a single-partition window."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id()),
        "numbering",
    )
    # The generated ID has the partition ID in its high bits and the row index in its low bits.
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_index = F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(F.expr(f"array({', '.join(map(str, offsets))})"), partition_id)
    return sorted_df.withColumn(output_col, offset + row_index)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "*",
        *[F.sum(value).over(cumulative).alias(name) for name, value in totals.items()],
        *[
            F.last(value, True).over(preceding).alias(name)
            for name, value in previous.items()
        ],
    )


def _scan_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    summaries = sliced_df.groupBy(*keys, SLICE).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()],
        *[
            F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias(name)
            for name, value in previous.items()
        ],
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *[F.sum(name).over(preceding).alias(name) for name in totals],
        *[F.last(name, True).over(preceding).alias(name) for name in previous],
    )
    carry_df = materialize(
        summaries.select(*keys, SLICE, carry.alias("_carry")), "carry"
    )
    partial_df = _scan(sliced_df, [*keys, SLICE], order_by, totals, previous)
    final_cols = {
        name: F.expr(f"coalesce({name} + _carry.{name}, {name})") for name in totals
    }
    final_cols |= {name: F.coalesce(name, f"_carry.{name}") for name in previous}
    joined = skew_aware_join(
        partial_df, carry_df, [*keys, SLICE], "inner", null_is_key=True
    )
    return joined.withColumns(final_cols).drop("_carry", SLICE)


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and previous values. ``order_by`` must be unique within each group.

    Each entry in ``totals`` sums a non-null expression up to and including the current row. Each
    entry in ``previous`` gives the last non-null value before it. Only hot keys incur the cost of
    slicing.
    """
    totals, previous = totals or {}, previous or {}
    cold_df, hot_df, n_hot_rows = split_hot_keys(df, keys)
    cold_result = _scan(cold_df, keys, order_by, totals, previous)
    if hot_df is None:
        return cold_result
    sliced_df = assign_range_slices(
        hot_df, [*keys, *order_by], slice_count(df.sparkSession, n_hot_rows)
    )
    return cold_result.unionByName(
        _scan_slices(sliced_df, keys, order_by, totals, previous)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, n_buckets: int
) -> DataFrame:
    """Return each group's ``cuts``, the boundaries between ``n_buckets`` equal-frequency buckets.

    For n sorted non-null values, cut j is the value at position ceil(j * n / n_buckets). Quantiles
    are computed from a histogram of distinct values to avoid sorting an entire group.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    counts = materialize(counts, "histogram")
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("_size"))
    ranked = with_running_columns(
        counts, keys, [value_col], totals={"_position": F.col("count")}
    )
    quantile_exprs = [
        F.expr(
            f"min({value_col}) FILTER (WHERE _position * {n_buckets} >= _size * {j})"
        )
        for j in range(1, n_buckets)
    ]
    return (
        skew_aware_join(ranked, group_sizes, keys, "inner", null_is_key=True)
        .groupBy(*keys)
        .agg(F.array(*quantile_exprs).alias("cuts"))
    )
