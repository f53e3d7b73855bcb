"""Add group aggregates to each row, with one shuffle for regular groups and none for hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import find_hot_keys, key_hash_in, skew_aware_join
from tillbook.sources.scratch import materialize


class SkewSplit(NamedTuple):
    """Rows split into groups that fit in one task (``cold``) and any skewed groups (``hot``)."""

    cold: DataFrame
    hot: DataFrame | None
    n_hot_rows: int


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> SkewSplit:
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return SkewSplit(df, None, 0)
    is_hot = key_hash_in(keys, hot_keys)
    return SkewSplit(df.filter(~is_hot), df.filter(is_hot), sum(hot_keys.values()))


def _totals_via_window(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def _totals_via_join(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    totals_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return skew_aware_join(
        df, materialize(totals_df, "hot-groups"), keys, "inner", null_is_key=True
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates over each row's group. Null keys form groups too."""
    cold_df, hot_df, _ = split_hot_keys(df, keys)
    result = _totals_via_window(cold_df, keys, aggregates)
    return (
        result
        if hot_df is None
        else result.unionByName(_totals_via_join(hot_df, keys, aggregates))
    )


def count_variants(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows, counting ``copies`` per row and distinct ``variants`` per key."""
    copy_count = F.count("*").alias("copies")
    variant_agg = {"variants": F.count("*")}
    cold_df, hot_df, _ = split_hot_keys(df, keys)
    result = _totals_via_window(
        cold_df.repartition(*keys).groupBy(*df.columns).agg(copy_count),
        keys,
        variant_agg,
    )
    if hot_df is None:
        return result
    return result.unionByName(
        _totals_via_join(hot_df.groupBy(*df.columns).agg(copy_count), keys, variant_agg)
    )
