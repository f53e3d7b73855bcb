"""Equi-joins that broadcast only after a size check, and otherwise salt their hot keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import get_shuffle_partitions, get_max_task_rows
from tillbook.sources.filesystem import FileSystem

_SAMPLES_PER_HOT_KEY = 200


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame, share: float = 1.0) -> bool:
    """Return whether the estimated size is at most ``share`` times the broadcast threshold."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold() * share
    )


def _fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input files have few enough rows for one task.

    Byte size alone is unreliable because duplicate rows compress to almost nothing.
    """
    if not is_small(rows, share=0.25):
        return False
    spark = rows.sparkSession
    files = rows.inputFiles()
    return sum(
        _file_row_count(spark, f) for f in files if f.endswith(".parquet")
    ) <= get_max_task_rows(spark)


@lru_cache(maxsize=4096)
def _file_row_count(spark: SparkSession, uri: str) -> int:
    return FileSystem(spark, uri).parquet_rows(uri)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return estimated row counts, by key hash, for keys that would overload a task.

    A hot key exceeds both ``get_max_task_rows`` and half an average shuffle partition, so there are
    at most two per partition. Counts are estimated from a small sample of the key columns. They
    only affect how rows are partitioned, never the results.
    """
    if _fits_one_task(rows):
        return {}
    max_task_rows = get_max_task_rows(rows.sparkSession)
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max_task_rows)
    sampled_hashes = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("hash"))
    )
    counts = (
        sampled_hashes.rollup("hash")
        .count()
        .filter(F.col("count") > max_task_rows * fraction)
    )
    top_counts = dict(counts.orderBy(F.desc("count")).limit(max_hot_keys + 1).collect())
    total = top_counts.pop(None, 0)
    return {
        key: int(count / fraction)
        for key, count in top_counts.items()
        if count * max_hot_keys > total
    }


def key_hash_in(keys: Sequence[str], key_hashes: Iterable[int]) -> Column:
    return F.expr(f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, key_hashes))})")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other as they do when grouping."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, [F.col(a).eqNullSafe(F.col(b)) for a, b in right_keys.items()]
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_is_key: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table with few rows per key.

    A small lookup table is broadcast. Otherwise both sides are shuffled: hot keys are salted across
    tasks, and their lookup rows are replicated for each salt. ``how`` is an inner, left, semi or
    anti join.
    """
    keys = [on] if isinstance(on, str) else list(on)

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        return (
            null_safe_join(left, right, join_keys, how)
            if null_is_key
            else left.join(right, join_keys, how)
        )

    if is_small(lookup):
        return join(rows, F.broadcast(lookup), keys)
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return join(rows, lookup, keys)

    # Salt by input partition ID, which spreads identical rows and is stable across task retries.
    n_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = key_hash_in(keys, hot_keys)
    salted = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, n_salts - 1).otherwise(0)
    replicated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return join(salted, replicated, [*keys, "_salt"]).drop("_salt")
