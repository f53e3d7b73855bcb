"""Filter a large table by a much smaller key set without shuffling the unmatched rows.

Small key sets are broadcast. For up to tens of millions of keys, a fixed-size blocked Bloom filter
is broadcast instead (Putze, Sanders and Singler, 2007), and only the rows that pass it enter the
exact join. Beyond that, a filter no longer helps and the full table is joined.

Both sides must have the same key types, and keys are compared with null-safe equality. When most
rows are known to match, pass ``screen=False`` to skip the Bloom filter and its extra scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import (
    estimated_bytes,
    is_small,
    null_safe_join,
    union_all,
)

# Maximum number of Bloom filter rows (two longs each), regardless of the number of keys.
_FILTER_WORDS = 2**20
# Maximum key table size for building a Bloom filter, as a multiple of the broadcast threshold.
_BLOOM_FILTER_SIZE_FACTOR = 30
# Approximate key table size in bytes at which the filter saturates and most unmatched rows pass.
_FULL_FILTER_BYTES = 2**28


def keep_matching(
    rows: DataFrame, keys: DataFrame, *, screen: bool = True
) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns (semi join)."""
    if screen and _should_use_bloom_filter(keys):
        rows = _join_bloom_filter(rows, keys, "left_semi")
    return null_safe_join(rows, keys.distinct(), keys.columns, "left_semi")


def drop_matching(
    rows: DataFrame, keys: DataFrame, *, screen: bool = True
) -> DataFrame:
    """Return the rows with no match in ``keys`` (anti join)."""
    return _join_candidates(rows, keys.distinct(), keys.columns, "left_anti", screen)


def annotate_matching(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], *, screen: bool = True
) -> DataFrame:
    """Left join ``rows`` to a ``lookup`` table that is expected to match few of them."""
    return _join_candidates(rows, lookup, on, "left", screen)


def flag_candidate_matches(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Flag all matching rows in column ``name`` in a single scan. False positives are possible."""
    if estimated_bytes(keys) < _FULL_FILTER_BYTES:
        joined = _join_bloom_filter(rows, keys, "left").withColumnRenamed("_word", name)
    else:
        flags = keys.distinct().withColumn(name, F.lit(True))
        joined = null_safe_join(rows, flags, keys.columns, "left")
    return joined.select(*rows.columns, F.col(name).isNotNull().alias(name))


def _join_candidates(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, screen: bool
) -> DataFrame:
    """Run a left or anti join. Rows rejected by the Bloom filter bypass it as unmatched."""
    keys = lookup.select(*on)
    if not (screen and _should_use_bloom_filter(keys)):
        return null_safe_join(rows, lookup, on, how)
    joined = null_safe_join(
        _join_bloom_filter(rows, keys, "left_semi"), lookup, on, how
    )
    return union_all([joined, _join_bloom_filter(rows, keys, "left_anti")])


def _should_use_bloom_filter(keys: DataFrame) -> bool:
    return not is_small(keys) and is_small(keys, share=_BLOOM_FILTER_SIZE_FACTOR)


def _join_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join to a broadcast Bloom filter in which each key's hash sets three bits of one word."""
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )
