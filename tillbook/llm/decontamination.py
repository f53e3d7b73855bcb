"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

For both documents and benchmark items, the k-gram with the minimum hash in each window of words is
selected as a fingerprint, so a shared window yields the same fingerprint on both sides. The sides
are joined on fingerprint, and each match is extended to its surrounding windows, which are then
verified in full.

The benchmark side of both joins is deduplicated by join key. A phrase common to many items and
documents therefore produces one row per occurrence rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join
from tillbook.llm.batches import list_array, map_texts
from tillbook.llm.documents import NarrowTable, row_key_columns, anti_join_documents
from tillbook.llm.words import (
    BY_PUNCTUATION_FOLDED,
    Words,
    hash_ngrams,
    hash_words,
    ngram_starts,
    segment_ids,
    split_words,
    encode_utf8,
)
from tillbook.sources.scratch import materialize

# Size of the bit filter over benchmark fingerprints, fixed at 16 MiB. It only drops non-matching
# fingerprints before the join, so a saturated filter is slower but doesn't affect results.
_FILTER_BITS = 2**27
_SEEDS_SCHEMA = (
    "n_words bigint,"
    " seeds array<struct<fingerprint: bigint, width: int, position: bigint, context: string>>"
)


class _Seed(NamedTuple):
    """A k-gram selected for windows of ``width`` words. ``word`` is its first word's index."""

    word: int
    width: int
    fingerprint: int


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """Find the words in each document that overlap the benchmark items ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the entire item if it is shorter. A word in
    a document is a hit if it falls within an occurrence of any window.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``hit_words`` (0-based positions), the sorted
    ``item_ids``, ``contaminated`` and ``text_hash``.

    Null text on either side has no words, and an empty benchmark produces no hits. Rows with the
    same ``item_id`` count as one item; items with a null ID produce hits but aren't listed. Each
    document row produces one output row regardless of its ID, and other columns are ignored.
    """
    items = map_texts(
        benchmark,
        ["item_id"],
        lambda texts: _item_seeds(texts, window_words),
        _SEEDS_SCHEMA,
    )
    item_seeds = materialize(
        items.select("item_id", F.inline("seeds")), "benchmark-seeds"
    )
    (widths,) = item_seeds.agg(F.collect_set("width")).first()
    fingerprints = NarrowTable(
        item_seeds.select("fingerprint").distinct(), "benchmark-fingerprints"
    )
    bit_filter = _build_bit_filter(fingerprints.rows)
    item_ids = F.array_sort(F.collect_set("item_id")).alias("item_ids")
    windows = materialize(
        _extend_seeds(item_seeds).groupBy("window").agg(item_ids), "benchmark-windows"
    )

    doc_seeds = map_texts(
        docs,
        row_key_columns(),
        lambda texts: _document_seeds(texts, widths, bit_filter),
        _SEEDS_SCHEMA,
    )
    doc_seeds = materialize(
        doc_seeds.withColumn("row", F.monotonically_increasing_id()), "seeds"
    )
    candidates = fingerprints.join_to(
        doc_seeds.select("row", F.inline("seeds")), "fingerprint", "inner"
    )
    matches = skew_aware_join(
        _extend_seeds(candidates).select("row", "window", "span"),
        windows,
        "window",
        "inner",
    )
    hits = matches.groupBy("row").agg(
        _sorted_union("span").alias("hit_words"),
        _sorted_union("item_ids").alias("item_ids"),
    )
    return doc_seeds.join(hits, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(coalesce(array_size(hit_words), 0)) AS n_hit",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(item_ids, array()) AS item_ids",
        "hit_words IS NOT NULL AS contaminated",
        "text_hash",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return anti_join_documents(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def gram_words(width: int) -> int:
    """Return the k-gram length for windows of ``width`` words.

    Longer k-grams produce fewer false positives but more fingerprints.
    """
    return ceil(0.6 * width)


def winnow(
    hashes: np.ndarray, text_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's minimum k-gram, using the rightmost on ties."""
    gram_hashes = hash_ngrams(hashes, gram_words(width)).view(np.int64)
    n_windows = max(len(hashes) - width + 1, 0)
    min_hashes = gram_hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, width - gram_words(width) + 1):
        shifted = gram_hashes[offset : offset + n_windows]
        np.maximum(
            min_offsets, (shifted <= min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, shifted, out=min_hashes)
    starts = ngram_starts(text_ids, width)
    positions = starts + min_offsets[starts]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, gram_hashes[positions]


def _item_seeds(texts: pa.Array, window_words: int) -> list:
    words = split_words(encode_utf8(texts), BY_PUNCTUATION_FOLDED)
    hashes = hash_words(words)
    text_ids = segment_ids(words.bounds)
    widths = np.minimum(np.diff(words.bounds), window_words)
    seeds = []
    for width in set(widths.tolist()) - {0}:
        positions, fingerprints = winnow(hashes, text_ids, width)
        matches_width = widths[text_ids[positions]] == width
        seeds += _make_seeds(
            positions[matches_width], width, fingerprints[matches_width]
        )
    return _with_context(words, text_ids, seeds)


def _document_seeds(
    texts: pa.Array, widths: Sequence[int], bit_filter: np.ndarray
) -> list:
    words = split_words(encode_utf8(texts), BY_PUNCTUATION_FOLDED)
    hashes = hash_words(words)
    text_ids = segment_ids(words.bounds)
    seeds = []
    for width in widths:
        positions, fingerprints = winnow(hashes, text_ids, width)
        bit_index = fingerprints & (_FILTER_BITS - 1)
        is_candidate = (bit_filter[bit_index >> 6] >> (bit_index & 63) & 1).astype(bool)
        seeds += _make_seeds(positions[is_candidate], width, fingerprints[is_candidate])
    return _with_context(words, text_ids, seeds)


def _make_seeds(
    positions: np.ndarray, width: int, fingerprints: np.ndarray
) -> list[_Seed]:
    return [
        _Seed(pos, width, fp)
        for pos, fp in zip(positions.tolist(), fingerprints.tolist())
    ]


def _with_context(words: Words, text_ids: np.ndarray, seeds: list[_Seed]) -> list:
    """Attach context to each seed and return the columns of ``_SEEDS_SCHEMA``.

    ``context`` contains every word that shares a window with the k-gram, starting at ``position``.
    """
    seeds.sort()
    rows = []
    for pos, width, fingerprint in seeds:
        text_start, text_end = words.bounds[text_ids[pos] : text_ids[pos] + 2].tolist()
        start = max(text_start, pos + gram_words(width) - width)
        end = min(text_end, pos + width)
        context = b" ".join(
            words.data[words.starts[start] : words.ends[end - 1]].split()
        )
        rows.append((fingerprint, width, start - text_start, context))
    numeric_fields = {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "position": pa.int64(),
    }
    seed_type = pa.struct({**numeric_fields, "context": pa.string()})
    bounds = np.searchsorted([seed.word for seed in seeds], words.bounds)
    return [np.diff(words.bounds), list_array(bounds, pa.array(rows, seed_type))]


def _build_bit_filter(fingerprints: DataFrame) -> np.ndarray:
    bit_index = f"(fingerprint & {_FILTER_BITS - 1})"
    bitmasks = (
        fingerprints.groupBy(F.expr(f"shiftright({bit_index}, 6) AS slot"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int({bit_index} & 63))) AS bits"))
        .toArrow()
    )
    bit_filter = np.zeros(_FILTER_BITS // 64, np.int64)
    bit_filter[bitmasks["slot"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bit_filter


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Explode seeds into one row per window, with its ``span`` of positions and SHA-256 hash."""
    window_hash = (
        "unhex(sha2(array_join(slice(words, shift + 1, width), ' '), 256)) AS window"
    )
    span = "sequence(position + shift, position + shift + width - 1) AS span"
    return (
        seeds.withColumn("words", F.split("context", " "))
        .selectExpr("*", "explode(sequence(0, array_size(words) - width)) AS shift")
        .selectExpr(*seeds.columns, window_hash, span)
    )


def _sorted_union(array_col: str) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct elements."""
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(array_col))))
