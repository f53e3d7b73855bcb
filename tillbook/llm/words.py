"""Word splitting and n-gram hashing for batches of texts, using NumPy over their UTF-8 bytes."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = 0x20
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def build_translation_table(separators: bytes, *, fold_case: bool) -> bytes:
    """Build a byte table mapping the ``separators`` regex to spaces, optionally lowercasing A-Z."""
    table = re.sub(separators, b" ", bytes(range(256)))
    return table.lower() if fold_case else table


BY_SPACE = build_translation_table(rb"[\x09-\x0D]", fold_case=False)
BY_SPACE_FOLDED = build_translation_table(rb"[\x09-\x0D]", fold_case=True)
BY_PUNCTUATION_FOLDED = build_translation_table(
    rb"[^0-9A-Za-z\x80-\xFF]", fold_case=True
)


class Words(NamedTuple):
    """Word j is ``data[starts[j]:ends[j]]``, and text i has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets in ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    bounds = np.flatnonzero(is_boundary)
    return sorted_values[bounds[:-1]], bounds[1:] - bounds[:-1]


def split_words(texts: list[bytes], translation: bytes) -> Words:
    """Split the texts into words using a table from ``build_translation_table``."""
    # The padding lets hash_words load eight bytes at the start of any word.
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = offsets([len(text) + 1 for text in texts])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, deterministic across tasks."""
    uint64_view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    sizes = words.ends - words.starts
    heads = uint64_view[words.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(heads + sizes.astype(np.uint64) * _GOLDEN_RATIO_64)

    long_words = np.flatnonzero(sizes > 8)
    if len(long_words):
        bounds = offsets((sizes[long_words] - 1) // 8)
        segments = segment_ids(bounds)
        word_indices = long_words[segments]
        byte_offsets = 8 * (np.arange(bounds[-1]) - bounds[segments] + 1)
        byte_masks = _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        tails = mix64(
            uint64_view[words.starts[word_indices] + byte_offsets] & byte_masks
        )
        block_hashes = mix64(tails + byte_offsets.astype(np.uint64) * _GOLDEN_RATIO_64)
        hashes[long_words] = mix64(
            hashes[long_words] + np.add.reduceat(block_hashes, bounds[:-1])
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every full sliding window of ``n`` values."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count] + np.uint64(n)
    for step in range(1, n):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[step : step + count]
    return mix64(combined)


def ngram_starts(doc_indices: np.ndarray, n: int) -> np.ndarray:
    """Return the start positions of n-grams whose words all belong to the same document."""
    count = max(len(doc_indices) - n + 1, 0)
    return np.flatnonzero(doc_indices[:count] == doc_indices[n - 1 : n - 1 + count])


def word_ngrams(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every n-gram of 1 to ``longest`` words."""
    doc_indices = segment_ids(words.bounds)
    hashes = hash_words(words)
    ngram_doc_indices = [doc_indices]
    ngrams = [hashes]
    for n in range(2, longest + 1):
        starts = ngram_starts(doc_indices, n)
        ngram_doc_indices.append(doc_indices[starts])
        ngrams.append(hash_ngrams(hashes, n)[starts])
    return np.concatenate(ngram_doc_indices), np.concatenate(ngrams)


def slice_buffer(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets in ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def factorize_words(words: Words) -> np.ndarray:
    """Dictionary-encode words as collision-free integer codes, valid only within this batch."""
    packed = slice_buffer(
        words.data.translate(None, b" "), offsets(words.ends - words.starts)
    )
    return packed.dictionary_encode().indices.to_numpy()


def factorize_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Dictionary-encode the rows of ``columns`` as collision-free integer codes."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    row_type = pa.binary(rows.itemsize * len(columns))
    packed = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return packed.dictionary_encode().indices.to_numpy()
