"""MinHash sketches and the two checks applied to each candidate pair within a task.

Pairs are first pruned by signature with the BayesLSH-Lite sequential test (Satuluri and
Parthasarathy, 2012), then verified by the exact Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import accumulate, pairwise
from math import ceil, comb, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import as_matrix, list_array, matrix_rows
from tillbook.llm.words import (
    BY_SPACE_FOLDED,
    hash_ngrams,
    hash_words,
    mix64,
    factorize_rows,
    factorize_words,
    offsets,
    segment_ids,
    split_words,
    value_counts,
    encode_utf8,
)

SKETCH_SCHEMA = (
    "n_shingles bigint, set_digest binary, buckets array<bigint>, signature binary"
)
CANDIDATE_COLUMNS = ["tile", "node", "component", "doc_id", "text_hash"]

BAND_HASHES = 4
BATCH_HASHES = 32
N_BATCHES = 8
_SHINGLE_CHUNK_SIZE = 256


class LshConfig(NamedTuple):
    """Shingle size, Jaccard threshold, band count and minimum hash matches after each batch."""

    shingle_words: int
    threshold: Fraction
    n_bands: int
    min_matches: tuple[int, ...]


def build_lsh_config(
    shingle_words: int, threshold: float, miss_probability: float
) -> LshConfig:
    """Derive the LSH parameters for a target false negative rate.

    Half of ``miss_probability`` is allocated to banding, and the rest evenly across the batches.
    """
    if not (shingle_words > 0 and 0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError(
            "shingles need a word, and threshold and miss_probability lie in (0, 1)"
        )
    n_bands = ceil(log(miss_probability / 2) / log(1 - threshold**BAND_HASHES))
    min_matches = tuple(
        min_required_matches(
            BATCH_HASHES * batch, threshold, miss_probability / 2 / N_BATCHES
        )
        for batch in range(1, N_BATCHES + 1)
    )
    return LshConfig(
        shingle_words, Fraction(threshold).limit_denominator(), n_bands, min_matches
    )


def min_required_matches(n_hashes: int, threshold: float, min_posterior: float) -> int:
    """Return the fewest hash matches for which P(similarity >= threshold) >= ``min_posterior``.

    Under a uniform prior, m matches of n give the similarity a Beta(m + 1, n - m + 1) posterior.
    Its mass above t equals the Binomial(n + 1, t) CDF at m.
    """
    trials = n_hashes + 1
    pmf = (
        comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, cdf in enumerate(accumulate(pmf)) if cdf >= min_posterior), n_hashes
    )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = split_words(encode_utf8(texts), BY_SPACE_FOLDED)
    hashes = hash_words(words)
    for start, end in pairwise(words.bounds.tolist()):
        width = max(1, min(shingle_words, end - start))
        yield value_counts(hash_ngrams(hashes[start:end], width))[0]


def compute_sketches(texts: pa.Array, config: LshConfig) -> list:
    """Compute the ``SKETCH_SCHEMA`` columns for a batch of texts.

    The signature and the bands use separate hashes, so that sharing a bucket doesn't bias the
    posterior. The signature stores one byte per hash: collisions can let a pair pass the filter,
    but never cause one to be pruned.
    """
    n_banded = config.n_bands * BAND_HASHES
    n_hashes = n_banded + N_BATCHES * BATCH_HASHES
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.full((len(texts), n_hashes), 2**32 - 1, np.uint32)
    sizes, digests = [], []
    for doc_minhashes, shingles in zip(
        minhashes, shingle_hashes(texts, config.shingle_words)
    ):
        sizes.append(len(shingles))
        digests.append(blake2b(shingles, digest_size=16).digest())
        seeds = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(seeds), _SHINGLE_CHUNK_SIZE):
            permuted = seeds[start : start + _SHINGLE_CHUNK_SIZE] * multipliers
            np.minimum(doc_minhashes, permuted.min(axis=0), out=doc_minhashes)

    buckets = mix64(np.arange(1, config.n_bands + 1, dtype=np.uint64))
    for row in range(BAND_HASHES):
        buckets = mix64(buckets + minhashes[:, row:n_banded:BAND_HASHES])
    signatures = [
        row.tobytes() for row in (minhashes[:, n_banded:] >> 1).astype(np.uint8)
    ]
    return [sizes, digests, matrix_rows(buckets.view(np.int64)), signatures]


def prune_pairs_by_signature(
    signatures: np.ndarray, a: np.ndarray, b: np.ndarray, config: LshConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the signatures of rows ``a`` and ``b`` a batch at a time, pruning after each."""
    matches = np.zeros(len(a), np.int64)
    for batch, min_matches in zip(np.hsplit(signatures, N_BATCHES), config.min_matches):
        matches += (batch[a] == batch[b]).sum(axis=1, dtype=np.uint8)
        is_candidate = matches >= min_matches
        a = a[is_candidate]
        b = b[is_candidate]
        matches = matches[is_candidate]
    return a, b


def find_tile_candidates(tile: pa.Table, config: LshConfig) -> pa.Table:
    """Return the tile's rows that belong to a candidate pair, with each probe's ``partners``.

    Probe rows are compared with non-probe rows. If the latter also act as probes (``mutual``), the
    pair is compared in one direction only. Pairs are skipped if they are already connected, differ
    too much in size to reach the threshold, or shared a bucket in an earlier band.
    """
    node, component, size, is_probe, mutual = (
        tile[name].to_numpy()
        for name in ("node", "component", "n_shingles", "is_probe", "mutual")
    )
    probes = np.flatnonzero(is_probe)[:, None]
    targets = np.flatnonzero(~is_probe)
    numerator, denominator = config.threshold.as_integer_ratio()
    is_candidate = component[probes] != component[targets]
    is_candidate &= ~mutual[targets] | (node[probes] < node[targets])
    is_candidate &= denominator * size[probes] >= numerator * size[targets]
    is_candidate &= denominator * size[targets] >= numerator * size[probes]
    for bucket in as_matrix(tile["buckets"]).T[: tile["band"][0].as_py()]:
        is_candidate &= bucket[probes] != bucket[targets]

    rows, columns = np.nonzero(is_candidate)
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
    a, b = prune_pairs_by_signature(
        signatures.reshape(len(node), -1), probes[rows, 0], targets[columns], config
    )
    partners = list_array(offsets(np.bincount(a, minlength=len(node))), node[b])
    with_partners = tile.select(CANDIDATE_COLUMNS).append_column("partners", partners)
    return with_partners.take(value_counts(np.concatenate([a, b]))[0])


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[tuple[int, int]]:
    """Return each text's distinct shingle count and a bitset of those shared with other texts.

    Shingles are dictionary-encoded from their words rather than hashed, so intersections are exact.
    """
    words = split_words(texts, BY_SPACE_FOLDED)
    n_words = np.diff(words.bounds)
    bounds = offsets(np.maximum(n_words - shingle_words + 1, n_words > 0))
    text_ids = segment_ids(bounds)
    start = np.arange(bounds[-1]) - bounds[text_ids] + words.bounds[text_ids]
    end = words.bounds[text_ids + 1]
    # Pad texts shorter than one shingle with a trailing sentinel that is not a valid word ID.
    word_ids = np.append(factorize_words(words), -1)
    shingles = factorize_rows(
        [
            word_ids[np.where(start + step < end, start + step, -1)]
            for step in range(shingle_words)
        ]
    )
    distinct, _ = value_counts(text_ids << 32 | shingles)
    text_ids = distinct >> 32
    shingles = distinct & (2**32 - 1)
    is_shared = np.bincount(shingles) > 1
    bit_positions = np.cumsum(is_shared) - 1
    n_bits = is_shared.sum()

    sets = []
    for text_shingles in np.split(
        shingles, np.searchsorted(text_ids, np.arange(1, len(texts)))
    ):
        bits = np.zeros(n_bits, bool)
        bits[bit_positions[text_shingles[is_shared[text_shingles]]]] = True
        sets.append((len(text_shingles), int.from_bytes(np.packbits(bits).tobytes())))
    return sets


def verify_tile_candidates(tile: pa.Table, config: LshConfig) -> pa.Table:
    """Verify candidates by exact Jaccard similarity and return edges ``(a, b)`` between components.

    Union-find skips pairs that earlier edges already connect, so there are fewer edges than rows.
    """
    nodes = tile["node"].to_pylist()
    sets = dict(
        zip(nodes, shingle_sets(encode_utf8(tile["text"]), config.shingle_words))
    )
    component = dict(zip(nodes, tile["component"].to_pylist()))
    parents = {label: label for label in component.values()}
    numerator, denominator = config.threshold.as_integer_ratio()

    def find_root(node: int) -> int:
        label = component[node]
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    for node, partners in zip(nodes, tile["partners"].to_pylist()):
        size, bits = sets[node]
        for partner in partners:
            if find_root(node) != find_root(partner):
                partner_size, partner_bits = sets[partner]
                overlap = (bits & partner_bits).bit_count()
                if denominator * overlap >= numerator * (size + partner_size - overlap):
                    parents[find_root(partner)] = find_root(node)
    edges = {label: parent for label, parent in parents.items() if label != parent}
    endpoints = [
        pa.array(list(labels), pa.int64()) for labels in (edges, edges.values())
    ]
    return pa.table(endpoints, names=["a", "b"])
