from __future__ import annotations

from math import comb
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    reference_components,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows
from tillbook.llm import near_duplicates
from tillbook.llm.batches import as_matrix
from tillbook.llm.minhash import (
    BAND_HASHES,
    BATCH_HASHES,
    build_lsh_config,
    compute_sketches,
    prune_pairs_by_signature,
)
from tillbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates

SCHEME = build_lsh_config(5, 0.75, 1e-5)


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def edge_case_texts() -> list[str | None]:
    rng = Random(1)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        " \n ",
        "one",
        "ONE",
        "É",
        "é",
        "a b c d",
        "a  b\tc d",
        "a b c d e",
    ]
    texts += [
        "x " * 5,
        "x " * 50,
        "x " * 4,
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    # A Jaccard similarity of 75/100 exactly meets the threshold; 74/100 falls just below it.
    texts += [
        numbered_words("p", 0, 104),
        numbered_words("p", 0, 79),
        numbered_words("q", 0, 104),
    ]
    texts += [numbered_words("q", 0, 78)]
    texts += [numbered_words("chain", 12 * step, 12 * step + 104) for step in range(25)]
    texts += [apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(120)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(80)]
    texts += [generate_text(rng, 60)] * 100 + [
        generate_text(rng, 60) for _ in range(30)
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    rows = list(enumerate(edge_case_texts(), start=-20))
    result = find_near_duplicates(
        with_clashing_columns(create_documents_df(spark, rows)), block_shingles=15_000
    )
    assert_same_rows(result.drop("text_hash"), reference_components(rows))


@pytest.mark.thorough
def test_components_match_brute_force_without_broadcast_joins(spark, tiny_tasks):
    rows = list(enumerate(edge_case_texts()))
    result = find_near_duplicates(create_documents_df(spark, rows))
    assert_same_rows(result.drop("text_hash"), reference_components(rows))


PASSAGE = numbered_words("passage", 0, 124)


def make_overlapping_texts(n_texts: int) -> list[str]:
    """Build texts with a common prefix. Two match if their suffixes total at most 40 words."""
    return [
        f"{PASSAGE} {numbered_words(f'own{n}-', 0, 16 + n % 50)}"
        for n in range(n_texts)
    ]


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record how many rows each search replicates into tiles in its final round."""
    row_counts = []
    build_tiles = near_duplicates._outsider_tiles

    def build_tiles_spy(*args):
        row_counts.append(build_tiles(*args).count())
        return build_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_outsider_tiles", build_tiles_spy)
    return row_counts


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, tiled_rows):
    texts = make_overlapping_texts(600)
    rows = list(enumerate(texts + [f"{text} again" for text in texts[::7]]))
    result = find_near_duplicates(
        create_documents_df(spark, rows), block_shingles=3_000
    )
    assert_same_rows(result.drop("text_hash"), reference_components(rows))
    assert tiled_rows[0] < 5 * len(rows)


@pytest.mark.parametrize(
    "broadcasts", [True, pytest.param(False, marks=pytest.mark.thorough)]
)
def test_pruning_preserves_edges_between_non_hub_documents(
    spark, request, tiled_rows, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("tiny_tasks")
    texts = make_overlapping_texts(250)
    # Each pair shares 150 shingles: a union of 200 meets the threshold, but 201 falls just below.
    for pair_id in range(20):
        shared_text = f"{PASSAGE} {numbered_words(f'pair{pair_id}-', 0, 30)}"
        texts.append(f"{shared_text} {numbered_words(f'left{pair_id}-', 0, 25)}")
        texts.append(
            f"{shared_text} {numbered_words(f'right{pair_id}-', 0, 25 + pair_id % 2)}"
        )
    rows = list(enumerate(texts))
    result = find_near_duplicates(
        with_clashing_columns(create_documents_df(spark, rows)), block_shingles=6_000
    )
    assert_same_rows(result.drop("text_hash"), reference_components(rows))
    assert tiled_rows[0] < 20 * len(rows)


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    rng = Random(2)
    a, b, c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (1, a),
        (1, a),
        (2, a + " end"),
        (2, b),
        (3, b),
        (None, c),
        (4, c),
        (5, None),
        (6, ""),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(1, a), (2, b), (None, c), (4, c), (5, None), (6, "")]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_false_negative_rate_at_threshold_is_within_configured_bound():
    match_pmf = np.ones(1)
    batch_pmf = [
        comb(BATCH_HASHES, m) * 0.75**m * 0.25 ** (BATCH_HASHES - m) for m in range(33)
    ]
    for min_matches in SCHEME.min_matches:
        match_pmf = np.convolve(match_pmf, batch_pmf)
        match_pmf[:min_matches] = 0
    band_miss_prob = (1 - 0.75**BAND_HASHES) ** SCHEME.n_bands
    assert 1 - match_pmf.sum() + band_miss_prob <= 1e-5


@pytest.mark.parametrize(("shared", "surviving"), [(75, 1), (40, 0)])
def test_signature_pruning_keeps_threshold_pairs_and_drops_dissimilar_pairs(
    shared, surviving
):
    texts = [
        numbered_words(f"w{pair_id}-", 0, n + 4)
        for pair_id in range(400)
        for n in (100, shared)
    ]
    _, _, buckets, signatures = compute_sketches(pa.array(texts), SCHEME)
    signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(texts), -1)
    left, right = np.arange(len(texts)).reshape(-1, 2).T
    assert (
        len(prune_pairs_by_signature(signatures, left, right, SCHEME)[0])
        == 400 * surviving
    )
    same_bucket = as_matrix(buckets)[left] == as_matrix(buckets)[right]
    assert same_bucket.mean() == pytest.approx((shared / 100) ** BAND_HASHES, abs=0.015)


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        build_lsh_config(5, 1.5, 1e-5)
