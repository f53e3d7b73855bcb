from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    reference_quality_counts,
    generate_text,
    with_clashing_columns,
)
from tillbook.llm.quality_rules import BASE_COUNTS, count_text, evaluate_quality
from tillbook.llm.robust import (
    mean_and_covariance,
    chi_square_quantile,
    find_inliers,
    find_mcd_subset,
)

TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "a ", "b\n", "\n", " \r\n", "é#<", "\x0b", "😀\xa0", "\x1c"]
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=60).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_reference_implementation(texts):
    texts = [*texts, "a " * 8, "a " * 8, "a " * 9]
    counts = np.column_stack(
        count_text(pa.array(texts, pa.string()))[: len(BASE_COUNTS)]
    )
    assert counts.tolist() == [list(reference_quality_counts(text)) for text in texts]


def test_small_corpus_uses_only_base_rules(spark):
    def make_distinct_words(n: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i}" for i in range(n))

    def make_repetitive_text(n_filler_words: int) -> str:
        return f"{make_distinct_words(15)} {make_distinct_words(n_filler_words, 'x')} {make_distinct_words(15)}"

    texts = [
        None,
        "",
        make_distinct_words(19),
        make_distinct_words(20),
        make_repetitive_text(70),
        make_repetitive_text(69),
    ]
    rows = [
        *enumerate(texts),
        (3, make_distinct_words(20)),
        (None, make_distinct_words(20), None, None),
    ]
    result = evaluate_quality(create_documents_df(spark, rows)).sort("doc_id").collect()
    assert [row.kept for row in result] == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
        False,
    ]
    assert all(row.kept != row.base_failed and row.distance is None for row in result)


def test_detects_outliers_per_language_and_source(spark):
    rng = Random(1)

    def make_prose() -> str:
        return generate_text(rng, rng.randint(60, 300))

    # Synthetic prose, deliberately corrupted with table delimiters.
    def make_table_text() -> str:
        return make_prose().replace(" ", " | ")

    inliers = [(make_prose(), "en", "web") for _ in range(150)] + [
        (generate_text(rng, 40_000), "en", "web")
    ]
    inliers += [(make_table_text(), "en", "tables") for _ in range(40)]
    inliers += [(make_prose(), "en", "rare"), (make_prose(), None, None)]
    outliers = [(make_table_text(), "en", "web") for _ in range(30)] + [
        (make_table_text(), "en", "web")
    ] * 300
    outliers += [(make_prose().upper(), "en", "web") for _ in range(20)]
    outliers += [
        (" ".join(word for word in make_prose().split() for _ in range(3)), "en", "web")
    ]
    outliers += [
        (make_prose(), "en", "tables"),
        (make_table_text(), "en", "rare"),
        (make_prose().upper(), None, None),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    result = evaluate_quality(
        with_clashing_columns(create_documents_df(spark, rows)), block_rows=80
    ).collect()
    assert len(result) == len(rows) and not any(row.base_failed for row in result)
    assert sorted(row.doc_id for row in result if row.kept) == list(range(len(inliers)))


def test_mcd_subset_minimizes_covariance_determinant():
    points = np.random.default_rng(1).standard_cauchy((13, 2)) * 5

    def covariance_det(subset) -> float:
        return np.linalg.det(mean_and_covariance(np.array(subset))[1])

    assert covariance_det(find_mcd_subset(points)) == pytest.approx(
        min(map(covariance_det, combinations(points, 8)))
    )


def test_outlier_detection_resists_masking_with_40_percent_outliers():
    rng = np.random.default_rng(2)
    true_inliers = rng.multivariate_normal([0, 0], [[400, 380], [380, 400]], 600)
    outliers = rng.multivariate_normal([30, -30], [[400, 380], [380, 400]], 400)
    inliers = find_inliers(np.vstack([true_inliers, outliers]))
    assert 570 <= len(inliers) <= 600 and (inliers[:, 0] - inliers[:, 1]).max() < 35


def test_chi_square_quantiles_approximate_tabulated_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, rel=0.01)
    assert chi_square_quantile(0.9999, 6) == pytest.approx(27.856, rel=0.02)
