"""Toxicity scoring as expected severity, using ordinal regression on bag-of-words features.

Features are binary (word presence) and vectors are not length-normalised, so an insult carries the
same weight in a long text as in a short one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import list_array, map_texts, matrix_rows
from tillbook.llm.ordinal import fit_ordinal, grade_probabilities
from tillbook.llm.words import (
    BY_PUNCTUATION_FOLDED,
    hash_words,
    offsets,
    segment_ids,
    split_words,
    value_counts,
    encode_utf8,
)
from tillbook.sources.scratch import materialize

# Select a word only if its documents' grades differ from the rest by this many standard errors.
_MIN_EVIDENCE = 3.0


class SeverityModel(NamedTuple):
    """Ascending ``grades``, the ``thresholds`` between them, and weights for sorted word hashes."""

    grades: np.ndarray
    thresholds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 40_000,
    max_terms: int = 5_000,
    penalty: float = 10.0,
) -> SeverityModel:
    """Train a severity model from ``labels (doc_id, grade)``, where grades start at 0 (harmless).

    The model is fitted on at most ``sample_rows`` labelled documents, sampled by hash, using the
    ``max_terms`` words most associated with the grade. Each weight has an L1 penalty of ``penalty``
    divided by the word's chi-square statistic (adaptive lasso; Zou, 2006). A word must occur in at
    least two sampled documents to be learned, so rare insults need many labels.

    Labels that contain a null or match no document with at least one word are dropped. Duplicate
    IDs and texts are deduplicated, keeping the highest grade. If only one grade remains, the model
    always predicts it; if none remains, it predicts 0. Other columns are ignored.
    """
    valid_labels = labels.select("doc_id", F.col("grade").cast("int")).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = map_texts(
        texts, ["doc_id", "grade"], _distinct_word_hashes, "terms array<bigint>"
    )
    by_id = sample.filter("size(terms) > 0").groupBy("doc_id", "grade")
    sample = by_id.agg(F.max("terms").alias("terms"))
    sample = materialize(
        sample.groupBy("terms").agg(F.max("grade").alias("grade")), "graded"
    )

    terms, term_scores = _select_terms_by_chi_square(sample, max_terms)
    rows, features, grades = _collect_design_matrix(sample, terms)
    levels, ranks = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        constant_grade = levels if len(levels) else np.zeros(1, np.int32)
        return SeverityModel(constant_grade, np.zeros(0), terms[:0], np.zeros(0))
    weights, thresholds = fit_ordinal(rows, features, ranks, penalty / term_scores**2)
    return SeverityModel(levels, thresholds, terms[weights != 0], weights[weights != 0])


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``expected_severity``, median ``grade`` and ``grade_chances``.

    A document is toxic if the probability of a grade above 0 is strictly greater than 0.5.
    Null and empty texts score the same as any text with none of the model's terms. Produces one
    output row per input row without a shuffle. Other columns are ignored.
    """

    def predict(texts: pa.Array) -> list:
        words = split_words(encode_utf8(texts), BY_PUNCTUATION_FOLDED)
        hashes = hash_words(words).view(np.int64)
        rows, features = _find_doc_term_pairs(
            segment_ids(words.bounds), hashes, model.terms
        )
        scores = np.bincount(rows, model.weights[features], len(texts))
        probabilities = grade_probabilities(scores, model.thresholds)
        median = model.grades[(np.cumsum(probabilities, axis=1) < 0.5).sum(axis=1)]
        return [
            median > 0,
            probabilities @ model.grades,
            median,
            matrix_rows(probabilities),
        ]

    schema = "toxic boolean, expected_severity double, grade int, grade_chances array<double>"
    return map_texts(docs, ["doc_id"], predict, schema)


def _distinct_word_hashes(texts: pa.Array) -> list[pa.Array]:
    words = split_words(encode_utf8(texts), BY_PUNCTUATION_FOLDED)
    hashes = hash_words(words).view(np.int64)
    distinct = [
        value_counts(doc_hashes)[0]
        for doc_hashes in np.split(hashes, words.bounds[1:-1])
    ]
    return [list_array(offsets(list(map(len, distinct))), np.concatenate(distinct))]


def _find_doc_term_pairs(
    doc_indices: np.ndarray, hashes: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (document index, term index) pairs for words found in ``terms``."""
    term_indices = np.searchsorted(terms, hashes)
    is_term = (term_indices < len(terms)) & (
        np.append(terms, 0)[term_indices] == hashes
    )
    pairs, _ = value_counts(doc_indices[is_term] << 32 | term_indices[is_term])
    return pairs >> 32, pairs & (2**32 - 1)


def _select_terms_by_chi_square(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected word hashes, sorted, and the square roots of their chi-square scores."""
    grade_counts = dict(sample.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return np.zeros(0, np.int64), np.zeros(0)
    n = sum(grade_counts.values())
    doc_freq = F.count("*")
    chi_square = sum(
        (F.count_if(F.col("grade") == grade) - doc_freq * count / n) ** 2
        / (doc_freq * count / n)
        for grade, count in sorted(grade_counts.items())
    )
    top_terms = (
        sample.select("grade", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.sqrt(F.try_divide(chi_square, 1 - doc_freq / n)).alias("evidence"),
            doc_freq.alias("texts"),
        )
        .filter(f"texts > 1 AND evidence >= {_MIN_EVIDENCE}")
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()


def _collect_design_matrix(
    sample: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collect row indices, feature indices and grades in an order independent of partitioning."""

    @F.arrow_udf("array<int>")
    def encode_terms(term_lists: pa.Array) -> pa.Array:
        doc_indices = pc.list_parent_indices(term_lists).to_numpy()
        rows, features = _find_doc_term_pairs(
            doc_indices, term_lists.flatten().to_numpy(), terms
        )
        bounds = np.searchsorted(rows, np.arange(len(term_lists) + 1))
        return list_array(bounds, features.astype(np.int32))

    columns = (
        F.xxhash64("terms").alias("order"),
        encode_terms("terms").alias("features"),
        "grade",
    )
    design = sample.select(*columns).toArrow().sort_by("order")
    features = design["features"].combine_chunks()
    rows = pc.list_parent_indices(features).to_numpy()
    return rows, features.flatten().to_numpy(), design["grade"].to_numpy()
