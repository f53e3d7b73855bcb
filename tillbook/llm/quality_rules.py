"""Document quality filters: two fixed rules plus outlier detection per language and source."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join
from tillbook.llm.batches import as_matrix, map_texts, matrix_rows
from tillbook.llm.documents import row_key_columns, anti_join_documents
from tillbook.llm.robust import chi_square_quantile, find_inliers
from tillbook.llm.words import (
    BY_SPACE,
    ngram_starts,
    factorize_rows,
    factorize_words,
    segment_ids,
    split_words,
    encode_utf8,
)
from tillbook.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_punctuation", "n_stutters")
_PUNCTUATION = bytes(
    b for b in range(0x21, 0x7F) if not bytes([b]).isalnum() and b not in SYMBOLS
)

# (SQL expression, scale) pairs, where the scale is the smallest difference relevant to quality.
# Ratios use the variance-stabilising transform asin(sqrt(ratio)). Additive smoothing prevents a few
# characters or lines from turning a short text into an outlier.
_STATISTICS = (
    ("ln((word_chars + 100) / (n_words + 20))", 0.10),
    ("asin(sqrt(n_symbols / (word_chars + 100)))", 0.04),
    ("asin(sqrt(n_punctuation / (word_chars + 100)))", 0.05),
    ("asin(sqrt(n_capitals / (word_chars + 100)))", 0.06),
    ("asin(sqrt(n_dup_lines / (n_lines + 5)))", 0.15),
    ("asin(sqrt(n_repeat_words / (n_words + 20)))", 0.15),
    ("asin(sqrt(n_stutters / (n_words + 20)))", 0.08),
)
_P = len(_STATISTICS)
_GROUP_COLUMNS = ["lang", "source"]


def evaluate_quality(
    docs: DataFrame,
    *,
    significance: float = 1e-4,
    min_group: int = 30,
    block_rows: int = 1_000,
) -> DataFrame:
    """Evaluate each document against the base rules and a multivariate outlier test.

    Returns ``doc_id``, ``BASE_COUNTS``, ``base_failed``, ``kept``, ``distance`` and ``text_hash``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts ``SYMBOLS``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated 8-gram. A document fails the base rules if
    it has fewer than 20 words or more than 30% of them are repeated.

    Each remaining document is represented by seven statistics. ``distance`` is its Mahalanobis
    distance from the reweighted minimum covariance determinant (MCD) estimate for its ``lang`` and
    ``source``. It is rejected if the squared distance is strictly greater than the chi-square
    critical value for ``significance``.

    Models are fitted on the deduplicated feature vectors of all documents that pass the base rules.
    Large groups are hash-partitioned into blocks of about ``block_rows`` rows, whose inliers are
    pooled. Groups smaller than ``min_group`` fall back to the language-level estimate, then the
    corpus-level one. If the corpus is also too small, ``distance`` is null and only the base rules
    apply.

    Null text has no words and fails. A null language or source is a valid group key. Returns one
    row per input row regardless of ID, and ignores other columns.
    """
    counts = map_texts(
        docs,
        [*row_key_columns(), *[F.col(name).cast("string") for name in _GROUP_COLUMNS]],
        count_text,
        ", ".join(f"{name} bigint" for name in _COUNTS),
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    feature_vector = F.array(
        *[F.expr(statistic) / scale for statistic, scale in _STATISTICS]
    )
    counts = materialize(counts, "text-counts").withColumns(
        {"base_failed": F.expr(base_failed_sql), "point": feature_vector}
    )
    points = (
        counts.filter("NOT base_failed").select(*_GROUP_COLUMNS, "point").distinct()
    )
    models = _fit_group_models(materialize(points, "points"), min_group, block_rows)

    scored = skew_aware_join(counts, models, _GROUP_COLUMNS, null_is_key=True)
    scored = scored.withColumn(
        "distance", F.when(~F.col("base_failed"), _mahalanobis_distance())
    )
    is_inlier = F.col("distance") <= chi_square_quantile(1 - significance, _P) ** 0.5
    passes_quality = ~F.col("base_failed") & F.coalesce(is_inlier, F.lit(True))
    return scored.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        passes_quality.alias("kept"),
        "distance",
        "text_hash",
    )


def drop_low_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Drop documents rejected by ``evaluate_quality``, preserving all input columns."""
    return anti_join_documents(
        docs, evaluate_quality(docs, **options).filter("NOT kept")
    )


def count_text(texts: pa.Array) -> list[np.ndarray]:
    """Compute the counts used by the rules and statistics, one array per entry in ``_COUNTS``."""
    encoded = encode_utf8(texts)
    words = split_words(encoded, BY_SPACE)
    doc_indices = segment_ids(words.bounds)
    word_ids = factorize_words(words)
    is_adjacent_repeat = (word_ids[1:] == word_ids[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded]
    )
    # Exclude UTF-8 continuation bytes (0x80 to 0xBF) so that each code point is counted once.
    leading_bytes = [
        b for b in range(256) if BY_SPACE[b] != 0x20 and not 0x80 <= b < 0xC0
    ]
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": byte_counts[:, leading_bytes].sum(axis=1),
        "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_doc]
        ),
        "n_repeat_words": np.bincount(
            doc_indices[_is_repeated(doc_indices, word_ids)], minlength=len(texts)
        ),
        "n_lines": np.array([len(lines) for lines in lines_by_doc]),
        "n_capitals": byte_counts[:, ord("A") : ord("Z") + 1].sum(axis=1),
        "n_punctuation": byte_counts[:, list(_PUNCTUATION)].sum(axis=1),
        "n_stutters": np.bincount(
            doc_indices[1:][is_adjacent_repeat], minlength=len(texts)
        ),
    }
    return [counts[name] for name in _COUNTS]


def _is_repeated(doc_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    starts = ngram_starts(doc_indices, REPEAT_WINDOW)
    ngram_ids = factorize_rows(
        [doc_indices[starts], *(word_ids[starts + n] for n in range(REPEAT_WINDOW))]
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(doc_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _scope_keys() -> Column:
    """Build a row's group-, language- and corpus-level scope keys, which sort in that order."""
    scopes = (_GROUP_COLUMNS, ["lang"], [])
    return F.array(
        *[F.to_json(F.array(F.lit(str(n)), *keys)) for n, keys in enumerate(scopes)]
    )


def _fit_group_models(points: DataFrame, min_group: int, block_rows: int) -> DataFrame:
    """Fit ``centre`` and ``precision`` per group, using the most specific scope with enough rows."""
    groups = (
        points.groupBy(*_GROUP_COLUMNS)
        .count()
        .withColumn("scope", F.explode(_scope_keys()))
    )
    scope_sizes = groups.groupBy("scope").agg(F.sum("count").alias("size"))
    group_scopes = groups.join(
        scope_sizes.filter(F.col("size") >= min_group), "scope"
    ).groupBy(*_GROUP_COLUMNS)
    group_scopes = group_scopes.agg(
        F.min(F.struct("scope", "size")).alias("best")
    ).select(*_GROUP_COLUMNS, "best.*")
    group_scopes = materialize(group_scopes, "scopes")

    n_blocks = F.ceil(F.col("size") / block_rows).alias("n_blocks")
    scoped_points = points.select(F.explode(_scope_keys()).alias("scope"), "point")
    blocks = skew_aware_join(
        scoped_points,
        group_scopes.select("scope", n_blocks).distinct(),
        "scope",
        "inner",
    )
    blocks = blocks.select(
        "scope", F.pmod(F.xxhash64("point"), "n_blocks").alias("block"), "point"
    )
    pooled_moments = F.array(
        *[F.sum(F.col("moments")[i]) for i in range((_P + 1) ** 2)]
    )
    moments = (
        blocks.groupBy("scope", "block")
        .applyInArrow(_inlier_moments, "scope string, moments array<double>")
        .groupBy("scope")
        .agg(pooled_moments.alias("moments"))
    )
    models = materialize(moments, "moments").mapInArrow(
        _estimate_parameters,
        "scope string, centre array<double>, precision array<double>",
    )
    return materialize(
        skew_aware_join(group_scopes, models, "scope").drop("scope", "size"),
        "quality-models",
    )


def _inlier_moments(block: pa.Table) -> pa.Table:
    """Return the inliers' count, sums and cross-products as one matrix, additive across blocks."""
    points = as_matrix(block["point"])
    inliers = find_inliers(points[np.lexsort(points.T)])
    augmented = np.column_stack([np.ones(len(inliers)), inliers])
    return pa.table(
        {"scope": block["scope"][:1], "moments": [(augmented.T @ augmented).ravel()]}
    )


def _estimate_parameters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        moments = as_matrix(batch["moments"]).reshape(-1, _P + 1, _P + 1)
        means = moments / moments[:, :1, :1]
        centres = means[:, 0, 1:]
        covariances = (
            means[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :] + np.eye(_P)
        )
        precisions = matrix_rows(np.linalg.inv(covariances).reshape(len(batch), -1))
        yield pa.record_batch(
            {
                "scope": batch["scope"],
                "centre": matrix_rows(centres),
                "precision": precisions,
            }
        )


def _mahalanobis_distance() -> Column:
    deviations = [f"(point[{i}] - centre[{i}])" for i in range(_P)]
    terms = [
        f"{a} * precision[{i * _P + j}] * {b}"
        for i, a in enumerate(deviations)
        for j, b in enumerate(deviations)
    ]
    return F.expr(f"sqrt(abs({' + '.join(terms)}))")
