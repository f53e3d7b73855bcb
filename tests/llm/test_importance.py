from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import log
from random import Random

import pytest

from tests.llm.support import (
    create_documents_df,
    split_on_whitespace,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows
from tillbook.llm.importance import gumbel_top_k, importance_weights


def ngrams(text: str | None) -> list:
    words = split_on_whitespace(text)
    return [*words, *pairwise(words)]


def test_weights_equal_ngram_log_likelihood_ratio(spark):
    rng, n_buckets = Random(1), 2**20
    texts = [" ".join(rng.choices("abcd", k=n)) for n in (*range(1, 30), 50_000)]
    raw_rows = [*enumerate([None, "", *texts]), (None, "a b"), (None, "a b")]
    target_rows = [(1, "a b a b c"), (2, None), (3, "b a")]

    def fit_ngram_model(rows):
        counts = Counter(ngram for _, text in rows for ngram in ngrams(text))
        total = counts.total()
        return lambda ngram: log(0.99 * counts[ngram] / total + 0.01 / n_buckets)

    target_log_prob = fit_ngram_model(target_rows)
    raw_log_prob = fit_ngram_model(raw_rows)
    expected = [
        sum(target_log_prob(g) - raw_log_prob(g) for g in ngrams(text))
        for _, text in raw_rows
    ]
    tables = (
        with_clashing_columns(create_documents_df(spark, rows))
        for rows in (raw_rows, target_rows)
    )
    weights = importance_weights(*tables, n_buckets=n_buckets).collect()
    assert [row.log_weight for row in weights] == pytest.approx(expected)


def test_empty_target_produces_zero_log_weights(spark):
    weights = importance_weights(
        create_documents_df(spark, [(1, "a b")]), create_documents_df(spark, [])
    )
    assert [row.log_weight for row in weights.collect()] == [0]


def test_sample_has_exact_size_follows_weights_and_is_deterministic(spark):
    weights = spark.range(60_000).selectExpr(
        "id AS doc_id", "0L AS text_hash", "ln(1 + 3 * (id % 2)) AS log_weight"
    )
    sample = (
        gumbel_top_k(weights, 2_000)
        .filter("selected")
        .select("doc_id", "rank")
        .collect()
    )
    assert sorted(row["rank"] for row in sample) == list(range(1, 2_001))
    assert sum(row.doc_id % 2 for row in sample) / 2_000 == pytest.approx(0.8, abs=0.03)
    repartitioned_sample = gumbel_top_k(weights.repartition(5), 2_000).filter(
        "selected"
    )
    assert_same_rows(repartitioned_sample.select("doc_id", "rank"), sample)


def test_tied_duplicate_rows_do_not_exceed_sample_size(spark):
    weights = spark.range(5).selectExpr(
        "bigint(NULL) doc_id", "0L text_hash", "0D log_weight"
    )
    assert sorted(row.selected for row in gumbel_top_k(weights, 2).collect()) == [
        0,
        0,
        0,
        1,
        1,
    ]
