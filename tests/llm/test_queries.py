"""Test the built-in corpus queries against sample and empty tables."""

from __future__ import annotations

from functools import partial

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import create_documents_df, reference_components
from tests.support.tables import assert_same_rows, load
from tillbook.llm import queries
from tillbook.llm.documents import read_corpus_table
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.toxicity import score_severity, train_severity_model
from tillbook.llm.vocabulary import load_vocabulary
from tillbook.session import run_concurrently
from tillbook.sources.tables import table_path


def retention_rate(results, labels: list[dict], quality: int) -> float:
    kept_by_id = {row.doc_id: row.kept for row in results}
    return np.mean(
        [kept_by_id[label["doc_id"]] for label in labels if label["quality"] == quality]
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.secret_findings, queries.BASE_SECRETS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.quality_verdicts, queries.BASE_QUALITY_SQL),
    ],
    ids=["secrets", "overlap", "quality"],
)
def test_results_match_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(table_path(small_dir, name)).create_view(name)
        expected = conn.sql(statement).to_arrow_table()
    actual = query(spark, small_dir).toArrow().select(range(expected.num_columns))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in load(small_dir, "documents")]
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_dir), reference_components(rows)
    )


def test_token_ids_and_counts_match_tokenizer(spark, small_dir):
    encode = load_vocabulary().processor.encode
    expected = {
        doc["doc_id"]: encode(doc["text"]) for doc in load(small_dir, "documents")
    }
    encoded = queries.encoded_documents(spark, small_dir).filter("round_trip")
    assert {row.doc_id: row.token_ids for row in encoded.collect()} == expected
    counts = queries.document_token_counts(spark, small_dir)
    assert_same_rows(
        counts, [(doc_id, len(token_ids)) for doc_id, token_ids in expected.items()]
    )


def test_language_identification_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in load(medium_dir, "documents")}
    held_out = (
        queries.document_languages(spark, medium_dir).filter("held_out").collect()
    )
    assert len(held_out) == pytest.approx(len(labels) / 3, rel=0.15)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.quality_resample])
def test_keeps_high_quality_and_drops_low_quality_documents(spark, medium_dir, query):
    results = query(spark, medium_dir).collect()
    labels = load(medium_dir, "labels")
    assert retention_rate(results, labels, quality=1) >= 0.95
    assert retention_rate(results, labels, quality=0) <= 0.3


def test_detects_held_out_toxic_documents(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    labels = read_corpus_table(spark, medium_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = train_severity_model(docs, labels.filter("doc_id % 4 > 0"))
    predictions = {
        row.doc_id: row.toxic for row in score_severity(docs, model).collect()
    }
    held_out = labels.filter("doc_id % 4 = 0").collect()
    # Recall is limited: some held-out texts only use insults absent from the 300 training examples.
    assert np.mean([predictions[doc_id] for doc_id, grade in held_out if grade]) >= 0.75
    assert not any(predictions[doc_id] for doc_id, grade in held_out if not grade)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    input_dir = str(tmp_path)
    docs = create_documents_df(spark, [])
    docs.write.parquet(table_path(input_dir, "documents"))
    labels = docs.selectExpr("doc_id", "1 AS quality", "1 AS toxic")
    labels.write.parquet(table_path(input_dir, "labels"))
    docs.selectExpr("doc_id AS item_id", "text").write.parquet(
        table_path(input_dir, "benchmark")
    )
    jobs = [
        queries.document_languages,
        queries.quality_verdicts,
        lambda *_: scan_licenses(docs.withColumn("path", F.col("source"))),
        queries.near_duplicate_groups,
        queries.document_token_counts,
        queries.quality_resample,
        queries.secret_findings,
        queries.toxicity_scores,
        queries.encoded_documents,
        queries.benchmark_overlap,
        corpus_pipeline.run,
    ]

    def collect_rows(job):
        return job(spark, input_dir).collect()

    results = run_concurrently(spark, [partial(collect_rows, job) for job in jobs])
    assert results == [[]] * len(jobs)
