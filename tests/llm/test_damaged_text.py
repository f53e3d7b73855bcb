"""Test that invalid UTF-8 bytes are treated as the replacement character U+FFFD."""

from __future__ import annotations

import pytest

from tests.llm.support import reference_components, reference_quality_counts
from tests.support.tables import assert_same_rows
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.language import identify_language, train_language_model
from tillbook.llm.near_duplicates import find_near_duplicates
from tillbook.llm.pieces import decode, encode
from tillbook.llm.quality_rules import BASE_COUNTS, evaluate_quality
from tillbook.llm.secret_scan import redact_secrets
from tillbook.llm.vocabulary import load_vocabulary

# The invalid bytes and the password are synthetic test data.
PASSWORD = "Correct-Horse-Battery"
INVALID_UTF8_TEXTS = [
    b"caf\xe9 \xff\xfe cr\xe8me one two three four five six seven eight nine ten \xc3",
    b"caf\xe8 \xfe\xff cr\xe9me one two three four five six seven eight nine ten \xc3 more",
    b"\x80\x80\x80 br\xfbl\xe9e password=" + PASSWORD.encode() + b" and so on",
]
REPAIRED_ROWS = [
    (doc_id, text.decode(errors="replace"))
    for doc_id, text in enumerate(INVALID_UTF8_TEXTS)
]


@pytest.fixture(scope="module")
def docs(spark):
    raw_df = spark.createDataFrame(
        list(enumerate(INVALID_UTF8_TEXTS)), "doc_id bigint, raw binary"
    ).coalesce(1)
    return raw_df.selectExpr(
        "doc_id", "string(raw) AS text", "'fr' AS lang", "'web' AS source"
    )


def test_fully_redacts_secret_after_invalid_bytes(docs):
    secret_doc_id, secret_text = REPAIRED_ROWS[-1]
    expected = [
        *enumerate(INVALID_UTF8_TEXTS[:-1]),
        (secret_doc_id, secret_text.replace(PASSWORD, "[SECRET]").encode()),
    ]
    redacted = redact_secrets(docs).selectExpr("doc_id", "binary(text)").collect()
    assert sorted((doc_id, bytes(text)) for doc_id, text in redacted) == expected


def test_detects_contamination_next_to_invalid_bytes(spark, docs):
    item_text = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(7, item_text)], "item_id bigint, text string")
    result = find_contamination(docs, benchmark).select("doc_id", "n_hit")
    assert_same_rows(result, [(0, 10), (1, 10), (2, 0)])


def test_language_training_and_prediction_handle_invalid_bytes(docs):
    predictions = identify_language(docs, train_language_model(docs, epochs=1))
    assert_same_rows(
        predictions.select("lang_pred"), [("fr",)] * len(INVALID_UTF8_TEXTS)
    )


def test_detects_near_duplicates_with_different_invalid_bytes(docs):
    assert_same_rows(
        find_near_duplicates(docs).drop("text_hash"),
        reference_components(REPAIRED_ROWS),
    )


def test_counts_and_tokens_match_repaired_text(docs):
    counts = evaluate_quality(docs).select("doc_id", *BASE_COUNTS)
    assert_same_rows(
        counts,
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in REPAIRED_ROWS],
    )
    vocabulary = load_vocabulary()
    assert_same_rows(decode(encode(docs, vocabulary), vocabulary), REPAIRED_ROWS)
