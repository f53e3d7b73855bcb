from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tillbook.llm.language import FtrlParams, identify_language, train_language_model


def make_labelled_rows(seed: int, n_per_language: int, n_words: int) -> list[tuple]:
    rng = Random(seed)
    languages = list(SYLLABLES) * n_per_language
    return [
        (i, generate_text(rng, n_words, lang), lang, "web")
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "xx", None),
        (1, "12 34", "xx", None),
        (1, "unlabelled", None, None),
    ]
    return train_language_model(
        with_clashing_columns(
            create_documents_df(spark, make_labelled_rows(1, 60, 50) + edge_cases)
        )
    )


def test_classifies_short_unseen_texts(spark, model):
    rows = make_labelled_rows(2, 100, 3)
    predictions = identify_language(create_documents_df(spark, rows), model).collect()
    assert model.languages == ("de", "en", "fr")
    assert (
        np.mean([row.lang_pred == rows[row.doc_id][2] for row in predictions]) >= 0.97
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = Random(3)
    long_text = (
        f"{generate_text(rng, 2_000, 'en').split()[0]} " * 3_000
        + generate_text(rng, 40_000, "fr")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 😀"),
        (4, long_text),
        (4, long_text),
        (None, "語"),
    ]
    predictions = identify_language(
        with_clashing_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert [row.lang_pred for row in predictions[:5]] == [
        "und",
        "und",
        "und",
        "fr",
        "fr",
    ]
    assert predictions[5].lang_pred in model.languages
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert predictions[5].score < 0.7 < predictions[3].score <= 1


def test_confidence_is_calibrated_with_noisy_labels(spark):
    rng = Random(4)
    rows = [
        (i, text, lang if rng.random() < 0.7 else rng.choice(list(SYLLABLES)), source)
        for i, text, lang, source in make_labelled_rows(5, 900, 30)
    ]
    model = train_language_model(
        create_documents_df(spark, rows[:2100]), sample_per_language=600
    )
    predictions = identify_language(
        create_documents_df(spark, rows[2100:]), model
    ).collect()
    accuracy = np.mean([row.lang_pred == rows[row.doc_id][2] for row in predictions])
    assert accuracy > 0.75
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.07
    )


def test_single_training_document_produces_single_language_model(spark):
    docs = create_documents_df(spark, [(1, "seul", "fr", None)])
    assert tuple(identify_language(docs, train_language_model(docs)).first()) == (
        1,
        "fr",
        1.0,
    )


def test_ftrl_regularization_zeroes_small_weights_and_shrinks_large_ones():
    z = np.array([-0.5, 0.5, -3.0, 3.0])
    n = np.full(4, 4.0)
    assert FtrlParams(alpha=1, beta=1, l1=1, l2=1).weights(z, n).tolist() == [
        0,
        0,
        0.5,
        -0.5,
    ]
