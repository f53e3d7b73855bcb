from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    reference_contamination,
    generate_text,
    with_clashing_columns,
)
from tillbook.llm.decontamination import find_contamination, gram_words, winnow
from tillbook.llm.words import mix64

ITEM_SCHEMA = "item_id bigint, text string"


def assert_matches_brute_force(spark, rows, items):
    benchmark = with_clashing_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    result = find_contamination(
        with_clashing_columns(create_documents_df(spark, rows)), benchmark
    ).collect()
    expected = [
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    ]
    actual = [(row.doc_id, row.n_words, row.hit_words, row.item_ids) for row in result]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(row.n_hit == len(row.hit_words) for row in result)
    assert all(row.contaminated == (row.n_hit > 0) for row in result)


def test_detects_full_ngram_matches_and_ignores_shorter_overlaps(spark):
    rng = Random(1)
    long_item = generate_text(rng, 40)
    short_item = generate_text(rng, 10)
    words = long_item.split()
    items = [
        (10, long_item),
        (9, long_item),
        (9, short_item),
        (3, "Quick—brown FOX"),
        (4, "zz"),
        (5, None),
    ]
    items += [(6, "?!"), (None, "no name here"), (7, "la " * 30), (7, "la " * 30)]
    texts = [" ".join(words[i : i + n]) for i in range(30) for n in (9, 10, 11)]
    texts += [
        None,
        "",
        long_item.upper().replace(" ", " _ "),
        short_item,
        "la " * 9,
        "la " * 500,
        "ZZ zzz",
    ]
    texts += ["the quick—brown fox!", "quick brown fox", "No name, here", "quick—brown"]
    texts += [
        f"{generate_text(rng, 40_000, 'de')} {long_item}",
        " ".join(words[:5]),
        " ".join(words[5:10]),
    ]
    rows = [*enumerate(texts), (None, long_item), (0, long_item), (0, long_item)]
    assert_matches_brute_force(spark, rows, items)


def test_matches_brute_force_with_frequent_hash_ties(spark):
    rng = Random(2)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(5, 25)]
    rows = [(n, " ".join(rng.choices("ab", k=n))) for n in range(120)]
    assert_matches_brute_force(spark, rows, items)


def test_common_phrase_does_not_cause_join_explosion(spark, tiny_tasks):
    # A cross join of these documents and benchmark items would produce 400 million pairs.
    phrase = "which one of the following statements best describes the"
    n = 20_000
    benchmark = spark.range(n).selectExpr(
        "id AS item_id", f"concat('{phrase} case', id) AS text"
    )
    docs = spark.range(n).selectExpr(
        "id AS doc_id", f"concat('{phrase} case', 5000 * id) AS text"
    )
    contaminated = find_contamination(docs, benchmark).filter("contaminated").collect()
    assert sorted((row.doc_id, row.n_hit, row.item_ids) for row in contaminated) == [
        (doc_id, 10, [5000 * doc_id]) for doc_id in range(4)
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_brute_force(spark, [(1, "some words"), (2, None)], [])


def test_winnowing_selects_one_third_of_ngrams_and_covers_every_window():
    hashes = mix64(np.arange(30_000, dtype=np.uint64))
    positions, _ = winnow(hashes, np.zeros(len(hashes), int), width=10)
    assert len(positions) / len(hashes) == pytest.approx(1 / 3, abs=0.01)
    assert np.diff(positions).max() <= 10 - gram_words(10) + 1
