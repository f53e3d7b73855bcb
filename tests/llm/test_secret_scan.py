"""Tests for secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, with_clashing_columns
from tests.support.tables import assert_same_rows, physical_plan
from tillbook.llm.secret_scan import (
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
    search_index,
    build_trigram_index,
)
from tillbook.llm.trigrams import MATCH_ALL, trigram_query

HEX = "0123456789abcdef"
SAMPLE_SECRETS = [
    f'API_KEY" : \'{"X" * 12}\'',
    "AKIA" + "Z" * 14,
    HEX,
    f"-----BEGIN RSA PRIVATE KEY-----\n{'Z' * 64}\n-----END RSA PRIVATE KEY-----",
    "ghp_" + "Z" * 36,
    "xoxb-" + "Z" * 10,
    "AIza" + "Z" * 35,
    "sk_live_" + "Z" * 16,
    f"eyJ{'Z' * 8}.eyJ{'Z' * 8}.{'Z' * 8}",
    "https://user:made-up@example.com",
]


def reference_spans(text: str | None, rules=RULES) -> tuple:
    matches = [
        (
            match.start(),
            rule_index,
            rule.kind,
            match.end(),
            match.start(rule.secret_group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.secret_group]) >= rule.min_length
    ]
    return tuple(
        (kind, start, end, secret_start)
        for start, _, kind, end, secret_start in sorted(matches)
    )


def matches_trigram_query(query, text: str) -> bool:
    return any(all(trigram in text.lower() for trigram in clause) for clause in query)


def test_spans_match_brute_force_scan(spark):
    rng = Random(1)
    fragments = [
        "token",
        "PassWd",
        "apikey",
        "=",
        " : ",
        '"',
        " ",
        " 😀é ",
        "\n",
        HEX,
        HEX[1:],
        "AKIA",
    ]
    texts = [
        None,
        "",
        "ab",
        *SAMPLE_SECRETS,
        " ".join(SAMPLE_SECRETS),
        "AKIA" + "Z" * 13,
    ]
    texts += [
        "token=" + "x" * 11,
        "token=token=" + "x" * 5,
        "token=secret: " + "x" * 12,
    ]
    texts += [
        "to\N{KELVIN SIGN}en=" + "x" * 12,
        "😀 " * 100_000 + HEX,
        f"é secret={HEX} " * 5_000,
    ]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(200)]
    rows = [
        *enumerate(texts, start=-70),
        (None, SAMPLE_SECRETS[0]),
        (5, HEX),
        (5, SAMPLE_SECRETS[1]),
    ]
    spans_df = find_secrets(with_clashing_columns(create_documents_df(spark, rows)))
    actual = [(row.doc_id, tuple(map(tuple, row.spans))) for row in spans_df.collect()]
    assert_same_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])
    assert [reference_spans(text)[0][0] for text in SAMPLE_SECRETS] == [
        rule.kind for rule in RULES
    ]
    assert not re.search("Python|Arrow|Pandas", physical_plan(spans_df))


def test_redaction_replaces_only_secrets(spark):
    cases = [
        (None, None),
        ("", ""),
        ("nothing to hide é", "nothing to hide é"),
        (f'😀 token = "{HEX}" é {HEX}', '😀 token = "[SECRET]" é [SECRET]'),
        (f"secret=Z{HEX}Z{HEX}Z, then", "secret=[SECRET], then"),
        ("https://user:made-up@example.com", "https://user:[SECRET]@example.com"),
        (f"{HEX} é " * 3_000, "[SECRET] é " * 3_000),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [(i // 2, text) for i, (text, _) in enumerate(cases)]
        )
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(redacted_df.select("text"), [(text,) for _, text in cases])


def test_postings_are_intersected_within_a_document(spark):
    rows = [
        (1, "a TOKEN"),
        (2, "tok"),
        (3, "oke ken"),
        (200, "ken tok oke"),
        (-5, "secret"),
    ]
    queries = {0: trigram_query("token"), 1: trigram_query("secret|tok")}
    candidates = search_index(
        build_trigram_index(create_documents_df(spark, rows)), queries
    ).collect()
    expected = {1: [0, 1], 2: [1], 200: [0, 1], -5: [1]}
    assert {row.posting_id: sorted(row.numbers) for row in candidates} == expected


def test_rules_without_trigrams_fall_back_to_full_scan(spark):
    spans_df = find_secrets(
        create_documents_df(spark, [(1, "é 1234"), (2, None)]),
        [Rule("pin", r"\p{N}{4}")],
    )
    assert [list(map(tuple, row.spans)) for row in spans_df.collect()] == [
        [("pin", 2, 6, 2)],
        [],
    ]


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        ("api_?key", ["api pik ike key", "api pi_ i_k _ke key"]),
        ("abc.*(def|xyz)", ["abc def", "abc xyz"]),
        ("(abc)+d?", ["abc"]),
    ],
)
def test_trigram_query_extracts_required_trigrams(pattern, clauses):
    assert trigram_query(pattern) == {frozenset(clause.split()) for clause in clauses}


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "abc|x", "(abc)*", r"\p{L}abc", "[a[b]]cd", "(?iu)kkk", "éabé"],
)
def test_trigram_query_falls_back_to_match_all(pattern):
    assert trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "ab", "Abc", "bca", "[ab]", "[^a]", ".", r"\b", "(?=a)"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{2,4}", "{4}"]),
        ),
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(PATTERNS, st.integers())
def test_trigram_query_has_no_false_negatives(pattern, seed):
    query, rng = trigram_query(pattern), Random(seed)
    for _ in range(60):
        text = "".join(rng.choices(["a", "b", "ab", "Abc", "bca"], k=6))
        if match := re.search(pattern, text):
            assert matches_trigram_query(query, match[0])
