"""Synthetic documents and plain-Python reference implementations for the corpus tests."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "fr": "eau oi é è ai ou que ier eux aux ç ment".split(),
    "de": "sch ung ge be ver keit ü ä ß pf tz lich".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row node text_hash kept count bucket tile group point scope spans numbers posting_id bytes at "
    "trigram seeds terms grade draw order lines match score rank token_ids n_words _salt _word"
).split()


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate synthetic sentences averaging a few dozen words per line."""
    lengths = (rng.randint(1, 4) for _ in range(n_words))
    words = ["".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    full_rows = [
        (*(*row, "en", "web")[:4], row[1] and len(row[1]) or 0) for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("clash") for name in CLASHING_COLUMNS if name not in docs.columns}
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_components(
    rows: list[tuple[int, str | None]],
) -> list[tuple[int, int, int, bool]]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in rows:
        words = split_on_whitespace(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles[i]), min(components[i]), i == min(components[i]))
        for i in shingles
    ]


def reference_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, list[int], list[int]]:
    """Return the word count, matched positions and matched item IDs using a brute-force search."""

    def split_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})
