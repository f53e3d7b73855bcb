from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_on_whitespace
from tillbook.llm.batches import chunk_batches
from tillbook.llm.words import (
    BY_SPACE,
    hash_words,
    factorize_words,
    split_words,
    encode_utf8,
    word_ngrams,
)

TEXTS = st.lists(
    st.none() | st.text("aab \n\t\x00é😀\xa0", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_and_codes_map_one_to_one_to_words(texts):
    words = split_words(encode_utf8(pa.array(texts, pa.string())), BY_SPACE)
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert np.diff(words.bounds).tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    for codes in (hash_words(words).tolist(), factorize_words(words).tolist()):
        assert len(set(zip(expected, codes))) == len(set(expected)) == len(set(codes))


def test_long_word_hashes_depend_on_last_byte_and_block_order():
    words = [b"x" * 5000 + b"a", b"x" * 5000 + b"b", b"12345678" * 2 + b"abcdefgh"]
    words.append(b"12345678" + b"abcdefgh" + b"12345678")
    assert len(set(hash_words(split_words(words, BY_SPACE)))) == 4


def test_ngrams_do_not_cross_document_boundaries():
    doc_indices, hashes = word_ngrams(
        split_words([b"a b", b"", b"c", b"a b"], BY_SPACE), longest=2
    )
    assert np.bincount(doc_indices).tolist() == [3, 0, 1, 3]
    assert set(hashes[doc_indices == 0]) == set(hashes[doc_indices == 3])


def test_chunking_preserves_rows_and_limits_chunk_size():
    texts = ["a" * 30, None, "", "b" * 500, *["c" * 40] * 10]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in chunk_batches([batch, batch[:0]], size=100)
    ]
    assert [text for chunk_texts in chunks for text in chunk_texts] == texts
    assert all(
        sum(len(text or "") for text in chunk_texts[:-1]) <= 100
        for chunk_texts in chunks
    )
