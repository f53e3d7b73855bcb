"""Check token counting, encoding and decoding against the SentencePiece library."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import create_documents_df, generate_text, with_clashing_columns
from tests.support.tables import assert_same_rows
from tillbook.llm.pieces import Decoder, Encoder, decode, encode
from tillbook.llm.token_counts import TokenCounter, count_tokens
from tillbook.llm.vocabulary import Vocabulary, load_vocabulary

TEXT_FRAGMENTS = [
    *"aabet .,\n\r\t\x00é😀𝔘▁1",
    "  ",
    "the",
    "ing",
    "...",
    "<s>",
    "<0x41>",
    "====",
    "});",
]
TEXTS = st.lists(
    st.text(max_size=20) | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
)


def load_public_model() -> ModelProto:
    return ModelProto.FromString(load_vocabulary().processor.serialized_model_proto())


def make_unigram_vocabulary(score_fn, *, byte_fallback: bool = True) -> Vocabulary:
    """Build a unigram vocabulary from the public model's pieces, using synthetic scores."""
    proto = load_public_model()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    for piece_id, piece in enumerate(proto.pieces):
        if piece.type == piece.NORMAL:
            piece.score = score_fn(piece_id)
        elif piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    return Vocabulary(proto)


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def tools(request):
    if request.param == "bpe":
        vocabulary = load_vocabulary()
    else:
        # Use only three distinct scores across 32,000 pieces to force frequent ties.
        vocabulary = make_unigram_vocabulary(
            lambda n: -1 - n % 3, byte_fallback=request.param == "unigram"
        )
    return (
        vocabulary.processor,
        Encoder(vocabulary),
        TokenCounter(vocabulary),
        Decoder(vocabulary),
    )


@settings(deadline=None, database=None, max_examples=200)
@given(texts=TEXTS)
def test_token_ids_and_counts_match_sentencepiece(tools, texts):
    processor, encoder, counter, _ = tools
    expected = processor.encode(texts, num_threads=1)
    assert encoder(pa.array(texts)).to_pylist() == expected
    assert counter(pa.array(texts))[0].tolist() == list(map(len, expected))


def test_tokenization_of_random_piece_sequences_matches_sentencepiece(tools):
    processor, encoder, counter, _ = tools
    rng = Random(1)
    texts = [
        processor.decode(rng.choices(range(259, 32_000), k=30)) for _ in range(500)
    ]
    expected = processor.encode(texts, num_threads=1)
    assert encoder(pa.array(texts)).to_pylist() == expected
    assert counter(pa.array(texts))[0].tolist() == list(map(len, expected))


@settings(deadline=None, database=None, max_examples=200)
@given(
    lists=st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1)
)
def test_decoding_matches_sentencepiece(tools, lists):
    processor, _, _, decoder = tools
    decoded = decoder(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [processor.decode(ids) or "" for ids in lists]


def test_score_rounding_on_near_ties_matches_sentencepiece():
    vocabulary = make_unigram_vocabulary(lambda n: -0.1 * (1 + n % 7))
    words = generate_text(Random(2), 5_000).split()
    expected = vocabulary.processor.encode(words, num_threads=1)
    assert Encoder(vocabulary)(pa.array(words)).to_pylist() == expected


def test_shared_prefix_is_scored_once(monkeypatch):
    vocabulary, step_calls = load_vocabulary(), []
    step = vocabulary.stepper()
    monkeypatch.setattr(
        vocabulary, "stepper", lambda: lambda *args: step_calls.append(1) or step(*args)
    )
    words = ["▁token", "▁tokens", "▁took", "▁tokenize"]
    dict(Encoder(vocabulary).walk_trie(words))
    assert len(step_calls) == len(
        {word[:n] for word in words for n in range(1, len(word) + 1)}
    )


def test_counts_encodes_and_decodes_dataframes(spark):
    vocabulary = load_vocabulary()
    texts = [
        None,
        "",
        "  two  spaces ",
        "😀\x00",
        generate_text(Random(3), 50_000, "fr"),
        "ab" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "again"), (2, "again"), (2, "again")]
    docs_df = with_clashing_columns(create_documents_df(spark, [*rows, (9, "a▁b")]))
    expected = [
        (doc_id, tuple(vocabulary.processor.encode(text or "")))
        for doc_id, text in [*rows, (9, "a▁b")]
    ]
    assert_same_rows(
        count_tokens(docs_df, vocabulary),
        [(doc_id, len(ids)) for doc_id, ids in expected],
    )

    encoded_df = encode(docs_df, vocabulary)
    actual = [
        (doc_id, tuple(ids), n, round_trips)
        for doc_id, ids, n, round_trips in encoded_df.collect()
    ]
    assert_same_rows(
        actual, [(doc_id, ids, len(ids), doc_id != 9) for doc_id, ids in expected]
    )
    decoded_df = decode(with_clashing_columns(encoded_df), vocabulary)
    assert_same_rows(
        decoded_df, [*[(doc_id, text or "") for doc_id, text in rows], (9, "a b")]
    )


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    rows = [(1, None), (2, [None, -1, 32_000])]
    encoded_df = spark.createDataFrame(
        rows, "doc_id int, token_ids array<bigint>"
    ).coalesce(1)
    assert_same_rows(decode(encoded_df, load_vocabulary()), [(1, ""), (2, " ⁇ " * 3)])


def test_rejects_pieces_that_span_words():
    proto = load_public_model()
    proto.pieces.add(piece="of▁the")
    with pytest.raises(ValueError, match="span words"):
        Vocabulary(proto)
