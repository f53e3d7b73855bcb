"""SentencePiece encoding (shared-prefix Viterbi) and decoding."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import list_array, map_texts
from tillbook.llm.vocabulary import (
    SPACE_MARKER,
    INITIAL_STATE,
    WORD_CHUNK_BYTES,
    Match,
    Vocabulary,
    WordCache,
)
from tillbook.llm.words import offsets

_ID_CHUNK_SIZE = 1_000_000
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``token_ids`` excludes BOS and EOS tokens. ``round_trip`` is true if decoding reproduces the
    input. It is false if the model's normalisation changes the text, or if the text contains a
    literal space marker (U+2581).

    Null or empty text has no tokens and counts as a successful round trip. See
    ``Vocabulary.stepper`` for tie-breaking between segmentations. Returns one row per input row,
    ignores other columns and requires no shuffle.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        n_tokens = pc.list_value_length(ids).cast(pa.int64())
        return [ids, n_tokens, pc.equal(decoder(ids), texts.fill_null(""))]

    result_schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return map_texts(docs, ["doc_id"], encode_batch, result_schema, WORD_CHUNK_BYTES)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null or empty lists decode to empty text, and control tokens are skipped. Null and out-of-range
    IDs map to the unknown token. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = Decoder(vocabulary)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offsets = offsets(
                pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            )
            chunk_starts = np.flatnonzero(
                np.diff(row_offsets[:-1] // _ID_CHUNK_SIZE, prepend=-1)
            )
            for start, end in pairwise([*chunk_starts, batch.num_rows]):
                doc_ids, token_ids = batch.slice(start, end - start).columns
                yield pa.record_batch({"doc_id": doc_ids, "text": decoder(token_ids)})

    tokens_df = encoded_df.select("doc_id", F.col("token_ids").cast("array<int>"))
    return tokens_df.mapInArrow(
        decode_batches, f"doc_id {tokens_df.dtypes[0][1]}, text string"
    )


class Encoder:
    """Encodes arrays of texts, segmenting each distinct word once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._memory = WordCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        unique_words, word_ids, doc_offsets = self._vocabulary.marked_words(texts)
        packed = self._memory.recall(unique_words, self.walk_trie)
        ids = np.frombuffer(b"".join(packed), np.int32)
        word_tokens = list_array(
            offsets(list(map(len, packed))) // ids.itemsize, ids
        ).take(word_ids)
        return list_array(
            word_tokens.offsets.to_numpy()[doc_offsets], word_tokens.values
        )

    @cached_property
    def _matches_by_prefix(self) -> dict[str, list[Match] | None]:
        """Map each piece prefix to the pieces that are suffixes of it. Values are computed lazily."""
        pieces = self._vocabulary.scores
        return dict.fromkeys(
            piece[:n] for piece in pieces for n in range(1, len(piece) + 1)
        )

    def walk_trie(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its packed token IDs, running one Viterbi step per trie node.

        Iterating in sorted order traverses the words' trie depth-first. Stacks track the path to
        the current node, so each word reuses the forward scores of its common prefix with the
        previous word.
        """
        vocabulary = self._vocabulary
        matches_by_prefix = self._matches_by_prefix
        viterbi_step = vocabulary.stepper()
        token_ids = vocabulary.token_ids
        # For each node, track the longest suffix of its path that could be a prefix of a piece.
        states = [INITIAL_STATE]
        suffixes = [""]
        prev_word = ""
        for word in sorted(words):
            prefix_len = min(len(prev_word), len(word))
            for i, (prev_char, curr_char) in enumerate(zip(prev_word, word)):
                if prev_char != curr_char:
                    prefix_len = i
                    break
            del states[prefix_len + 1 :], suffixes[prefix_len + 1 :]
            for character in word[prefix_len:]:
                suffix = suffixes[-1] + character
                while len(suffix) > 1 and suffix not in matches_by_prefix:
                    suffix = suffix[1:]
                matches = matches_by_prefix.get(suffix)
                if matches is None:
                    matches = matches_by_prefix[suffix] = vocabulary.matches_ending(
                        suffix
                    )
                suffixes.append(suffix)
                states.append(viterbi_step(states, matches))
            prev_word = word

            reversed_ids, position = [], len(word)
            while position:
                _, piece, token_count = states[position]
                position -= len(piece)
                if token_count > states[position][2]:
                    reversed_ids += reversed(token_ids(piece))
            yield word, array("i", reversed_ids[::-1]).tobytes()


class Decoder:
    """Decodes arrays of token ID lists by concatenating each token's bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        processor = vocabulary.processor
        self._unknown = processor.unk_id()
        token_bytes = [b""] * processor.get_piece_size()
        token_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        for byte, token_id in enumerate(vocabulary.byte_ids):
            token_bytes[token_id] = bytes([byte])
        first_token_bytes = list(token_bytes)
        for piece, token_id in vocabulary.ids.items():
            first_piece = (
                piece.removeprefix(SPACE_MARKER) if vocabulary.adds_mark else piece
            )
            token_bytes[token_id] = piece.replace(SPACE_MARKER, " ").encode()
            first_token_bytes[token_id] = first_piece.replace(
                SPACE_MARKER, " "
            ).encode()
        self._is_visible = np.array([bool(value) for value in token_bytes])
        # A text's first piece uses the second half of the table, which omits the leading space
        # marker added during encoding.
        self._surfaces = pa.array(token_bytes + first_token_bytes, pa.binary())

    def __call__(self, lists: pa.Array) -> pa.Array:
        vocab_size = len(self._is_visible)
        doc_offsets = offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
        ids = lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        visible_positions = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_positions = visible_positions[
            np.searchsorted(visible_positions, doc_offsets[:-1])
        ]
        ids[first_positions[first_positions < doc_offsets[1:]]] += vocab_size
        joined = pc.binary_join(list_array(doc_offsets, self._surfaces.take(ids)), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in joined.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE.sub("�", text) for text in escaped], pa.string()
            )
