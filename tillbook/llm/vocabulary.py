"""A SentencePiece vocabulary and a Viterbi step that reproduces its tokenizer's segmentation.

A unigram model selects the highest-scoring path. A BPE model defines no path score, but the same
recurrence applies with restricted transitions: a sequence of pieces is the BPE tokenization of a
text if and only if BPE leaves every adjacent pair unchanged (Berglund and van der Merwe, 2023).
Only one path then reaches each position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import pairwise
from math import inf
from struct import Struct
from sys import intern
from typing import TypeVar

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tillbook.llm.words import slice_buffer, offsets, encode_utf8

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger chunks contain more duplicate words, and only distinct words are segmented.
WORD_CHUNK_BYTES = 4 * 1024 * 1024

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 300_000
_MAX_CACHED_CHARACTERS = 4_000_000

# The best path to a position: (score, last piece, token count).
State = tuple[float, str, int]
INITIAL_STATE: State = (0.0, "", 0)
# A piece ending at a position: (text, length, score, token count, transition cache). The cache maps
# each preceding piece seen so far to whether BPE allows that transition.
Match = tuple[str, int, float, int, dict[str, bool]]

Result = TypeVar("Result")


class Vocabulary:
    """The pieces of a unigram or BPE model."""

    def __init__(self, proto: ModelProto) -> None:
        _validate_model(proto)
        normal_pieces = [
            (i, p) for i, p in enumerate(proto.pieces) if p.type == p.NORMAL
        ]
        self.processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.ids = {p.piece: i for i, p in normal_pieces}
        self.scores = {p.piece: p.score for _, p in normal_pieces}
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.is_bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.adds_mark = proto.normalizer_spec.add_dummy_prefix
        self.byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == p.BYTE]
        self._may_follow: dict[str, dict[str, bool]] = {}
        self._n_pairs = 0
        self._stages: dict[str, list[tuple[float, str, str]]] = {}

    def marked_words(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Normalise the texts and split them at space markers and punctuation no piece can span.

        Returns the dictionary-encoded words: the distinct words, the dictionary index of each
        occurrence, and each text's offset into those indices.
        """
        normalised = [
            self.processor.normalize(text) if text else b""
            for text in encode_utf8(texts)
        ]
        text_offsets = offsets([len(text) for text in normalised])
        joined = b"".join(normalised)
        data, (lead, middle, last) = (
            np.frombuffer(joined, np.uint8),
            SPACE_MARKER.encode(),
        )
        markers = np.flatnonzero(
            (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == last)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[markers[np.diff(markers, prepend=-4) != 3]] = is_boundary[
            text_offsets
        ] = True
        bounds = np.flatnonzero(is_boundary)
        words = slice_buffer(joined, bounds).dictionary_encode()
        distinct = words.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        return (
            distinct.tolist(),
            words.indices.to_numpy(),
            np.searchsorted(bounds, text_offsets),
        )

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Mask of byte pairs that occur in no piece and end in an in-vocabulary ASCII character."""
        can_split = np.zeros((256, 256), bool)
        can_split[:, [code for code in range(128) if chr(code) in self.scores]] = True
        for pair in {
            pair for piece in self.scores for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        return can_split.ravel()

    def token_ids(self, piece: str) -> tuple[int, ...]:
        """Return a piece's token IDs, using byte fallback for unknown characters if available."""
        if piece in self.ids:
            return (self.ids[piece],)
        if self.byte_ids:
            return tuple(self.byte_ids[byte] for byte in piece.encode())
        return (self.processor.unk_id(),)

    def matches_ending(self, text: str) -> list[Match]:
        """Return suffix matches of ``text``, longest first, always including its last character."""
        suffixes = [
            text[start:]
            for start in range(len(text) - 1)
            if text[start:] in self.scores
        ]
        return [
            (
                piece,
                len(piece),
                self.scores.get(piece, self.unknown_score),
                len(self.token_ids(piece)),
                self._may_follow.setdefault(piece, {}),
            )
            for piece in map(intern, [*suffixes, text[-1]])
        ]

    def stepper(self) -> Callable[[list[State], Sequence[Match]], State]:
        """Return the Viterbi step, which maps prior states and suffix matches to the next state.

        As in the tokenizer, scores accumulate in single precision and ties go to the path with the
        longest last piece. Without byte fallback, consecutive unknown characters share one ID.
        Scores reset for each word, so a word's segmentation does not depend on its position.
        """
        is_stable = self._is_stable
        scores = self.scores
        float32 = Struct("f")

        def unigram_step(states: list[State], matches: Sequence[Match]) -> State:
            best = None
            for piece, length, score, n_ids, _ in matches:
                total, _, count = states[-length]
                (total,) = float32.unpack(float32.pack(total + score))
                if best is None or total > best[0]:
                    best = total, piece, count + n_ids
            return best

        def bpe_step(states: list[State], matches: Sequence[Match]) -> State:
            for piece, length, score, n_ids, transition_cache in matches:
                total, previous, count = states[-length]
                allowed = transition_cache.get(previous)
                if allowed or allowed is None and is_stable(previous, piece):
                    return total + score, piece, count + n_ids
            raise AssertionError("BPE segments every text")

        def step_and_merge_unknowns(
            states: list[State], matches: Sequence[Match]
        ) -> State:
            total, piece, count = step(states, matches)
            both_unknown = (
                len(states) > 1 and piece not in scores and states[-1][1] not in scores
            )
            return total, piece, count - both_unknown

        step = bpe_step if self.is_bpe else unigram_step
        return step if self.byte_ids else step_and_merge_unknowns

    def _is_stable(self, previous: str, piece: str) -> bool:
        """Check whether BPE tokenizes the concatenation of two pieces back into the same pair.

        Replays both pieces' merges in score order, breaking ties in favour of the left piece,
        and returns False as soon as a merge across the boundary would take priority.
        """
        self._n_pairs += 1
        if self._n_pairs % _MAX_CACHED_PAIRS == 0:
            for transition_cache in self._may_follow.values():
                transition_cache.clear()
        right = self._merges(piece)
        stable = right[-1][1] == piece
        if stable and previous:
            left, i, j = self._merges(previous), 0, 0
            while True:
                (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                    left[i],
                    right[j],
                )
                boundary_score = self.scores.get(left_symbol + right_symbol, -inf)
                stable = boundary_score <= left_score or boundary_score < right_score
                if not stable or left_score == right_score == -inf:
                    break
                i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        self._may_follow[piece][previous] = stable
        return stable

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE stage of one piece."""
        stages = self._stages.get(piece)
        if stages is None:
            symbols, stages = list(piece), []
            while not stages or stages[-1][0] > -inf:
                pair_scores = [
                    self.scores.get(a + b, -inf) for a, b in pairwise(symbols)
                ] or [-inf]
                stages.append((max(pair_scores), symbols[0], symbols[-1]))
                index = pair_scores.index(stages[-1][0])
                symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
            self._stages[piece] = stages
        return stages


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The vocabulary is serialised with the task closure, so executors don't need the file.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        return Vocabulary(ModelProto.FromString(file.read()))


def _validate_model(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("only unigram and BPE models are supported")
    for piece in proto.pieces:
        if piece.type in (piece.USER_DEFINED, piece.UNUSED):
            raise ValueError(
                f"user-defined and unused pieces are not supported: {piece.piece!r}"
            )
        if re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece.piece):
            raise ValueError(
                f"pieces that span words are not supported: {piece.piece!r}"
            )


class WordCache:
    """Per-task cache of results by word, cleared when the cached words exceed a character limit."""

    def __init__(self) -> None:
        self._results: dict = {}
        self._characters = 0

    def recall(
        self,
        words: list[str],
        compute: Callable[[list[str]], Iterable[tuple[str, Result]]],
    ) -> list[Result]:
        """Return each word's result. ``compute`` yields (word, result) pairs for cache misses."""
        if self._characters > _MAX_CACHED_CHARACTERS:
            self._results, self._characters = {}, 0
        results = self._results
        misses = [word for word in words if word not in results]
        results.update(compute(misses))
        self._characters += sum(map(len, misses))
        return [results[word] for word in words]
