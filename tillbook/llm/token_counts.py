"""Token counting without building token IDs, using Aho-Corasick and a count-only Viterbi pass."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.batches import map_texts
from tillbook.llm.vocabulary import (
    INITIAL_STATE,
    WORD_CHUNK_BYTES,
    Vocabulary,
    WordCache,
)
from tillbook.llm.words import offsets


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the token count excluding BOS and EOS tokens.

    Null or empty text has 0 tokens. See ``Vocabulary.stepper`` for tie-breaking between
    segmentations. Returns one row per input row, ignores other columns and requires no shuffle.
    """
    counter = TokenCounter(vocabulary)
    return map_texts(docs, ["doc_id"], counter, "n_tokens bigint", WORD_CHUNK_BYTES)


class TokenCounter:
    """Counts tokens in arrays of texts, segmenting each distinct word once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._memory = WordCache()

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        unique_words, word_ids, doc_offsets = self._vocabulary.marked_words(texts)
        counts = np.array(
            self._memory.recall(unique_words, self._count_words), np.int64
        )
        return [np.diff(offsets(counts[word_ids])[doc_offsets])]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build the automaton, storing each piece's suffix matches so the longest match suffices."""
        automaton = ahocorasick.Automaton()
        for piece in self._vocabulary.scores:
            automaton.add_word(piece, self._vocabulary.matches_ending(piece))
        automaton.make_automaton()
        return automaton

    def _count_words(self, words: list[str]) -> Iterator[tuple[str, int]]:
        find_matches = self._automaton.iter
        viterbi_step = self._vocabulary.stepper()
        fallback_matches = self._vocabulary.matches_ending
        for word in words:
            # Matches at each end position come longest first; reverse so the dict keeps the longest.
            matches_by_end = dict(reversed(list(find_matches(word))))
            states = [INITIAL_STATE]
            for position, character in enumerate(word):
                states.append(
                    viterbi_step(
                        states,
                        matches_by_end.get(position) or fallback_matches(character),
                    )
                )
            yield word, states[-1][2]
