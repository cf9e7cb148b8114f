"""Linear-time greedy WordPiece token counting, based on LinMaxMatch (Song et al., 2021)."""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from viewtally.llm.batches import (
    WorkerCache,
    dictionary_encode_words,
    derive_columns,
    sum_segments,
)
from viewtally.llm.corpus import text_or_empty
from viewtally.llm.sentence_pieces import SPACE_MARK

CONTINUATION_PREFIX = "##"
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NO_MATCH = -1


def read_word_pieces(path: str) -> list[str]:
    """Load a WordPiece vocabulary in which continuation pieces are prefixed with ``##``.

    ``path`` is a text file with one piece per line, or a SentencePiece ``.model``. In a model, pieces
    with a leading space are word-initial, the rest are continuations, and single characters are both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        raw_piece = model.id_to_piece(piece_id)
        piece = raw_piece.removeprefix(SPACE_MARK)
        is_special = (
            model.is_byte(piece_id)
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
        )
        if is_special or not piece or SPACE_MARK in piece:
            continue
        if piece == raw_piece:
            pieces.add(CONTINUATION_PREFIX + piece)
        if (piece != raw_piece or len(piece) == 1) and not piece.startswith(
            CONTINUATION_PREFIX
        ):
            pieces.add(piece)
    return sorted(pieces)


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on ASCII whitespace. A word that longest-match-first cannot fully tokenize
    counts as one unknown token; there is no maximum word length. Empty text has zero counts. Null
    and duplicate ids are passed through, and other columns are ignored.
    """
    counter = WorkerCache(docs.sparkSession, PieceCounter, list(vocabulary))

    def count_batch(texts: pa.Array) -> list:
        words, codes, offsets = dictionary_encode_words(texts)
        word_strings = words.to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(
            map(counter.get().count, word_strings), np.int64, len(words)
        )[codes]
        unknown_counts = sum_segments(piece_counts == 0, offsets)
        return [
            np.diff(offsets),
            sum_segments(piece_counts, offsets) + unknown_counts,
            unknown_counts,
        ]

    schema = "n_words long, n_tokens long, n_unknown long"
    return derive_columns(docs, [make_valid_utf8(text_or_empty())], count_batch, schema)


class PieceCounter:
    """A vocabulary trie with failure links for single-pass longest-match-first tokenization.

    When a state has no transition for the next character, the text read so far splits into completed
    pieces and a remainder. The state's failure link points to that remainder, and ``_pops`` holds
    the number of completed pieces, so the pieces themselves are never materialized.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_states = set()
        for piece in vocabulary:
            # A word may itself begin with the continuation prefix, so any piece can start a word.
            terminal_states.add(self._insert(_WORD_ROOT, piece))
            if piece.startswith(CONTINUATION_PREFIX):
                terminal_states.add(
                    self._insert(
                        _CONTINUATION_ROOT, piece.removeprefix(CONTINUATION_PREFIX)
                    )
                )

        self._failures = [_NO_MATCH] * len(self._children)
        self._pops = [0] * len(self._children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, state in self._children[parent].items():
                link = (
                    (_CONTINUATION_ROOT, 1)
                    if state in terminal_states
                    else self._after_failure(parent, character)
                )
                self._failures[state], self._pops[state] = link
                queue.append(state)

    def _insert(self, state: int, characters: str) -> int:
        for character in characters:
            state = self._children[state].setdefault(character, len(self._children))
            if state == len(self._children):
                self._children.append({})
        return state

    def _after_failure(self, state: int, character: str) -> tuple[int, int]:
        """Follow failure links until ``character`` matches; return the next state and the number of pieces popped."""
        n_popped = 0
        while self._failures[state] != _NO_MATCH:
            state, n_popped = self._failures[state], n_popped + self._pops[state]
            if character in self._children[state]:
                return self._children[state][character], n_popped
        return _NO_MATCH, 0

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
        children = self._children
        failures = self._failures
        pops = self._pops
        state, n_pieces = _WORD_ROOT, 0
        for character in word:
            while character not in children[state]:
                state, n_pieces = failures[state], n_pieces + pops[state]
                if state == _NO_MATCH:
                    return 0
            state = children[state][character]
        while state != _CONTINUATION_ROOT:
            state, n_pieces = failures[state], n_pieces + pops[state]
            if state == _NO_MATCH:
                return 0
        return n_pieces
