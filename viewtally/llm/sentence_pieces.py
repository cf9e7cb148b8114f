"""SentencePiece encoding and decoding. Encoding is a single Viterbi pass over an Aho-Corasick automaton.

The sentencepiece library is used only to load the model file and normalize text.
"""

import math
from collections import deque
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from viewtally.llm.batches import (
    ChunkEncoder,
    WorkerCache,
    binary_array,
    to_bytes_list,
    derive_columns,
    list_array,
    flatten_lists,
    flatten_bytes,
)
from viewtally.llm.corpus import text_or_empty

SPACE_MARK = "▁"
# Protobuf field numbers and enum values for trainer_spec.model_type in the model file.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2
# An unknown character's penalty relative to the lowest piece score, and its decoded placeholder.
_UNKNOWN_PENALTY, _UNKNOWN_TEXT = 10.0, " ⁇ "
# Limit the slice size: encoding and decoding use about 20x the memory of the input text.
_TEXT_SLICE_SIZE = 1 << 20


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, piece ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false only where the model
    itself is lossy, e.g. for a literal U+2581, which it treats as a space. Empty text produces no
    ids. Null and duplicate document ids are passed through; other columns are ignored.
    """
    model = WorkerCache(docs.sparkSession, PieceModel, Path(model_path).read_bytes())

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = model.get().encode(texts)
        decoded = model.get().decode(ids, offsets)
        return [
            list_array(ids, offsets),
            np.diff(offsets),
            pc.equal(decoded, texts.cast(decoded.type)),
        ]

    schema = "ids array<int>, n_tokens long, round_trip boolean"
    return derive_columns(
        docs,
        [make_valid_utf8(text_or_empty())],
        encode_batch,
        schema,
        slice_size=_TEXT_SLICE_SIZE,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Control ids and null lists produce no text. Null or out-of-vocabulary ids are treated as the
    unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = WorkerCache(encoded.sparkSession, PieceModel, Path(model_path).read_bytes())

    def decode_batch(id_lists: pa.Array) -> list:
        ids, offsets = flatten_lists(id_lists)
        return [model.get().decode(ids.fill_null(-1).to_numpy(), offsets)]

    decoded = derive_columns(encoded, ["ids"], decode_batch, "text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


class PieceAutomaton:
    """An Aho-Corasick automaton that finds the highest-scoring segmentation of a text into pieces.

    With ``by_merges``, ``scores`` holds the merge priorities of a BPE model. A piece may then only
    follow another if running BPE on their concatenation yields the same two pieces. Exactly one
    path satisfies this for every pair: the one BPE would produce for the whole text.
    """

    def __init__(self, scores: dict[str, float], by_merges: bool):
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._may_follow = (
            lru_cache(1 << 17)(self._stay_apart) if by_merges else lambda *pair: True
        )
        self._children: list[dict[str, int]] = [{}]
        prefixes = [""]
        for piece in scores:
            state = 0
            for length, character in enumerate(piece, 1):
                state = self._children[state].setdefault(character, len(prefixes))
                if state == len(prefixes):
                    self._children.append({})
                    prefixes.append(piece[:length])

        # A state's output is the longest piece that ends there, linked to the next shorter one.
        self._failures = [0] * len(prefixes)
        self._outputs: list[tuple | None] = [None] * len(prefixes)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for character, state in self._children[parent].items():
                self._failures[state] = (
                    self._advance(self._failures[parent], character) if parent else 0
                )
                prefix = prefixes[state]
                next_output = self._outputs[self._failures[state]]
                self._outputs[state] = (
                    (prefix, len(prefix), scores[prefix], next_output)
                    if prefix in scores
                    else next_output
                )
                queue.append(state)

    def _advance(self, state: int, character: str) -> int:
        while state and character not in self._children[state]:
            state = self._failures[state]
        return self._children[state].get(character, 0)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right`` in priority order yields these two pieces."""
        symbols = list(left + right)
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])

    def segment(self, text: str) -> list[str]:
        """Return the pieces on the best path. An out-of-vocabulary character becomes its own piece."""
        path_scores, last_pieces, state = [0.0], [""], 0
        may_follow = self._may_follow
        unreachable = -math.inf
        for character in text:
            state = self._advance(state, character)
            output = self._outputs[state]
            best_score = unreachable
            best_piece = character
            if character not in self._scores:
                output = (character, 1, self._unknown_score, output)
            while output:
                piece, length, score, output = output
                score += path_scores[-length]
                if score > best_score and may_follow(last_pieces[-length], piece):
                    best_score, best_piece = score, piece
            path_scores.append(best_score)
            last_pieces.append(best_piece)
        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(path[-1])
        return path[::-1]


class PieceModel:
    """A unigram or BPE model with batch encoding and decoding."""

    def __init__(self, model_proto: bytes):
        model_types = _get_field_values(
            b"".join(_get_field_values(model_proto, _TRAINER_SPEC)), _MODEL_TYPE
        ) or [_UNIGRAM]
        if model_types[-1] not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self._file = processor = SentencePieceProcessor(model_proto=model_proto)
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                surfaces.append(b"")
            elif processor.is_unknown(piece_id):
                surfaces.append(_UNKNOWN_TEXT.encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._automaton = PieceAutomaton(scores, by_merges=model_types[-1] == _BPE)
        self._encoder = ChunkEncoder(self._uncrossed_byte_pairs(), self._chunk_ids)

    def _uncrossed_byte_pairs(self) -> np.ndarray:
        """Return a byte-pair mask of safe split points: character boundaries that no piece spans."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split

    def _chunk_ids(self, chunk: str) -> list[int]:
        ids = []
        for piece in self._automaton.segment(chunk):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            else:
                ids.append(self._file.unk_id())
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of ids and per-text offsets.

        An unknown character uses byte fallback, or a single unknown id if the model has no byte pieces.
        """
        normalized = [self._file.normalize(text) for text in to_bytes_list(texts)]
        return self._encoder.encode(pa.array(normalized, pa.large_binary()))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets`` into bytes."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._file.unk_id()
        )
        data, byte_offsets = flatten_bytes(self._surfaces.take(valid_ids))
        texts = binary_array(data, byte_offsets[offsets])
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


def _get_field_values(message: bytes, target_field: int) -> list:
    """Return all values of one field in a serialized Protocol Buffers message."""
    pos, values = 0, []

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, pos = message[pos : pos + size], pos + size
        if field_number == target_field:
            values.append(value)
    return values
