"""Batch computation of shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from viewtally.llm.batches import (
    to_bytes_list,
    dictionary_encode_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB
_UNSET = np.iinfo(np.uint64).max


def generate_random_values(seeds: np.ndarray, step: int) -> np.ndarray:
    """Return the SplitMix64 output at index ``step`` for each seed."""
    state = seeds + np.uint64(_GAMMA * (step + 1) % 2**64)
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        state ^= state >> shift
        state *= np.uint64(multiplier)
    return state ^ (state >> 31)


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words, codes, offsets = dictionary_encode_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(words)), np.uint64, len(words)
    )
    # Zero padding stops shingles from spanning texts and extends a short text to one full shingle.
    starts = offsets + np.arange(len(offsets)) * shingle_words
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[np.arange(len(codes)) + offsets_to_segment_ids(offsets) * shingle_words] = (
        word_hashes[codes]
    )
    shingles = padded[: starts[-1]]
    for i in range(1, shingle_words):
        shingles = generate_random_values(shingles, 0) + padded[i : starts[-1] + i]

    lengths = np.diff(offsets)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    segments = [
        np.sort(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    sorted_shingles = np.concatenate(segments)
    offsets = lengths_to_offsets(counts)
    is_first = np.ones(len(sorted_shingles) + 1, bool)
    is_first[1:-1] = sorted_shingles[1:] != sorted_shingles[:-1]
    is_first[offsets] = True
    return sorted_shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def compute_set_digests(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 128-bit digest per set, as two 64-bit integers, to detect identical sets."""
    return np.stack(
        [
            sum_segments(generate_random_values(elements, step), offsets)
            for step in (-2, -3)
        ],
        axis=1,
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` minimum hash values for each set, one set per row.

    Each element iterates over the slots in its own random order. Its candidate value for a slot is
    the slot's rank in that order plus a random fraction. An element's ranks thus form a permutation,
    which spreads the minima over more elements than independent hashes do and lowers the variance.
    All sets are processed one rank at a time, and a set stops early once all its slots are filled,
    since later ranks cannot produce a smaller value.
    """
    signatures = np.full((len(offsets) - 1, size), _UNSET, np.uint64)
    set_ids = offsets_to_segment_ids(offsets)
    swaps = np.empty((0, len(elements)), np.uint16)
    for rank in range(size):
        random_bits = generate_random_values(elements, rank)
        slots = (rank + ((random_bits >> 32) * (size - rank) >> 32)).astype(np.uint16)
        swaps = np.vstack([swaps, slots])
        # Undo the earlier Fisher-Yates swaps to find the slot without storing the permutation.
        for prev_rank in reversed(range(rank)):
            slots[slots == swaps[prev_rank]] = prev_rank
        np.minimum.at(
            signatures.ravel(),
            set_ids * size + slots,
            (random_bits & 0xFFFFFFFF) | (rank << 32),
        )
        active_indices = np.flatnonzero((signatures.max(axis=1) == _UNSET)[set_ids])
        if not len(active_indices):
            break
        elements = elements[active_indices]
        set_ids = set_ids[active_indices]
        swaps = swaps.take(active_indices, axis=1)
    return signatures


def compute_band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Compute one LSH key per set and band of ``band_rows`` slots. Keys differ across bands."""
    keys = np.arange(signatures.shape[1] // band_rows, dtype=np.uint64)
    for row in range(band_rows):
        keys = generate_random_values(keys, row) ^ signatures[:, row::band_rows]
    return keys
