"""Canonical, length-limited Huffman coding for token ids."""

from functools import cached_property

import numpy as np

from viewtally.llm.batches import lengths_to_offsets, offsets_to_segment_ids

# A code must fit in a 32-bit read, regardless of its bit offset within the first byte.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_frequency]
    packages, levels = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    # A leaf's code length is the number of levels at which it is selected.
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_frequency[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from per-id code lengths. Codes are ordered by length, then by id.

    Each sequence is encoded most significant bit first and padded to a byte boundary. A checkpoint
    stores the starting bit offset of each block of ``block_ids`` ids.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths, self.block_ids = lengths, block_ids
        self.longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_code_order = used_ids[
            np.argsort(lengths[used_ids], kind="stable")
        ].astype(np.uint32)
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        table_offsets = lengths_to_offsets(self._table_shares())[:-1].astype(np.uint64)
        self._top_aligned[self._in_code_order] = table_offsets << (64 - self.longest)

    def _table_shares(self) -> np.ndarray:
        return 1 << (self.longest - self.lengths[self._in_code_order].astype(np.int64))

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping the next ``longest`` bits to the decoded id and its code length."""
        entries = self._in_code_order << 5 | self.lengths[self._in_code_order]
        return np.resize(np.repeat(entries, self._table_shares()), 1 << self.longest)

    def _blocks(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-sequence block offsets, plus each block's sequence index and start within that sequence."""
        offsets = lengths_to_offsets(-(-counts // self.block_ids))
        sequence_ids = offsets_to_segment_ids(offsets)
        return (
            offsets,
            sequence_ids,
            (np.arange(len(sequence_ids)) - offsets[sequence_ids]) * self.block_ids,
        )

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode a batch of sequences, returning bytes, byte offsets, checkpoints and checkpoint offsets."""
        counts = np.diff(offsets)
        bit_offsets = lengths_to_offsets(self.lengths.take(ids))
        start_bits = bit_offsets[offsets]
        block_offsets, sequence_ids, block_starts = self._blocks(counts)
        checkpoints = (
            bit_offsets[offsets[sequence_ids] + block_starts] - start_bits[sequence_ids]
        )
        byte_offsets = lengths_to_offsets((np.diff(start_bits) + 7) // 8)
        bit_offsets = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - start_bits)[:-1], counts
        )

        # A code spans at most two consecutive 32-bit words.
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(
            word_pairs,
            bit_offsets >> 5,
            self._top_aligned.take(ids) >> (bit_offsets & 31).view(np.uint64),
        )
        words = (word_pairs >> 32 | np.roll(word_pairs, 1) & 0xFFFFFFFF).astype(">u4")
        return (
            words.view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
            block_offsets,
        )

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Decode a batch of sequences into a flat id array. Vectorized across blocks, one id per iteration."""
        _, sequence_ids, block_starts = self._blocks(counts)
        block_sizes = np.minimum(counts[sequence_ids] - block_starts, self.block_ids)
        bit_offsets = 8 * byte_offsets[sequence_ids] + checkpoints
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        words_by_offset = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((block_sizes.max(initial=0), len(block_sizes)), np.uint32)
        for row in entries:
            lookahead = words_by_offset.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            row[:] = self._table.take(lookahead >> (32 - self.longest))
            bit_offsets += row & 31
        return entries.T[np.arange(len(entries)) < block_sizes[:, None]] >> 5
