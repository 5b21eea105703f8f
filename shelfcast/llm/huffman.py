"""Canonical length-limited Huffman codes over token ids."""

from __future__ import annotations

import numpy as np

BLOCK_TOKENS = 256
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` by package-merge (Larmore and Hirschberg)."""
    n_symbols = len(counts)
    if max_bits > MAX_CODE_BITS or n_symbols > 1 << max_bits:
        raise ValueError(
            f"max_bits must fit {n_symbols} ids and be {MAX_CODE_BITS} at most"
        )
    if n_symbols < 2:
        return np.ones(n_symbols, np.int64)

    frequency_order = np.argsort(counts, kind="stable")
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[frequency_order], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < n_symbols)
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(n_symbols, np.int64)
    n_selected = 2 * n_symbols - 2
    for is_leaf in reversed(levels):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[frequency_order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code, built from code lengths by assigning codes in (length, id) order.

    Streams are packed most significant bit first. A checkpoint is the bit offset at which a block
    of ``BLOCK_TOKENS`` ids starts.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.width = int(lengths.max(initial=1))
        spans = 1 << (self.width - lengths)

        # The decoding tables map any ``width`` bits to the id and length of their leading code.
        self.id_at = np.repeat(ids.astype(np.uint32), spans)
        self.length_at = np.repeat(lengths.astype(np.uint8), spans)

        self.length_of = np.zeros(ids.max(initial=0) + 1, np.uint64)
        self.length_of[ids] = lengths
        self.top_bits_of = np.zeros_like(self.length_of)
        self.top_bits_of[ids] = (np.cumsum(spans) - spans).astype(np.uint64) << (
            64 - self.width
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` and return the bitstream and its checkpoints. Every id must have a code."""
        if not len(ids):
            return b"", np.empty(0, np.int64)
        lengths = self.length_of[ids]
        bit_offsets = np.cumsum(lengths) - lengths
        word_indices = bit_offsets >> 5
        first_in_word = np.flatnonzero(
            np.concatenate(([True], word_indices[1:] != word_indices[:-1]))
        )

        # Pack the codes that start in the same 32-bit word; the last may overflow into the next.
        packed = np.bitwise_or.reduceat(
            self.top_bits_of[ids] >> (bit_offsets & 31), first_in_word
        )
        words = np.zeros(len(packed) + 1, np.uint32)
        words[:-1] = packed >> 32
        words[1:] |= packed.astype(np.uint32)
        n_bytes = (int(bit_offsets[-1] + lengths[-1]) + 7) // 8
        return words.astype(">u4").tobytes()[:n_bytes], bit_offsets[
            ::BLOCK_TOKENS
        ].astype(np.int64)

    def decode(
        self, stream: bytes, checkpoints: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        """Decode the first ``n_tokens`` ids from ``checkpoints``, vectorized across blocks."""
        padded = stream + bytes(4)
        word_at_byte = np.ndarray(len(stream) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        cursors = checkpoints.astype(np.int64)
        blocks = np.empty((min(n_tokens, BLOCK_TOKENS), len(cursors)), np.uint32)
        for ids in blocks:
            lookahead = word_at_byte.take(cursors >> 3, mode="clip") << (cursors & 7)
            table_indices = (lookahead & 0xFFFFFFFF) >> (32 - self.width)
            self.id_at.take(table_indices, mode="clip", out=ids)
            cursors += self.length_at.take(table_indices, mode="clip")
        return blocks.T.ravel()[:n_tokens]
