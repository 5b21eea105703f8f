"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time."""

import numpy as np

from shelfcast.llm.batches import lengths_to_offsets, offsets_to_parent_indices

_NUM_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_NUM_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8


def find_pairs_within_radius(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j`` in the same group with Hamming distance at most ``radius``.

    Groups are delimited by ``offsets``. Bit plane ``b`` holds bit ``b`` of every fingerprint,
    packed 64 per word. A query is compared with a block of 64 using one XOR per plane, and the
    distances accumulate in bit-sliced counters. The counters are biased to overflow exactly when a
    distance exceeds ``radius``. A block is pruned once all of its lanes have overflowed.
    """
    planes = _to_bit_planes(fingerprints)
    query_idx, block_idx, active_mask = _get_candidate_blocks(offsets)
    query_bits = fingerprints[query_idx]

    counter_width = max(radius.bit_length(), 1)
    counter_bias = 2**counter_width - 1 - radius
    counter_bits = [
        active_mask * np.uint64(counter_bias >> i & 1) for i in range(counter_width)
    ]

    for bit in range(0, 64, 2):
        diff_lo, diff_hi = (
            planes[b][block_idx] ^ -(query_bits >> b & 1) for b in (bit, bit + 1)
        )
        # A carry-save adder sums two planes at once and propagates a single carry.
        partial_sum = diff_lo ^ diff_hi
        carry = (diff_lo & diff_hi) | (partial_sum & counter_bits[0])
        counter_bits[0] ^= partial_sum
        for i in range(1, counter_width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        active_mask &= ~carry

        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_idx = np.flatnonzero(active_mask)
            state = (query_idx, query_bits, block_idx, active_mask, *counter_bits)
            query_idx, query_bits, block_idx, active_mask, *counter_bits = (
                values[active_idx] for values in state
            )

    candidate_idx, lane = np.divmod(
        np.flatnonzero(_unpack_bits(active_mask)), _NUM_LANES
    )
    return query_idx[candidate_idx], block_idx[candidate_idx] * _NUM_LANES + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _NUM_LANES))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def _get_candidate_blocks(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each query with the blocks and lane masks that cover later members of its group."""
    start = np.arange(offsets[-1]) + 1
    end = offsets[1:][offsets_to_parent_indices(offsets)]
    n_blocks = np.where(
        start < end, (end - 1) // _NUM_LANES - start // _NUM_LANES + 1, 0
    )
    candidate_offsets = lengths_to_offsets(n_blocks)
    query_idx = offsets_to_parent_indices(candidate_offsets)
    block_idx = (
        start[query_idx] // _NUM_LANES
        + np.arange(len(query_idx))
        - candidate_offsets[query_idx]
    )
    skip_low = np.maximum(start[query_idx] - block_idx * _NUM_LANES, 0).astype(
        np.uint64
    )
    skip_high = np.maximum((block_idx + 1) * _NUM_LANES - end[query_idx], 0).astype(
        np.uint64
    )
    return (
        query_idx,
        block_idx,
        (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high),
    )
