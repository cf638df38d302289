"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 at a time.

Each block of 64 fingerprints is transposed into bit planes: plane ``b`` is a word holding bit ``b`` of
every fingerprint, one per lane. Carry-save adders count the bits that differ from a query for all
lanes in parallel, and a block is pruned as soon as every lane exceeds the radius.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from matinee.llm.arrays import changes, lengths_to_offsets, concat_ranges

LANES = 64
PLANES_PER_CHECK = 8
BLOCKS_PER_PASS = 2**14

LANE_PREFIX_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < ends[i]`` with a Hamming distance of at most ``radius``."""
    planes = _to_bit_planes(fingerprints)
    query_idx = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_blocks = (query_idx + 1) // LANES
    block_counts = (ends[query_idx] - 1) // LANES - first_blocks + 1
    batch_starts = np.flatnonzero(
        changes(lengths_to_offsets(block_counts)[:-1] // BLOCKS_PER_PASS)
    )
    for start, end in pairwise([*batch_starts, len(query_idx)]):
        left_idx = np.repeat(query_idx[start:end], block_counts[start:end])
        blocks = concat_ranges(first_blocks[start:end], block_counts[start:end])
        lane_masks = _lane_masks_before(ends[left_idx], blocks) & ~_lane_masks_before(
            left_idx + 1, blocks
        )
        match_idx, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[left_idx], blocks, lane_masks, radius
        )
        hits, lane_idx = np.nonzero(_bits(lane_masks))
        yield left_idx[match_idx[hits]], blocks[match_idx[hits]] * LANES + lane_idx


def _lane_masks_before(limits: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return LANE_PREFIX_MASKS[np.clip(limits - blocks * LANES, 0, LANES)]


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one word per bit position and block."""
    block_bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).reshape(
        -1, LANES, 64
    )
    return (
        np.packbits(block_bits.transpose(2, 0, 1).ravel(), bitorder="little")
        .view(np.uint64)
        .reshape(64, -1)
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block and return the indices and lane masks of matches."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full(len(lane_masks), LANE_PREFIX_MASKS[LANES * (bias >> digit & 1)])
        for digit in range(n_digits)
    ]
    candidate_idx = np.arange(len(lane_masks))
    for start_bit in range(0, 64, PLANES_PER_CHECK):
        for bit in range(start_bit, start_bit + PLANES_PER_CHECK, 2):
            a, b = (
                planes[plane][blocks] ^ -(queries >> np.uint64(plane) & np.uint64(1))
                for plane in (bit, bit + 1)
            )
            half_sum = a ^ b
            counters[0], carry = counters[0] ^ half_sum, a & b | counters[0] & half_sum
            for digit in range(1, n_digits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lane_masks = lane_masks & ~carry
        active_idx = np.flatnonzero(lane_masks)
        candidate_idx, queries, blocks, lane_masks, *counters = (
            column[active_idx]
            for column in (candidate_idx, queries, blocks, lane_masks, *counters)
        )
    return candidate_idx, lane_masks
