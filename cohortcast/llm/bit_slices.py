"""Bit-sliced Hamming distance checks between the fingerprints in a bucket, 64 at a time.

A block of 64 fingerprints is stored as 64 bit planes, so that one machine word holds the same bit
of each. Comparing a fingerprint with a block adds two planes of differences at a time into
vertical counters with a carry-save adder, and exits early once all 64 counters exceed the radius.
"""

from __future__ import annotations

import numpy as np

from cohortcast.llm.text import bounded_slices, concat_ranges

BITS = LANES = 64
BLOCKS_PER_BATCH = 1 << 15
PLANES_PER_CHECK = 8

_ALL_LANES = ~np.uint64(0)


def find_component_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    Two rows are linked if they share a bucket and their Hamming distance is at most ``radius``.
    Buckets are contiguous, and ``bucket_ends`` holds the end offset of each row's bucket.
    """
    planes = to_bit_planes(fingerprints)
    rows = np.arange(len(fingerprints))
    first_blocks = (rows + 1) // LANES
    n_blocks = np.where(
        rows + 1 < bucket_ends, (bucket_ends - 1) // LANES - first_blocks + 1, 0
    )
    roots = rows.copy()
    for batch in bounded_slices(n_blocks, BLOCKS_PER_BATCH):
        row = np.repeat(rows[batch], n_blocks[batch])
        block = concat_ranges(first_blocks[batch], n_blocks[batch])
        candidates = _lane_mask_from(row + 1, block) & ~_lane_mask_from(
            bucket_ends[row], block
        )
        matches = lanes_within_radius(
            planes, fingerprints[row], block, candidates, radius
        )
        hits = np.flatnonzero(matches)
        hit, lane = np.nonzero(_unpack_bits(matches[hits]))
        _union_sets(roots, row[hits[hit]], block[hits[hit]] * LANES + lane)
    return roots


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64-bit words indexed by plane and block.

    Bit ``lane`` of each word is bit ``plane`` of row ``64 * block + lane``.
    """
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return, per probe, a bitmask of its block's ``lanes`` within Hamming distance ``radius``."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    counters = np.zeros((width, len(probes)), np.uint64)
    counters[[digit for digit in range(width) if bias >> digit & 1]] = _ALL_LANES

    result = np.zeros(len(probes), np.uint64)
    active = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit, blocks] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
        )
        half_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counters[0] & half_sum
        counters[0] ^= half_sum
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        lanes = lanes & ~carry
        if (plane + 2) % PLANES_PER_CHECK == 0:
            keep = np.flatnonzero(lanes)
            active, probes, blocks, lanes = (
                active[keep],
                probes[keep],
                blocks[keep],
                lanes[keep],
            )
            counters = counters[:, keep]
            if not len(keep):
                break
    result[active] = lanes
    return result


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _lane_mask_from(rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a bitmask of the lanes in each block at or after the given row."""
    return _ALL_LANES << np.clip(rows - blocks * LANES, 0, LANES).astype(np.uint64)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each row pair in place, compressing paths to each set's smallest index."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
