"""Bit-sliced Hamming distance search over a task's 64-bit fingerprints, 64 pairs at a time."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tonemill.llm.batches import expand_ranges, run_starts

_LANES = 64
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, _LANES)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so lane ``i`` of ``planes[b, w]`` is bit ``b`` of fingerprint ``64 * w + i``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    transposed = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view(np.uint64)


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (probe index, lane) pairs for each block's ``active`` lanes within ``radius``.

    Distances accumulate in vertical counters, one word per binary digit, initialized so that a lane
    overflows exactly when it exceeds the radius. Blocks with no active lanes are pruned.
    """
    n_digits = max(radius.bit_length(), 1)
    bias = (1 << n_digits) - 1 - radius
    counters = [active * np.uint64(bias >> digit & 1) for digit in range(n_digits)]
    probe_ids = np.arange(len(probes))
    for bit in range(0, _LANES, 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ -(probes >> i & 1) for i in (bit, bit + 1)
        )
        # Add two planes to the lowest digit with a carry-save adder, then propagate the carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active = active & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(active)
            state = (
                values[remaining]
                for values in (probe_ids, probes, blocks, active, *counters)
            )
            probe_ids, probes, blocks, active, *counters = state
            if not len(remaining):
                break
    matches, lanes = np.nonzero(_unpack_bits(active))
    return probe_ids[matches], lanes


def find_near_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all pairs ``(i, j)`` within ``radius`` with ``starts[i] <= j < ends[i]``."""
    planes = _to_bit_planes(fingerprints)
    n_blocks = np.where(starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0)
    batch_starts = run_starts(np.cumsum(n_blocks) // _BLOCKS_PER_BATCH)
    for low, high in pairwise([*batch_starts, len(starts)]):
        rows, blocks = expand_ranges(starts[low:high] // _LANES, n_blocks[low:high])
        rows += low
        start_mask, end_mask = (
            _LOW_LANE_MASKS[np.clip(bounds[rows] - blocks * _LANES, 0, _LANES)]
            for bounds in (starts, ends)
        )
        matches, lanes = _find_lanes_within_radius(
            planes, fingerprints[rows], blocks, end_mask & ~start_mask, radius
        )
        yield rows[matches], blocks[matches] * _LANES + lanes


def find_spanning_edges(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest with the same connected components as ``find_near_pairs``."""
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for rows, neighbours in find_near_pairs(fingerprints, starts, ends, radius):
        left, right = node_ids[rows], node_ids[neighbours]
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return distinct[roots[non_roots]], distinct[non_roots]
