"""Bit-sliced Hamming radius search over 64-bit values, with 64 comparisons per machine word."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tallymill.llm.batches import concat_ranges, run_boundaries

BITS = LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
# Number of bit planes between checks that prune blocks whose lanes all exceed the radius.
_PLANES_PER_CHECK = 8
# Approximate number of (probe, block) pairs compared per step, which bounds memory use.
_STEP_BLOCKS = 16_384


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit-slice the values: lane ``j`` of ``planes[b, k]`` is bit ``b`` of value ``64k + j``."""
    padded = np.pad(values, (0, -len(values) % LANES))
    planes = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)


def find_hamming_pairs(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < ends[i]`` within the Hamming ``radius``."""
    planes = bit_planes(values)
    probes = np.flatnonzero(np.arange(len(values)) + 1 < ends)
    first_block = (probes + 1) // LANES
    block_counts = (ends[probes] - 1) // LANES - first_block + 1
    for start, end in pairwise(run_boundaries(block_counts.cumsum() // _STEP_BLOCKS)):
        probe = probes[start:end].repeat(block_counts[start:end])
        block = concat_ranges(first_block[start:end], block_counts[start:end])
        lanes_before = np.maximum(probe + 1 - block * LANES, 0).astype(np.uint64)
        lanes_after = np.maximum((block + 1) * LANES - ends[probe], 0).astype(np.uint64)
        lanes = (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)
        probe, block, lanes = _lanes_within_radius(
            values, planes, probe, block, lanes, radius
        )
        pair, lane = np.nonzero(unpack_bits(lanes))
        yield probe[pair], block[pair] * LANES + lane


def _lanes_within_radius(
    values: np.ndarray,
    planes: np.ndarray,
    probe: np.ndarray,
    block: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probes and blocks that have lanes within the radius, and their lane masks.

    Each lane counts its differing bits in a vertical binary counter, one word per digit. The
    counter starts ``radius`` below its maximum, so an overflow means the lane exceeds the radius.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = 2**n_digits - 1 - radius
    counter = np.zeros((n_digits, len(probe)), np.uint64)
    counter[[bool(initial_count >> digit & 1) for digit in range(n_digits)]] = (
        _ALL_LANES
    )

    for start in range(0, BITS, _PLANES_PER_CHECK):
        bits = np.arange(start, start + _PLANES_PER_CHECK, dtype=np.uint64)[:, None]
        probe_planes = (values[probe] >> bits & np.uint64(1)) * _ALL_LANES
        diff_planes = planes[start : start + _PLANES_PER_CHECK, block] ^ probe_planes
        for plane_a, plane_b in zip(diff_planes[::2], diff_planes[1::2]):
            # A carry-save adder consumes two planes at once and propagates a single carry.
            partial_sum = plane_a ^ plane_b
            carry = (plane_a & plane_b) | (partial_sum & counter[0])
            counter[0] ^= partial_sum
            for digit in counter[1:]:
                digit ^= carry
                carry &= ~digit
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        probe = probe[active]
        block = block[active]
        lanes = lanes[active]
        counter = counter[:, active]
    return probe, block, lanes
