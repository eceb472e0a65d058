"""Bit-sliced Hamming distances from one fingerprint to 64 others at a time.

Fingerprints are stored as bit planes: word `planes[bit, block]` holds that bit of a block's 64
fingerprints, one per lane. Distance counters use the same layout, with one word per binary digit,
so each bitwise operation advances 64 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from examlake.llm.batches import concat_ranges, run_starts

LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 1 << 15


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes; the last block is padded with zeros."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        np.uint64
    )


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    shift = np.clip(count, 0, LANES - 1).astype(np.uint64)
    return np.where(count >= LANES, _ALL_LANES_MASK, ~(_ALL_LANES_MASK << shift))


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    bits: Sequence[int],
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's `active_lanes`; return matching probe and lane indices."""
    probe_indices = np.arange(len(probes))
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    digits = max(1, radius.bit_length())
    bias = 2**digits - 1 - radius
    counter = [
        np.full(len(probes), _ALL_LANES_MASK * (bias >> digit & 1))
        for digit in range(digits)
    ]

    def get_mismatches(bit: int) -> np.ndarray:
        return planes[bit].take(blocks) ^ ((probes << (63 - bit)) >> 63).view(np.uint64)

    for i in range(0, len(bits), 2):
        first = get_mismatches(bits[i])
        second = get_mismatches(bits[i + 1]) if i + 1 < len(bits) else np.uint64(0)
        # A carry-save adder takes two planes at once; its carry ripples through the higher digits.
        parity = first ^ second
        carry = (first & second) | (parity & counter[0])
        counter[0] ^= parity
        for digit in range(1, digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        active_lanes = active_lanes & ~carry
        if (i + 2) % _PLANES_BETWEEN_CHECKS == 0:
            pending = np.flatnonzero(active_lanes)
            probe_indices, probes, blocks, active_lanes, *counter = (
                values[pending]
                for values in (probe_indices, probes, blocks, active_lanes, *counter)
            )
            if not len(pending):
                break
    hit, lane = np.nonzero(unpack_bits(active_lanes))
    return probe_indices[hit], lane


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, bits: Sequence[int], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs `i < j < ends[i]` of int64 fingerprints within Hamming distance `radius`.

    Only `bits` are compared, and pairs are yielded in bounded batches. A block is pruned once all
    its lanes exceed the radius, which for unrelated fingerprints is after a quarter of the planes.
    """
    planes = bit_planes(fingerprints)
    rows = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    first_block = (rows + 1) // LANES
    block_counts = (ends[rows] - 1) // LANES - first_block + 1
    batch_starts = run_starts(np.cumsum(block_counts) // _BLOCKS_PER_BATCH).tolist()
    for batch in map(slice, batch_starts, [*batch_starts[1:], len(rows)]):
        probe = np.repeat(rows[batch], block_counts[batch])
        blocks = concat_ranges(first_block[batch], block_counts[batch])
        offset = blocks * LANES
        active_lanes = _low_lanes_mask(ends[probe] - offset) & ~_low_lanes_mask(
            probe + 1 - offset
        )
        hit, lane = _find_lanes_within_radius(
            planes, fingerprints[probe], blocks, active_lanes, bits, radius
        )
        yield probe[hit], offset[hit] + lane
