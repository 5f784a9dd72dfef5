"""Hamming distances of 64 fingerprints at a time, by bit-sliced arithmetic inside a task.

Fingerprints are stored vertically: a *block* of 64 becomes 64 machine words, one per bit position,
in which each fingerprint has a *lane*. One XOR then compares a bit of a probe with a whole block,
and the 64 running distances are kept in the same way, as one word per binary digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tideline.llm.arrays import CACHE_BLOCK_SIZE, chunk_by_size, concat_ranges

LANES = 64

# Blocks without a lane within the radius are abandoned after every so many planes.
PLANES_PER_CHECK = 8

_LOW_LANE_MASKS = np.array([(1 << n) - 1 for n in range(LANES + 1)], np.uint64).view(
    np.int64
)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each 64-bit value, lowest bit first."""
    return np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits, lowest first, into 64-bit values."""
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        np.int64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Words by bit position and block. The last block is padded with zeros."""
    return pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = to_bit_planes(fingerprints)
    probes = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_blocks = (probes + 1) // LANES
    n_blocks = (ends[probes] - 1) // LANES - first_blocks + 1
    for part in chunk_by_size(n_blocks, CACHE_BLOCK_SIZE):
        probe = np.repeat(probes[part], n_blocks[part])
        block = concat_ranges(first_blocks[part], n_blocks[part])
        lanes = _mask_lanes_before(ends[probe], block) & ~_mask_lanes_before(
            probe + 1, block
        )
        kept, lanes = find_lanes_within_radius(
            planes, fingerprints[probe], block, lanes, radius
        )
        which, lane = np.nonzero(unpack_bits(lanes))
        yield probe[kept[which]], block[kept[which]] * LANES + lane


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with some lanes of a block: which comparisons keep any, and which lanes.

    The counters start so high that they overflow at ``radius + 1``, which strikes out a lane. High
    planes come first, because sorted blocks share their high bits and so fail together.
    """
    n_digits = max(radius.bit_length(), 1)
    head_start = 2**n_digits - 1 - radius
    digits = [
        np.full(len(lanes), -(head_start >> digit & 1)) for digit in range(n_digits)
    ]
    kept = np.arange(len(lanes))
    for low in reversed(range(0, 64, 2)):
        one, other = (
            planes[bit][blocks] ^ -(probes >> bit & 1) for bit in (low + 1, low)
        )
        digits[0], carry = _carry_save_add(digits[0], one, other)
        for digit in range(1, n_digits):
            digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
        lanes = lanes & ~carry
        if low % PLANES_PER_CHECK == 0:
            alive = np.flatnonzero(lanes)
            columns = kept, probes, blocks, lanes, *digits
            kept, probes, blocks, lanes, *digits = (column[alive] for column in columns)
            if not len(alive):
                break
    return kept, lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane: the sums' low digits and their carries."""
    odd = a ^ b
    return odd ^ c, a & b | odd & c


def _mask_lanes_before(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(positions - blocks * LANES, 0, LANES)]
