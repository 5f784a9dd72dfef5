"""NumPy idioms for ragged data and 64-bit hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_32_MASK = np.uint64(0xFFFFFFFF)

# So many 64-bit values stay in a core's cache from one operation to the next.
CACHE_BLOCK_SIZE = 1 << 14


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble integers one-to-one into uniform 64-bit hashes, differently for each salt."""
    mixed = values.astype(np.uint64)
    offset = np.uint64((salt + 1) * int(GOLDEN_GAMMA) % 2**64)
    for start in range(0, len(mixed), CACHE_BLOCK_SIZE):
        block = mixed[start : start + CACHE_BLOCK_SIZE]
        block += offset
        block ^= block >> np.uint64(30)
        block *= _MIX_MULTIPLIER_1
        block ^= block >> np.uint64(27)
        block *= _MIX_MULTIPLIER_2
        block ^= block >> np.uint64(31)
    return mixed


def combine(columns: Iterable[np.ndarray], salt: int = 0) -> np.ndarray:
    """One hash per row of several hash columns. Their order matters."""
    first, *others = columns
    combined = first.astype(np.uint64)
    for column in others:
        combined *= GOLDEN_GAMMA
        combined += column
    return mix(combined, salt)


def hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map hashes evenly to ``range(n_slots)``, keeping their order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_slots) >> np.uint64(32)).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, followed by the total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(lengths: np.ndarray) -> np.ndarray:
    """For pieces laid end to end, the number of the piece that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of rows that are equal in all columns."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive items into portions that exceed ``limit`` by less than their last item."""
    for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(start, start + length)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    return ordered[fresh]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in ascending order, and where each came from. Equal ones keep their order.

    A plain sort is several times faster than ``argsort``, so positions ride in the low bits. The
    few hashes that differ only in those bits are put right afterwards.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low).view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] >= ordered[:-1]).all():
        return ordered, order
    correction = np.argsort(ordered, kind="stable")
    return ordered[correction], order[correction]


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``range(size)`` lie in one of the half-open spans."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest of ``width`` hashes, from each position on.

    Hashes compare by their upper half and ties go left, so equal windows choose alike.
    """
    best = hashes & ~LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        best[:-step] = np.minimum(best[:-step], best[step:])
        reach += step
    return (best & LOW_32_MASK).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The length of each list; 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


class HashIndex:
    """Finds hashes in a sorted array. A bitmap turns most absent ones away without a search."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._occupied = np.zeros(max(8 * len(sorted_hashes), 1 << 16), bool)
        self._occupied[hash_to_slots(sorted_hashes, len(self._occupied))] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions, in ``wanted`` and in the index, of the hashes that both hold."""
        maybe = np.flatnonzero(
            self._occupied[hash_to_slots(wanted, len(self._occupied))]
        )
        places = np.minimum(
            np.searchsorted(self.hashes, wanted[maybe]), len(self.hashes) - 1
        )
        found = self.hashes[places] == wanted[maybe]
        return maybe[found], places[found]
