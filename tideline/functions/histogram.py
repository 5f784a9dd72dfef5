"""Adaptive histogram that widens its bins to keep the state size bounded for any input."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tideline.functions.coded_aggregates import Aggregator
from tideline.functions.windows import require_at_least

# Minimum batch size at which vectorized counting in NumPy is faster than adding values one by one.
MIN_ARRAY_VALUES = 32


class HistogramBins(NamedTuple):
    """Value counts by bin index, where bin ``i`` covers ``[i * 2**level, (i + 1) * 2**level)``."""

    level: int
    counts: dict[int, int]


@dataclass(frozen=True)
class HistogramMode(Aggregator[HistogramBins]):
    """Compute the modal bin of a histogram, as ``band_width``, ``band_start`` and ``band_n``.

    The bin width is the smallest power of two (at least 1) that yields at most ``max_bands``
    non-empty bins, so it is independent of add and merge order. Ties resolve to the lowest bin.
    Null, NaN and infinite values are ignored; the result is null if no values remain.
    """

    max_bands: int = 16

    returns = "struct<band_width: double, band_start: double, band_n: bigint>"

    def __post_init__(self):
        # No bin spans zero, so a mix of negative and positive values needs at least two bins.
        require_at_least(2, max_bands=self.max_bands)

    def empty(self) -> HistogramBins:
        return HistogramBins(0, {})

    def add(self, state: HistogramBins, value: float | None) -> HistogramBins:
        if value is None or not math.isfinite(value):
            return state
        bin_index = math.floor(value) >> state.level
        state.counts[bin_index] = state.counts.get(bin_index, 0) + 1
        return self._within_limit(state)

    def add_all(self, state: HistogramBins, column: pa.Array) -> HistogramBins:
        if len(column) < MIN_ARRAY_VALUES or not pa.types.is_floating(column.type):
            return super().add_all(state, column)
        values = column.drop_null().to_numpy()
        floored = np.floor(values[np.isfinite(values)])
        bin_indices, counts = np.unique(
            np.floor(np.ldexp(floored, -state.level)), return_counts=True
        )
        return self.merge(
            state,
            HistogramBins(
                state.level, dict(zip(map(int, bin_indices), counts.tolist()))
            ),
        )

    def merge(self, state: HistogramBins, other: HistogramBins) -> HistogramBins:
        return self._within_limit(
            _merge_bins_at_level(max(state.level, other.level), state, other)
        )

    def result(self, state: HistogramBins) -> tuple[float, float, int] | None:
        if not state.counts:
            return None
        bin_index, bin_count = min(
            state.counts.items(), key=lambda item: (-item[1], item[0])
        )
        width = 2.0**state.level
        return width, bin_index * width, bin_count

    def _within_limit(self, state: HistogramBins) -> HistogramBins:
        while len(state.counts) > self.max_bands:
            state = _merge_bins_at_level(state.level + 1, state)
        return state


def _merge_bins_at_level(level: int, *histograms: HistogramBins) -> HistogramBins:
    counts = Counter()
    for histogram in histograms:
        for bin_index, bin_count in histogram.counts.items():
            counts[bin_index >> (level - histogram.level)] += bin_count
    return HistogramBins(level, dict(counts))
