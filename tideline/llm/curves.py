"""Shifted Hilbert curves over random projections of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_AXES = 12
BITS_PER_AXIS = 4

# The low bits of a key order vectors in the same grid cell by id.
TIE_BREAK_BITS = 64 - N_AXES * BITS_PER_AXIS

# Maximum grid shift in either direction, as a fraction of the grid width.
MAX_SHIFT = 0.125


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one row of coordinates per cell.

    Uses Skilling's transform: undo the curve's rotations and reflections from the coarsest
    level down, interleave the bits, and decode them as a Gray code.
    """
    axes = cells.T.astype(np.uint16)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & low_bits_mask & ~reflect_mask
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.uint64)
    parity = np.zeros(len(cells), np.uint16)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << np.uint64(1) | parity
    return keys


def lift_to_unit_sphere(vectors: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Map vectors to a unit sphere, reducing maximum inner product to nearest neighbour search.

    Indexed vectors are divided by ``max_norm`` and get an extra coordinate that brings them to unit
    length. For queries, pass None: they are normalized and their extra coordinate is 0.
    """
    scaled = vectors / (max_norm or np.linalg.norm(vectors, axis=1, keepdims=True))
    extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack((scaled, extra_coordinate * bool(max_norm)))


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert ordering of points. A point's position is its rank among the sampled points."""

    projection: np.ndarray
    centre: np.ndarray
    shift: np.ndarray
    sampled_ids: np.ndarray
    sampled_keys: np.ndarray | None = None

    @classmethod
    def fit(
        cls, points: np.ndarray, ids: np.ndarray, axes: np.ndarray, shift: np.ndarray
    ) -> HilbertCurve:
        projection = axes / np.maximum((points @ axes).std(axis=0), 1e-9)
        grid_params = (
            projection,
            np.median(points @ projection, axis=0),
            shift,
            np.sort(ids),
        )
        return cls(*grid_params, np.sort(cls(*grid_params).keys(points, ids)))

    def coordinates(self, points: np.ndarray) -> np.ndarray:
        """Project points onto the curve's axes, in standard deviations from the median."""
        return points @ self.projection - self.centre

    def keys(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return sort keys. Ids break ties within a grid cell, so even dense cells can be split."""
        unit_coordinates = 0.5 + 0.5 * np.tanh(0.8 * self.coordinates(points))
        grid_size = 1 << BITS_PER_AXIS
        cells = np.clip((unit_coordinates + self.shift) * grid_size, 0, grid_size - 1)
        keys = hilbert_keys(cells, BITS_PER_AXIS) << np.uint64(TIE_BREAK_BITS)
        tie_breakers = (np.searchsorted(self.sampled_ids, ids) << TIE_BREAK_BITS) // (
            len(self.sampled_ids) + 1
        )
        return keys | tie_breakers.astype(np.uint64)

    def positions(self, keys: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.searchsorted(self.sampled_keys, keys), len(self.sampled_keys) - 1
        )


def fit_curves(
    points: np.ndarray, ids: np.ndarray, n_curves: int
) -> list[HilbertCurve]:
    """Fit curves with axes as orthogonal as the dimension allows, so they miss different neighbours."""
    rng = np.random.default_rng(0)
    dim = points.shape[1]
    curves = []
    while len(curves) < n_curves:
        n_new_curves = min(max(dim // N_AXES, 1), n_curves - len(curves))
        rotation = np.linalg.qr(
            rng.normal(size=(max(dim, N_AXES), n_new_curves * N_AXES))
        )[0][:dim]
        for axes in np.hsplit(rotation, n_new_curves):
            curves.append(
                HilbertCurve.fit(
                    points, ids, axes, rng.uniform(-MAX_SHIFT, MAX_SHIFT, N_AXES)
                )
            )
    return curves
