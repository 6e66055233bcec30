"""Hilbert curve keys for randomly projected and shifted vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_AXES, _BITS = 15, 4
# Number of axes whose top bits determine a key's prefix, and therefore its segment of the curve.
_LEADING_AXES = 9
# Grid half-width and maximum grid shift, in standard deviations.
_REACH, _SHIFT = 4.0, 0.25


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of grid cells with coordinates along axis 0 (Skilling, 2004)."""
    cells = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in range(len(cells)):
            invert_mask = (cells[axis] >> level & 1) * low_mask
            swap_mask = (cells[0] ^ cells[axis]) & (low_mask ^ invert_mask)
            cells[0] ^= invert_mask | swap_mask
            cells[axis] ^= swap_mask
    index = np.zeros(cells.shape[1:], np.int64)
    for level in range(bits - 1, -1, -1):
        for coordinates in cells:
            # XOR each bit with the previous output bit to decode the Gray code.
            index = index << 1 | (index ^ coordinates >> level) & 1
    return index


def _random_projections(
    num_dims: int, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Return unit vectors ``[curve, dimension, axis]`` taken consecutively from random rotations.

    This makes the curves' leading axes orthogonal, so neighbours separated on one curve may stay
    close on the next.
    """
    num_axes = min(_AXES, num_dims)
    num_leading = min(_LEADING_AXES, num_dims)
    num_vectors = count * num_leading + num_axes
    shape = -(-num_vectors // num_dims), num_dims, min(num_vectors, num_dims)
    directions = np.hstack(np.linalg.qr(rng.normal(size=shape)).Q)
    return np.array(
        [directions[:, curve * num_leading :][:, :num_axes] for curve in range(count)]
    )


def _multiprobe_perturbations(num_axes: int, probes: int) -> np.ndarray:
    """Return a ``[probe, i]`` mask of whether to cross the i-th nearest boundary (Lv et al., 2007).

    The first probe crosses no boundaries.
    """
    subsets = np.arange(1 << num_axes)[:, None] >> np.arange(num_axes) & 1
    return (
        subsets[
            np.argsort(subsets @ np.arange(1, num_axes + 1), kind="stable")[:probes]
        ]
        == 1
    )


@dataclass(frozen=True)
class HilbertCurves:
    """Hilbert curves over one vector space, each with its own projection and shifted grid."""

    projections: np.ndarray
    origins: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, seed: int) -> HilbertCurves:
        """Fit ``count`` curves whose grids cover most of ``sample`` (one vector per row)."""
        rng = np.random.default_rng(seed)
        axes = _random_projections(sample.shape[1], count, rng)
        stddevs = (sample @ axes).std(axis=1, keepdims=True)
        projections = axes / np.maximum(stddevs, 1e-9)
        means = (sample @ projections).mean(axis=1, keepdims=True)
        return cls(
            projections, means + rng.uniform(-_SHIFT, _SHIFT, means.shape) - _REACH
        )

    def keys(self, vectors: np.ndarray, probes: int = 1) -> Iterator[np.ndarray]:
        """Yield up to ``probes`` key arrays ``[curve, row]``: for the vectors, then their reflections.

        A vector near the midpoint of a leading axis has neighbours on the other side that are far
        away on the curve; probing its reflection finds them. Vectors outside a grid are clipped to
        its outer cells.
        """
        scaled = (vectors @ self.projections - self.origins) * (2**_BITS / (2 * _REACH))
        scaled = np.moveaxis(scaled, 2, 0)
        cells = np.clip(scaled, 0, 2**_BITS - 1).astype(np.uint8)
        boundary_ranks = (
            np.abs(scaled[:_LEADING_AXES] - 2**_BITS / 2)
            .argsort(axis=0)
            .argsort(axis=0)
        )
        for perturbation in _multiprobe_perturbations(len(boundary_ranks), probes):
            probe_cells = cells.copy()
            probe_cells[:_LEADING_AXES][perturbation[boundary_ranks]] ^= 2**_BITS - 1
            yield hilbert_index(probe_cells, _BITS)
