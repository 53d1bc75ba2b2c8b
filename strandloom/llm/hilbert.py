"""Sort keys that order vectors along randomly rotated and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

# A key has one bit per axis and level, and must fit a signed 64-bit integer.
AXES = 15
LEVELS = 4

_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, levels: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below ``2 ** levels`` (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(levels - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_bits_mask * (1 - in_upper_half)
            axes[0] ^= swap_bits | low_bits_mask * in_upper_half
            axis ^= swap_bits
    # Interleaved level by level, the bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(levels)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curve:
    """A Hilbert ordering: vectors are projected onto a few axes, mapped into the unit cube, shifted and quantized."""

    projection: np.ndarray
    centre: np.ndarray
    shift: np.ndarray

    @classmethod
    def draw(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Create a curve with random axes, orthogonal where dimensions allow, scaled to unit variance on ``sample``."""
        u, _, vh = np.linalg.svd(
            rng.normal(size=(sample.shape[1], AXES)), full_matrices=False
        )
        std = (sample @ u @ vh).std(axis=0)
        projection = u @ vh / np.maximum(std, np.finfo(np.float32).eps)
        return cls(
            projection,
            (sample @ projection).mean(axis=0),
            rng.uniform(0, _MAX_SHIFT, AXES),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector on this curve."""
        unit_coords = (
            (np.tanh(vectors @ self.projection - self.centre) + 1) / 2 + self.shift
        ) / (1 + _MAX_SHIFT)
        return hilbert_keys(np.floor(unit_coords * (1 << LEVELS)), LEVELS)
