"""Shifted Hilbert curves for locality-preserving ordering of vectors."""

from dataclasses import dataclass

import numpy as np

_BITS_PER_AXIS = 16


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, as a row of bytes.

    A vectorized implementation of Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(coords.T, np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip_mask ^= (axes[-1] >> level & 1) * np.uint16((1 << level) - 1)
    bit_planes = [(axes ^ flip_mask).T >> level & 1 for level in reversed(range(bits))]
    return np.ascontiguousarray(np.packbits(np.hstack(bit_planes).astype(bool), axis=1))


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve over a low-dimensional random projection, with a randomly shifted grid."""

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_axes: int, rng: np.random.Generator
    ) -> "Curve":
        """Generate a random curve, centred and scaled to a sample of the vectors."""
        dimensions = sample.shape[1]
        basis = np.linalg.qr(
            rng.standard_normal((dimensions, min(num_axes, dimensions)))
        )[0]
        centre = np.median(sample, axis=0)
        scale = np.median(np.abs((sample - centre) @ basis)) or 1.0
        return cls(centre, basis / scale, rng.random(basis.shape[1]))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert key. The arctangent keeps outliers within the grid."""
        scaled = (
            np.nan_to_num(np.arctan((vectors - self.centre) @ self.projection)) / np.pi
            + 0.5
        )
        coords = (scaled + self.shift) / 2 * (2**_BITS_PER_AXIS - 1)
        return hilbert_keys(coords, _BITS_PER_AXIS)
