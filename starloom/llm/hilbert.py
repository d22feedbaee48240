"""Shifted Hilbert curves over random projections of vectors (Liao et al., 2001)."""

from __future__ import annotations

import numpy as np

AXES = 8
BITS = 7


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates below 2 ** ``bits``.

    From the coarsest level down, the lower bits are transformed into the frame of their sub-cube
    (Skilling, 2004). The interleaved bits then form the Gray code of the index.
    """
    axes = np.array(cells.T, np.int64, order="C")
    code = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit = (axis >> level) & 1
            code = (code << 1) | bit
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - bit)
            axes[0] ^= swap_mask | low_mask * bit
            axis ^= swap_mask
    for shift in (1, 2, 4, 8, 16, 32):
        code ^= code >> shift
    return code


def compute_curve_keys(vectors: np.ndarray, num_curves: int, seed: int) -> np.ndarray:
    """Return each non-zero vector's key on each curve. Keys depend only on the vector's direction.

    Each curve has its own projection and grid shift, so two nearby vectors separated by a cell
    boundary on one curve are likely to be neighbours on another.
    """
    rng = np.random.default_rng(seed)
    directions = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    keys = []
    for _ in range(num_curves):
        gaussian = rng.normal(size=(max(vectors.shape[1], AXES), AXES))
        projection = np.linalg.qr(gaussian).Q[: vectors.shape[1]] * np.sqrt(
            len(gaussian)
        )
        # The coordinates are roughly standard normal, and tanh spreads them evenly over the grid.
        shifted = np.tanh(directions @ projection + rng.uniform(-0.5, 0.5, AXES))
        cells = np.minimum((shifted + 1) * 2 ** (BITS - 1), 2**BITS - 1)
        keys.append(hilbert_index(cells, BITS))
    return np.column_stack(keys)
