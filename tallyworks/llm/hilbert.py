"""Hilbert space-filling curve, which orders all cells of a grid so that consecutive cells are adjacent."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, whose coordinates range from 0 to 2**bits - 1.

    Implements the algorithm from J. Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = list(cells.astype(np.int64).T)
    if len(axes) * bits > 63:
        raise ValueError("a key has at most 63 bits")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for dim in range(len(axes)):
            is_bit_set = (axes[dim] >> level & 1) == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axes[dim]) & low_mask)
            axes[0] = axes[0] ^ np.where(is_bit_set, low_mask, swap_mask)
            axes[dim] = axes[dim] ^ swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # The interleaved bits are the key's Gray code; decode it to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
