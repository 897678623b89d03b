"""Hilbert curve indices, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates from 0 to ``2**bits - 1``.

    Cells with consecutive indices share a face.
    """
    axes = list(cells.T.astype(np.int64))
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        low_mask = bit_mask - 1
        for axis in axes:
            should_reflect = axis & bit_mask > 0
            swap_bits = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_bits)
            axis ^= swap_bits

    gray = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(cells), np.int64)
    for bit_mask in bit_masks:
        flip_mask ^= np.where(gray[-1] & bit_mask, bit_mask - 1, 0)
    gray ^= flip_mask

    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in gray:
            keys = keys << 1 | axis >> bit & 1
    return keys
