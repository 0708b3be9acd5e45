"""Vectorized 64-bit hashing of numeric arrays, deterministic across processes."""

import numpy as np


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every output bit depends on every input bit."""
    # The constants and shifts come from the SplitMix64 generator.
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each row of a matrix."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column, multiplier in zip(
        matrix.T, mix_bits(np.arange(matrix.shape[1])) | np.uint64(1)
    ):
        hashes += np.multiply(column, multiplier, dtype=np.uint64)
    return hashes


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix whose row ``i`` is ``values[i : i + width]``, zero-padded past the end."""
    return np.lib.stride_tricks.sliding_window_view(np.pad(values, (0, width)), width)[
        :-1
    ]
