"""Vectorized 64-bit hashing of integers, words and word n-grams."""

import numpy as np
import pyarrow as pa

from strandloom.functions.arrays import places, text_bytes
from strandloom.functions.flat import sizes_to_offsets, byte_lengths

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def integer_hashes(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each integer."""
    increment, first_multiplier, second_multiplier = map(np.uint64, _SPLITMIX_CONSTANTS)
    mixed = values.astype(np.uint64) + increment
    mixed = (mixed ^ (mixed >> 30)) * first_multiplier
    mixed = (mixed ^ (mixed >> 27)) * second_multiplier
    return mixed ^ (mixed >> 31)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing its bytes with pseudorandom position weights. Strings must be non-empty."""
    lengths = byte_lengths(strings)
    weights = (integer_hashes(np.arange(lengths.max(initial=0))) | 1).take(
        places(lengths)
    )
    weights *= text_bytes(strings) + np.uint16(1)
    return integer_hashes(np.add.reduceat(weights, sizes_to_offsets(lengths)[:-1]))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset, weight in enumerate(integer_hashes(np.arange(width)) | 1):
        combined += hashes[offset : offset + num_windows] * weight
    return combined
