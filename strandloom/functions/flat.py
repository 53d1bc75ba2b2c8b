"""Helpers for ragged arrays: many short lists stored as one flat NumPy array plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``sizes[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split the lists into consecutive slices, each exceeding ``target_size`` by less than its last list's size."""
    return (
        slice(*pair)
        for pair in pairwise(
            find_run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each string, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def to_arrow_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy Arrow string or binary array."""
    offset_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def to_arrow_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_arrow_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return column.flatten().to_numpy(), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )
