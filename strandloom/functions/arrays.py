"""Flatten Arrow string columns into NumPy arrays for vectorized per-base operations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNKNOWN_BASE_CODE = 4

_BASE_CODES = np.full(256, UNKNOWN_BASE_CODE, np.uint8)
_BASE_CODES[list(b"ACGT")] = _BASE_CODES[list(b"acgt")] = range(4)


def text_bytes(strings: pa.Array) -> np.ndarray:
    """Return the concatenated UTF-8 bytes of all strings, treating nulls as empty."""
    strings = strings.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = strings.buffers()
    if len(strings) == 0 or data_buffer is None:
        return np.empty(0, np.uint8)
    offsets = np.frombuffer(offsets_buffer, np.int64)
    return np.frombuffer(data_buffer, np.uint8)[
        offsets[strings.offset] : offsets[strings.offset + len(strings)]
    ]


def code_points(strings: pa.Array) -> np.ndarray:
    """Return the concatenated Unicode code points of all strings."""
    data = text_bytes(strings)
    if data.max(initial=0) < 0x80:
        return data
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def text_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in characters, or 0 for nulls."""
    return pc.utf8_length(strings).fill_null(0).to_numpy().astype(np.int64)


def to_base_codes(sequences: pa.Array) -> np.ndarray:
    """Encode sequences as a flat array: 0-3 for A, C, G and T (case-insensitive), otherwise ``UNKNOWN_BASE_CODE``."""
    return _BASE_CODES.take(code_points(sequences), mode="clip")


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each character's 0-based index within its own string, given the lengths of concatenated strings."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum per-character values into one total per string."""
    totals = np.zeros(len(lengths), np.int64)
    is_nonempty = lengths > 0
    totals[is_nonempty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[is_nonempty], dtype=np.int64
    )
    return totals


def tally(
    mask: np.ndarray, *keys: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Group by integer keys and return the distinct key columns, group sizes and counts where ``mask`` is true."""
    if len(mask) == 0:
        empty = np.empty(0, np.int64)
        return [empty] * len(keys), empty, empty
    key_mins = [int(key.min()) for key in keys]
    shape = [int(key.max()) - key_min + 1 for key, key_min in zip(keys, key_mins)]
    group_ids = np.zeros(len(mask), np.int64)
    for key, key_min, dim_size in zip(keys, key_mins, shape):
        group_ids *= dim_size
        group_ids += key
        group_ids -= key_min
    # bincount is faster than sorting unless the key space is much larger than the input.
    if group_ids.max() < 16 * len(group_ids):
        counts = np.bincount(group_ids)
        unique_ids = np.flatnonzero(counts)
        counts = counts[unique_ids]
    else:
        unique_ids, counts = np.unique(group_ids, return_counts=True)
    true_counts = np.bincount(
        np.searchsorted(unique_ids, group_ids[mask]), minlength=len(unique_ids)
    )
    return (
        [
            key + key_min
            for key, key_min in zip(np.unravel_index(unique_ids, shape), key_mins)
        ],
        counts,
        true_counts,
    )
