"""Encode and query the BAI index of a coordinate-sorted BAM file.

The index maps each bin of a six-level hierarchy to file chunks, and each 16,384-base window to the first record that
overlaps it. File positions are virtual offsets: ``block_offset << 16 | offset_in_block``.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from strandloom.functions.flat import ranges, find_run_offsets

POSITION_BITS = 29
WINDOW_BITS = 14
BLOCK_BITS = 16
# (first bin number, log2 of the bin width) for each level, from coarsest to finest.
LEVELS = tuple(((8**level - 1) // 7, POSITION_BITS - 3 * level) for level in range(6))

# A run of consecutive records with the same start window and the same end window, plus its range of file offsets.
RUN_DTYPE = np.dtype(
    [
        ("contig", "<i4"),
        ("first", "<i4"),
        ("last", "<i4"),
        ("begin", "<i8"),
        ("end", "<i8"),
    ]
)

_MAGIC = b"BAI\1"
# Some tools store statistics in a pseudo-bin beyond this range.
_BIN_COUNT = (8 ** len(LEVELS) - 1) // 7


def compute_bins(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the smallest bin that contains each 0-based, half-open interval."""
    bins = np.zeros_like(starts)
    for first_bin, shift in LEVELS[1:]:
        bins = np.where(
            starts >> shift == (ends - 1) >> shift, first_bin + (starts >> shift), bins
        )
    return bins


def compute_runs(
    contigs: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Group records delimited by ``offsets`` into runs, skipping any that are unplaced or past the position limit."""
    contigs = np.where((starts >= 0) & (ends <= 1 << POSITION_BITS), contigs, -1)
    keys = (contigs, starts >> WINDOW_BITS, (ends - 1) >> WINDOW_BITS)
    bounds = find_run_offsets(*keys)
    runs = np.rec.fromarrays(
        [
            *(key[bounds[:-1]] for key in keys),
            offsets[bounds[:-1]],
            offsets[bounds[1:]],
        ],
        RUN_DTYPE,
    )
    return np.asarray(runs[runs["contig"] >= 0], RUN_DTYPE)


def _encode_contig_index(runs: np.ndarray) -> Iterator[bytes]:
    bins = compute_bins(runs["first"] << WINDOW_BITS, (runs["last"] + 1) << WINDOW_BITS)
    order = np.argsort(bins, kind="stable")
    bin_bounds = find_run_offsets(bins[order])
    yield struct.pack("<i", len(bin_bounds) - 1)
    for run_indices in (order[start:stop] for start, stop in pairwise(bin_bounds)):
        yield struct.pack("<Ii", bins[run_indices[0]], len(run_indices))
        yield np.column_stack(
            [runs["begin"][run_indices], runs["end"][run_indices]]
        ).astype("<u8").tobytes()

    window_counts = runs["last"] - runs["first"] + 1
    linear_index = np.full(runs["last"].max() + 1, runs["begin"].max())
    np.minimum.at(
        linear_index,
        ranges(runs["first"], window_counts),
        np.repeat(runs["begin"], window_counts),
    )
    # Backfill empty windows with the offset of the next non-empty window.
    yield struct.pack("<i", len(linear_index)) + np.minimum.accumulate(
        linear_index[::-1]
    )[::-1].astype("<u8").tobytes()


def encode_index(runs: np.ndarray, contig_count: int) -> bytes:
    """Serialize a BAI index from ``runs``, which must be in file order and use virtual offsets."""
    contig_sections = [struct.pack("<ii", 0, 0)] * contig_count
    for start, stop in pairwise(find_run_offsets(runs["contig"])):
        contig_sections[runs["contig"][start]] = b"".join(
            _encode_contig_index(runs[start:stop])
        )
    return b"".join([_MAGIC, struct.pack("<i", contig_count), *contig_sections])


def decode_chunks(index: bytes) -> np.ndarray:
    """Parse an index into one row per chunk: contig ID, bin, and start and end virtual offsets."""
    pos = 0

    def read_struct(fmt: str) -> tuple:
        nonlocal pos
        pos += struct.calcsize(fmt)
        return struct.unpack_from(fmt, index, pos - struct.calcsize(fmt))

    magic, contig_count = read_struct("<4si")
    if magic != _MAGIC:
        raise ValueError("not a BAM index")
    bins, offsets = [], []
    for contig in range(contig_count):
        for _ in range(*read_struct("<i")):
            bin_number, chunk_count = read_struct("<Ii")
            chunk_bytes = read_struct(f"<{16 * chunk_count}s")[0]
            if bin_number < _BIN_COUNT:
                bins.append((contig, bin_number, chunk_count))
                offsets.append(chunk_bytes)
        read_struct(f"<{8 * read_struct('<i')[0]}x")
    bins = np.array(bins, np.int64).reshape(-1, 3)
    return np.hstack(
        [
            bins[:, :2].repeat(bins[:, 2], axis=0),
            np.frombuffer(b"".join(offsets), "<i8").reshape(-1, 2),
        ]
    )


def find_offset_ranges(
    index: bytes, contigs: np.ndarray, min_pos: int, max_pos: int
) -> list[tuple[int, int]]:
    """Return, per contig ID, a virtual offset range covering all records that start in ``[min_pos, max_pos]``.

    Each range runs from the end of the bins entirely before the interval to the start of the bins entirely after it,
    so it also covers records the index omits. The ID one past the last contig selects records with no contig.
    """
    chunk_contigs, bins, chunk_starts, chunk_ends = decode_chunks(index).T
    first_bins, shifts = np.array(LEVELS)[
        np.searchsorted([level[0] for level in LEVELS], bins, side="right") - 1
    ].T
    min_keys = (chunk_contigs << 32) + (bins - first_bins << shifts)
    max_keys = min_keys + (1 << shifts) - 1
    min_order = np.argsort(min_keys)
    max_order = np.argsort(max_keys)
    prefix_max_ends = np.maximum.accumulate(np.append(0, chunk_ends[max_order]))
    suffix_min_starts = np.minimum.accumulate(
        np.append(chunk_starts[min_order], np.iinfo(np.int64).max)[::-1]
    )[::-1]
    lower_indices = np.searchsorted(max_keys[max_order], (contigs << 32) + min_pos)
    upper_indices = np.searchsorted(
        min_keys[min_order], (contigs << 32) + max_pos, side="right"
    )
    return list(
        zip(
            prefix_max_ends[lower_indices].tolist(),
            suffix_min_starts[upper_indices].tolist(),
        )
    )
