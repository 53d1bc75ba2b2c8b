"""Mask bases where the mates of a short fragment overlap, so that they aren't double-counted as evidence."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandloom.functions import cigar, flags
from strandloom.functions.arrays import code_points, text_lengths
from strandloom.functions.flat import sizes_to_offsets, ranges
from strandloom.operators.rewriting import RegionRewrite

MASK = "!"

_IS_ELIGIBLE = f"""{flags.has(flags.PAIRED)} AND {flags.has(flags.FIRST_MATE)} != {flags.has(flags.SECOND_MATE)}
    AND {flags.IS_PRIMARY} AND {cigar.IS_PLACED} AND length(qual) = {cigar.total_length(cigar.READ_CONSUMING_OPS)}"""
_BLOCKS = f"""IF({cigar.IS_SINGLE_MATCH},
    array(struct(pos AS start_pos, 1L AS read_pos, {cigar.SINGLE_MATCH_LENGTH} AS size)),
    transform({cigar.operations(cigar.ALIGNED_OPS)}, op -> struct(op.start_pos, op.read_pos, op.size)))"""


def _aligned_blocks(records: pa.RecordBatch) -> pa.RecordBatch:
    row_indices = np.repeat(
        np.arange(len(records)), records["blocks"].value_lengths().fill_null(0)
    )
    blocks = pa.RecordBatch.from_struct_array(records["blocks"].flatten())
    mates = (records["flag"].to_numpy()[row_indices] & flags.SECOND_MATE > 0).astype(
        np.int64
    )
    record_fields = {
        "row": row_indices,
        "mate": mates,
        **{name: records[name].take(row_indices) for name in ("fragment", "contig")},
    }
    return pa.record_batch(
        record_fields | dict(zip(blocks.column_names, blocks.columns))
    )


def _find_overlapping_bases(
    blocks: pa.RecordBatch, fragments: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and 0-based read offset of each base in ``fragments`` covered by an earlier row of the other mate."""
    indices = pc.index_in(blocks["fragment"], fragments)
    blocks, fragment = blocks.filter(
        indices.is_valid()
    ), indices.drop_null().to_numpy().astype(np.int64)
    row, mate, start, size = (
        blocks[name].to_numpy() for name in ("row", "mate", "start_pos", "size")
    )
    mate_starts = np.full((len(fragments), 2), np.iinfo(np.int64).max)
    mate_ends = np.zeros((len(fragments), 2), np.int64)
    np.minimum.at(mate_starts, (fragment, mate), start)
    np.maximum.at(mate_ends, (fragment, mate), start + size)
    # Only positions within the other mate's span are compared base by base.
    overlap_starts = np.maximum(start, mate_starts[fragment, 1 - mate])
    overlap_lengths = np.maximum(
        np.minimum(start + size, mate_ends[fragment, 1 - mate]) - overlap_starts, 0
    )
    block = np.repeat(np.arange(len(blocks)), overlap_lengths)
    positions = ranges(overlap_starts, overlap_lengths)
    unique_sites, site = np.unique(
        positions * len(fragments) + fragment[block], return_inverse=True
    )
    first_row = np.full((len(unique_sites), 2), np.iinfo(np.int64).max)
    np.minimum.at(first_row, (site, mate[block]), row[block])
    is_already_covered = first_row[site, 1 - mate[block]] < row[block]
    read_offsets = positions + (blocks["read_pos"].to_numpy() - 1 - start)[block]
    return row[block][is_already_covered], read_offsets[is_already_covered]


def _mask_qualities(
    records: pa.RecordBatch, row_indices: np.ndarray, read_offsets: np.ndarray
) -> pa.RecordBatch:
    mask_counts = np.bincount(row_indices, minlength=len(records)).astype(np.int32)
    quals_to_mask = records["qual"].filter(mask_counts > 0)
    codes = code_points(quals_to_mask).astype("<u4")
    row_offsets = sizes_to_offsets(text_lengths(quals_to_mask))
    codes[row_offsets[np.cumsum(mask_counts > 0)[row_indices] - 1] + read_offsets] = (
        ord(MASK)
    )
    text = codes.tobytes().decode("utf-32-le")
    masked_quals = pa.array(
        (text[start:stop] for start, stop in pairwise(row_offsets.tolist())),
        quals_to_mask.type,
    )
    quals = pc.replace_with_mask(records["qual"], mask_counts > 0, masked_quals)
    return (
        records.drop_columns("qual")
        .append_column("qual", quals)
        .append_column("masked_bases", pa.array(mask_counts))
    )


def mask_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mask mate overlaps in sorted records, buffering only the aligned blocks that later records can still overlap."""
    buffered = []
    for records in batches:
        batch_blocks = _aligned_blocks(records)
        blocks = pa.concat_batches([*buffered, batch_blocks])
        yield _mask_qualities(
            records, *_find_overlapping_bases(blocks, batch_blocks["fragment"].unique())
        )
        can_overlap = pc.greater(
            pc.add(blocks["start_pos"], blocks["size"]), records["pos"][-1]
        )
        blocks = blocks.filter(
            pc.and_(pc.equal(blocks["contig"], records["contig"][-1]), can_overlap)
        )
        buffered = [blocks.set_column(0, "row", pa.repeat(-1, len(blocks)))]


MATE_OVERLAP_MASKING = RegionRewrite(
    mask_overlaps,
    behind=0,
    related=["read_name"],
    helpers={
        "blocks": f"IF({_IS_ELIGIBLE}, {_BLOCKS}, NULL)",
        "fragment": "concat(length(contig), ':', contig, read_name)",
    },
    added="masked_bases int",
    keeps_places=True,
)
