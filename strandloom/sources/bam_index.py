"""Fetch records that overlap given intervals from indexed BAM files.

The indexes are loaded as a table of chunks and joined with the intervals' bins. Each matching chunk is read once,
however many intervals it matches, and the chunks of a high-coverage locus are distributed across tasks like any others.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom import storage
from strandloom.formats import bai, bam, bgzf
from strandloom.functions import derive_columns
from strandloom.functions.cigar import END_POS, IS_PLACED
from strandloom.operators.intervals import overlap_join
from strandloom.session import get_shuffle_partitions
from strandloom.sources import schemas
from strandloom.sources.bam import RECORDS_PER_BATCH, BamReader, opened

_FILE_SCHEMA = "path string, name string, size bigint, modified_ms bigint"


def _list_chunks(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in files):
        filesystem, path = bgzf.locate(entry["path"] + ".bai")
        with opened(entry) as reader, filesystem.open_input_stream(path) as index:
            chunks = [
                (reader.contigs[contig], *rest)
                for contig, *rest in bai.decode_chunks(index.read()).tolist()
            ]
        if chunks:
            columns = [
                *(pa.repeat(value, len(chunks)) for value in entry.values()),
                *map(pa.array, zip(*chunks)),
            ]
            yield pa.record_batch(columns, [*entry, "contig", "bin", "begin", "end"])


def _read_chunk_records(reader: BamReader, chunks: Iterator[dict]) -> Iterator[bytes]:
    """Yield each chunk's records, filtered to its bin because some indexers merge chunks across other bins' records."""
    blocks = None
    for chunk in chunks:
        block_offset, offset_in_block = divmod(chunk["begin"], 1 << bai.BLOCK_BITS)
        end_block_offset, end_offset_in_block = divmod(
            chunk["end"], 1 << bai.BLOCK_BITS
        )
        if blocks is None or blocks.first_offset != block_offset:
            blocks = bgzf.BlockReader(reader.file, block_offset)
        records = bam.iter_records(
            blocks,
            offset_in_block,
            blocks.start_of(end_block_offset) + end_offset_in_block,
        )
        yield from (
            record for record in records if bam.get_record_bin(record) == chunk["bin"]
        )


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for entry, chunks in groupby(rows, itemgetter("file")):
        with opened(entry) as reader:
            for records in batched(
                _read_chunk_records(reader, chunks), RECORDS_PER_BATCH
            ):
                yield reader.to_arrow(records, np.zeros(len(records), np.int64))


def fetch_overlapping(
    files: Sequence[storage.FileEntry], intervals: DataFrame
) -> DataFrame:
    """Return one row per overlapping pair of closed interval and placed record. Each file needs a ``.bai`` sidecar.

    Rows contain the record's fields except ``rec_id``, plus the interval's extra columns. BAI can't index
    records that end beyond position ``2 ** 29``, so these are never returned.
    """
    spark = intervals.sparkSession
    listing = spark.createDataFrame(files, _FILE_SCHEMA)
    chunks = listing.mapInArrow(
        _list_chunks,
        f"{_FILE_SCHEMA}, contig string, bin bigint, begin bigint, end bigint",
    )
    max_pos = 1 << bai.POSITION_BITS
    intervals = derive_columns(
        intervals.filter(f"start_pos <= {max_pos}"),
        end_pos=f"least(end_pos, {max_pos})",
    )
    bin_exprs = (
        f"sequence({first_bin} + shiftright(start_pos - 1, {shift}), {first_bin} + shiftright(end_pos - 1, {shift}))"
        for first_bin, shift in bai.LEVELS
    )
    bins = intervals.selectExpr(
        "contig", f"explode(concat({', '.join(bin_exprs)})) AS bin"
    ).distinct()
    matched_chunks = storage.stage(
        chunks.join(bins, ["contig", "bin"], "left_semi"), "chunks"
    )
    sorted_chunks = matched_chunks.repartitionByRange(
        get_shuffle_partitions(spark), "path", "begin"
    ).sortWithinPartitions("path", "begin")
    records = sorted_chunks.selectExpr(
        f"struct({', '.join(listing.columns)}) AS file", "bin", "begin", "end"
    ).mapInArrow(_read_chunks, schemas.ALIGNMENTS)
    record_intervals = derive_columns(
        records.filter(IS_PLACED).drop("rec_id"), start_pos="pos", end_pos=END_POS
    )
    return overlap_join(record_intervals, intervals, right_is_smaller=True)
