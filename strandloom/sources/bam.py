"""Read alignment records from BAM files in parallel splits, without an index."""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate, batched, chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strandloom.formats import bam, bgzf
from strandloom.formats.bai import BLOCK_BITS
from strandloom.functions import derive_columns
from strandloom.functions.flat import sizes_to_offsets
from strandloom.session import get_shuffle_partitions
from strandloom.sources import schemas
from strandloom.storage import FileEntry

SPLIT_BYTES = 32 << 20
RECORDS_PER_BATCH = 4_000
MAX_SPLITS_PER_TASK = 8

# Every record is longer than 2 ** _MIN_RECORD_BITS bytes.
_MIN_RECORD_BITS = 5
_TAG_FIELDS = pa.struct(
    {"read_group": pa.string(), "lib": pa.string(), "tags": pa.list_(pa.string())}
)
# Number of consecutive plausible records required to detect a split's first record boundary.
_CHAIN_LENGTH = 4


def cumulative_split_counts(
    files: Sequence[FileEntry], split_bytes: int = SPLIT_BYTES
) -> list[int]:
    """Return the number of splits preceding each file, followed by the total split count."""
    return [
        0,
        *accumulate(max(entry.size - 1, 0) // split_bytes + 1 for entry in files),
    ]


def _create_file_listing(
    spark: SparkSession, files: Sequence[FileEntry], **extra_columns: list
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(dict(zip(FileEntry._fields, zip(*files))) | extra_columns)
    )


def record_schema(columns: Collection[str] = ()) -> StructType:
    """Return the ``ALIGNMENTS`` schema pruned to ``columns``, or the full schema if ``columns`` is empty."""
    fields = StructType.fromDDL(schemas.ALIGNMENTS)
    return StructType(
        [field for field in fields if not columns or field.name in columns]
    )


def read_bam(
    spark: SparkSession,
    files: Sequence[FileEntry],
    split_bytes: int = SPLIT_BYTES,
    first_split: int = 0,
    columns: Collection[str] = (),
) -> DataFrame:
    """Read BAM records. ``rec_id`` increases in file order, with gaps, from the base ID of split ``first_split``.

    A task decompresses one split of ``split_bytes`` at a time. With many splits, it reads several consecutive ones.
    """
    schema = record_schema(columns)
    if not files:
        return spark.createDataFrame([], schema)
    *split_offsets, num_splits = cumulative_split_counts(files, split_bytes)
    splits_per_task = min(
        ceil(num_splits / get_shuffle_partitions(spark)), MAX_SPLITS_PER_TASK
    )
    listing = _create_file_listing(
        spark,
        files,
        earlier=split_offsets,
        bytes_before=[(first_split + n) * split_bytes for n in split_offsets],
    )
    starts_expr = f"posexplode(sequence(0L, greatest(size - 1, 0L), {split_bytes}L)) AS (place, start)"
    splits = derive_columns(
        listing.selectExpr("*", starts_expr),
        first="0L",
        end=f"least(start + {split_bytes}, size)",
    )
    partitioned_splits = splits.repartitionById(
        ceil(num_splits / splits_per_task),
        F.expr(f"int((earlier + place) div {splits_per_task})"),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return read_splits(
            sorted(_rows(batches), key=itemgetter("earlier", "start")), schema.names
        )

    return partitioned_splits.mapInArrow(read_partition, schema)


def read_bam_headers(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Read each file's header text as numbered lines."""
    headers = _create_file_listing(spark, files).mapInArrow(
        _read_headers, "file_name string, text string"
    )
    return headers.selectExpr(
        "file_name", r"posexplode(split(text, '\n')) AS (line_no, line_text)"
    )


class BamReader:
    """An open BAM file with its listing entry and parsed header."""

    def __init__(self, entry: dict, file: pa.NativeFile):
        self._entry, self.file = entry, file
        header_reader = bgzf.BlockReader(file, 0)
        self.text, self.contigs, body_offset = bam.decode_header(header_reader)
        self.body = header_reader.position_of(body_offset)
        read_group_lines = re.findall(r"^@RG\t.*", self.text, re.MULTILINE)
        read_groups = [
            dict(re.findall(r"\t(\w\w):([^\t]*)", line)) for line in read_group_lines
        ]
        self._libraries = {
            group["ID"]: group.get("LB") for group in read_groups if "ID" in group
        }

    def _tag_fields(self, encoded_tags: bytes) -> tuple:
        tags = bam.decode_tags(encoded_tags)
        read_group = next((tag[5:] for tag in tags if tag.startswith("RG:")), None)
        return (
            read_group,
            self._libraries.get(read_group),
            [tag for tag in tags if not tag.startswith("RG:")],
        )

    def to_arrow(
        self,
        records: Sequence[bytes],
        record_ids: np.ndarray,
        columns: Sequence[str] = (),
    ) -> pa.RecordBatch:
        """Decode this file's records into an Arrow batch of the given ``ALIGNMENTS`` columns (all by default)."""

        def any_requested(*names: str) -> bool:
            return not columns or not set(columns).isdisjoint(names)

        decoded = bam.decode_records(records, any_requested("seq", "qual"))
        num_records = len(records)
        contig_names = pa.array([None, *self.contigs], pa.string())
        encoded_tags = (
            decoded["tags"]
            if any_requested(*_TAG_FIELDS.names)
            else pa.repeat(b"", num_records)
        )
        tags = bam.map_distinct(self._tag_fields, encoded_tags, _TAG_FIELDS)
        written_at = pa.scalar(
            self._entry["modified_ms"] * 1000, pa.timestamp("us", "UTC")
        )
        batch = pa.record_batch(
            {
                "rec_id": record_ids,
                "file_name": pa.repeat(self._entry["name"], num_records),
                "written_at": pa.repeat(written_at, num_records),
                "read_name": decoded["read_name"],
                "flag": decoded["flag"].astype(np.int32),
                "contig": contig_names.take(decoded["contig"] + 1),
                "pos": pa.array(decoded["start"] + 1, mask=decoded["start"] == -1),
                "mapq": decoded["mapq"].astype(np.int32),
                "cigar": decoded["cigar"],
                "mate_contig": contig_names.take(decoded["mate_contig"] + 1),
                "mate_pos": pa.array(
                    decoded["mate_start"] + 1, mask=decoded["mate_start"] == -1
                ),
                **{name: decoded[name] for name in ("tlen", "seq", "qual")},
                **dict(zip(_TAG_FIELDS.names, tags.flatten())),
            }
        )
        return batch.select(columns) if columns else batch


@contextmanager
def opened(entry: dict) -> Iterator[BamReader]:
    """Open a ``BamReader`` for a file listing entry."""
    filesystem, path = bgzf.locate(entry["path"])
    with filesystem.open_input_file(path) as file:
        yield BamReader(entry, file)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _read_headers(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in _rows(files):
        with opened(entry) as reader:
            yield pa.record_batch({"file_name": [entry["name"]], "text": [reader.text]})


def read_splits(
    splits: Iterable[dict], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read records from splits: file listing entries with a ``start``, an ``end`` and a ``first`` virtual offset.

    A record's ID is derived from its offset and its file's ``bytes_before``, so it is independent of split boundaries.
    """
    for _, (*file_splits,) in groupby(splits, itemgetter("path")):
        with opened(file_splits[0]) as reader:
            for split in file_splits:
                body_start = max(reader.body, divmod(split["first"], 1 << BLOCK_BITS))
                batches = _read_split_records(
                    reader.file,
                    split["start"],
                    split["end"],
                    body_start,
                    len(reader.contigs),
                )
                for records, offsets in batches:
                    record_ids = (
                        split["bytes_before"] << BLOCK_BITS - _MIN_RECORD_BITS
                    ) + (offsets >> _MIN_RECORD_BITS)
                    yield reader.to_arrow(records, record_ids, columns)


def _is_record_chain_start(
    blocks: bgzf.BlockReader, offset: int | None, contig_count: int
) -> bool:
    for _ in range(_CHAIN_LENGTH):
        offset = bam.plausible_record_end(blocks, offset, contig_count)
        if offset is None or not blocks.holds(offset + 1):
            return offset == len(blocks.data)
    return True


def _find_first_record(
    blocks: bgzf.BlockReader, start: int, end: int, contig_count: int
) -> int:
    return next(
        (
            offset
            for offset in range(start, end)
            if _is_record_chain_start(blocks, offset, contig_count)
        ),
        end,
    )


def _read_split_records(
    file: pa.NativeFile,
    start: int,
    end: int,
    body_start: tuple[int, int],
    contig_count: int,
) -> Iterator[tuple[Sequence[bytes], np.ndarray]]:
    """Yield batches of the records that start in blocks beginning in ``[start, end)``, with their virtual offsets.

    BAM has no sync markers, so every split but the first must detect a record boundary heuristically. Each
    split verifies that the same search makes the next split start exactly where this one stopped. A false match
    can therefore fail the job, but can't drop a record or produce a spurious one.
    """
    body_block_offset, body_offset_in_block = body_start
    if body_block_offset >= end:
        return
    is_first_split = body_block_offset >= start
    blocks = bgzf.BlockReader(
        file, body_block_offset if is_first_split else bgzf.find_block(file, start)
    )
    while blocks.next_offset < end:
        blocks.read_block()
    uncompressed_size = len(blocks.data)
    next_split_offset = blocks.next_offset
    offset = (
        body_offset_in_block
        if is_first_split
        else _find_first_record(blocks, 0, uncompressed_size, contig_count)
    )
    for records in batched(
        bam.iter_records(blocks, offset, uncompressed_size), RECORDS_PER_BATCH
    ):
        record_offsets = offset + sizes_to_offsets(
            np.fromiter(map(len, records), np.int64)
        )
        yield records, blocks.virtual_offsets(record_offsets[:-1])
        offset = int(record_offsets[-1])
    if (
        bgzf.find_block(file, end) != next_split_offset
        or _find_first_record(blocks, uncompressed_size, offset, contig_count) != offset
    ):
        raise ValueError(
            f"the BAM file can't be split at byte {end}; choose another split size"
        )
