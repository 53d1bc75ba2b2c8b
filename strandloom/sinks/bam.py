"""Write alignment records to BAM files directly from Spark tasks."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom import storage
from strandloom.formats import bai, bam, bgzf
from strandloom.functions import derive_columns_once
from strandloom.functions.arrays import text_bytes
from strandloom.functions.cigar import REFERENCE_SPAN, is_well_formed
from strandloom.functions.flags import IS_MAPPED
from strandloom.functions.flat import sizes_to_offsets, byte_lengths, find_run_offsets
from strandloom.functions.text import matches
from strandloom.operators.filters import (
    with_read_and_mate_contigs,
    with_validation_errors,
)
from strandloom.session import get_shuffle_partitions
from strandloom.sinks.sam import Header

COMPRESSION_LEVEL = 2
FILE_PER_TASK = "format_string('part-%08d', spark_partition_id())"

_COPY_BUFFER_BYTES = 8 << 20
_MANIFEST_SCHEMA = "file_name string, records bigint"
_PART_SCHEMA = "file string, piece string, path string, offset bigint, size bigint, records bigint, runs binary"
_CONTIG_SCHEMA = pa.schema(
    {"contig_idx": pa.int32(), "contig": pa.string(), "contig_length": pa.int64()}
)

_IS_BAM_ENCODABLE = f"""({matches("read_name", "[!-~]{1,254}")}
    AND least(pos, mate_pos, 1) = 1 AND greatest(pos, mate_pos, tlen, -tlen - 1) < {2**31}
    AND (cigar IS NULL OR {is_well_formed()})
    AND (seq IS NULL OR {matches("seq", f"[{bam.BASES}]++")}))"""

_RECORD_EXPRS = (
    "read_name",
    "flag",
    "coalesce(contig_idx, -1) AS contig",
    "coalesce(pos, 0) - 1 AS start",
    f"coalesce(pos, 0) - 1 + IF({IS_MAPPED}, greatest({REFERENCE_SPAN}, 1), 1) AS end",
    "mapq",
    "coalesce(cigar, '') AS cigar",
    "coalesce(mate_contig_idx, -1) AS mate_contig",
    "coalesce(mate_pos, 0) - 1 AS mate_start",
    "tlen",
    "coalesce(seq, '') AS seq",
    "qual",
    r"concat_ws('\n', filter(tags, tag -> NOT startswith(tag, 'RG:')), concat('RG:Z:', read_group)) AS tags",
)


def with_header_contigs(records: DataFrame, header: Header) -> DataFrame:
    """Apply ``with_read_and_mate_contigs`` using the header's sequence dictionary, preserving row order.

    The dictionary was collected under a size limit, so it is safe to broadcast.
    """
    rows = [
        dict(zip(_CONTIG_SCHEMA.names, (index, *contig)))
        for index, contig in enumerate(header.contigs)
    ]
    table = pa.Table.from_pylist(rows, _CONTIG_SCHEMA)
    return with_read_and_mate_contigs(
        records, F.broadcast(records.sparkSession.createDataFrame(table))
    )


def split_for_bam(records: DataFrame, sound_only: bool) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``with_read_and_mate_contigs`` into BAM-encodable rows and rejected rows.

    Rejected rows include their validation errors in ``problems``. Of these errors, only an unknown contig or invalid
    base qualities prevent encoding. With ``sound_only``, rows with any other error are rejected as well.
    """
    errors_expr = (
        "problems"
        if sound_only
        else "array_intersect(problems, array('unknown_contig', 'bad_quality'))"
    )
    validated = derive_columns_once(
        with_validation_errors(records),
        fits=f"size({errors_expr}) = 0 AND {_IS_BAM_ENCODABLE}",
    )
    return validated.filter("fits"), validated.filter("NOT fits").drop("fits")


def write_bam(
    records: DataFrame,
    header: Header,
    path: str,
    stem: str = FILE_PER_TASK,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write records accepted by ``split_for_bam`` in input order, and return each file's name and record count.

    ``stem`` is a SQL expression for the output file name. Each file's records must be contiguous within one partition.
    Files are renamed into place only when complete and a retried task writes the same names, so no records are lost
    or duplicated.
    """
    spark = records.sparkSession
    header_bytes = bam.encode_header(header.text, header.contigs)

    def write(folder: str) -> None:
        storage.make_folder(spark, folder)
        write_files = partial(
            _write_files, storage.qualify_path(spark, folder), header_bytes, level
        )
        manifest = records.selectExpr(f"{stem} AS stem", *_RECORD_EXPRS).mapInArrow(
            write_files, _MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{folder}/manifest")

    storage.publish_once(spark, path, write)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def write_indexed_bam(
    records: DataFrame,
    header: Header,
    path: str,
    file: str,
    piece: str,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one coordinate-sorted BAM and ``.bai`` index per value of ``file``; return file names and record counts.

    Each file is assembled from parts ordered by the string expression ``piece``. A part's records must be contiguous
    within one partition. Parts are compressed and indexed in parallel, then concatenated without recompression.
    """
    spark = records.sparkSession

    def write(folder: str) -> None:
        with storage.attempt(spark, path) as temp_dir, storage.staging_scope():
            for directory in (folder, temp_dir):
                storage.make_folder(spark, directory)
            bam_records = records.selectExpr(
                f"concat({file}, '/', {piece}) AS stem", *_RECORD_EXPRS
            )
            parts = bam_records.mapInArrow(
                partial(_write_parts, storage.qualify_path(spark, temp_dir), level),
                _PART_SCHEMA,
            )
            parts_by_file = storage.stage(parts, "pieces").repartition(
                get_shuffle_partitions(spark), "file"
            )
            concat_parts = partial(
                _concat_parts, storage.qualify_path(spark, folder), header, level
            )
            manifest = parts_by_file.sortWithinPartitions("file", "piece").mapInArrow(
                concat_parts, _MANIFEST_SCHEMA
            )
            manifest.write.parquet(f"{folder}/manifest")

    storage.publish_once(spark, path, write)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _group_by_file_stem(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[tuple[pa.RecordBatch, pa.Array]]]]:
    """Group consecutive records by file stem, pairing each batch slice with its BAM-encoded bytes."""

    def iter_slices() -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        for batch in batches:
            encoded = bam.encode_records(batch)
            for start, stop in pairwise(
                find_run_offsets(batch["stem"].dictionary_encode().indices.to_numpy())
            ):
                yield batch[start:stop], encoded[start:stop].view(pa.string())

    return groupby(iter_slices(), lambda pair: pair[0]["stem"][0].as_py())


@contextmanager
def published(path: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file in the directory ``path``, and rename it to ``name`` on success."""
    filesystem, folder = bgzf.locate(path)
    temp_path = f"{folder}/_attempt-{TaskContext.get().taskAttemptId()}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def _write_files(
    path: str, start: bytes, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for stem, slices in _group_by_file_stem(batches):
        with published(path, f"{stem}.bam") as stream:
            writer, count = bgzf.BlockWriter(stream, level), 0
            writer.write(start)
            for _, encoded in slices:
                writer.write(text_bytes(encoded).data)
                count += len(encoded)
            writer.finish()
        yield pa.record_batch({"file_name": [f"{stem}.bam"], "records": [count]})


def _write_parts(
    path: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write parts sequentially to one file per task attempt, and yield each part's metadata."""
    attempt_path = f"{path}/{TaskContext.get().taskAttemptId()}"
    filesystem, location = bgzf.locate(attempt_path)
    with filesystem.open_output_stream(location) as stream:
        for stem, slices in _group_by_file_stem(batches):
            offset, writer, runs, count = (
                stream.tell(),
                bgzf.BlockWriter(stream, level),
                [],
                0,
            )
            for batch, encoded in slices:
                record_offsets = writer.accepted + sizes_to_offsets(
                    byte_lengths(encoded)
                )
                runs.append(
                    bai.compute_runs(
                        *(
                            batch[name].to_numpy()
                            for name in ("contig", "start", "end")
                        ),
                        record_offsets,
                    )
                )
                writer.write(text_bytes(encoded).data)
                count += len(encoded)
            size, runs = writer.finish(ends_file=False), np.concatenate(runs)
            runs["begin"], runs["end"] = writer.virtual_offsets(
                runs["begin"]
            ), writer.virtual_offsets(runs["end"])
            file, _, part_key = stem.partition("/")
            metadata = {
                "file": file,
                "piece": part_key,
                "path": attempt_path,
                "offset": offset,
                "size": size,
            }
            yield pa.RecordBatch.from_pylist(
                [metadata | {"records": count, "runs": runs.tobytes()}]
            )


def _copy_part(piece: dict, stream: pa.NativeFile) -> np.ndarray:
    """Append a part to ``stream`` and return its index runs with virtual offsets adjusted to the output file."""
    runs = np.frombuffer(piece["runs"], bai.RUN_DTYPE).copy()
    for field in ("begin", "end"):
        runs[field] += stream.tell() << bai.BLOCK_BITS
    filesystem, location = bgzf.locate(piece["path"])
    with filesystem.open_input_file(location) as source:
        shutil.copyfileobj(
            source.get_stream(piece["offset"], piece["size"]),
            stream,
            _COPY_BUFFER_BYTES,
        )
    return runs


def _concat_parts(
    path: str, header: Header, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    header_bytes = bam.encode_header(header.text, header.contigs)
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file, (*parts,) in groupby(rows, itemgetter("file")):
        with published(path, f"{file}.bam") as stream:
            header_writer = bgzf.BlockWriter(stream, level)
            header_writer.write(header_bytes)
            header_writer.finish(ends_file=False)
            runs = np.concatenate([_copy_part(part, stream) for part in parts])
            bgzf.BlockWriter(stream, level).finish()
        with published(path, f"{file}.bam.bai") as stream:
            stream.write(bai.encode_index(runs, len(header.contigs)))
        yield pa.record_batch(
            {
                "file_name": [f"{file}.bam"],
                "records": [sum(part["records"] for part in parts)],
            }
        )
