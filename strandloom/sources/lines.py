"""Read text files into a DataFrame of numbered lines."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strandloom import storage
from strandloom.bounded import broadcast_lookup_table
from strandloom.functions import named_columns
from strandloom.functions.arrays import places
from strandloom.functions.flat import find_run_offsets
from strandloom.functions.text import LINE_BYTES
from strandloom.sources import schemas
from strandloom.sources.block_text import get_bgzf_file_sizes, scan_blocks

# File extensions that Spark uses to detect compressed text.
_UNSPLITTABLE_SUFFIXES = (".deflate", ".gz", ".lz4", ".snappy", ".zst")
_COMPRESSED_SUFFIXES = (".bgz", ".bz2", *_UNSPLITTABLE_SUFFIXES)
# Counting lines per split takes a full scan. With 128 MB splits, inputs up to about 130 TB are counted only once.
_MAX_FETCHED_SPLITS = 1_000_000

FILE_NAME = "url_decode(replace(encoded_name, '+', '%2B'))"


def scan_splits(
    spark: SparkSession, files: Sequence[str], separator: str | None = None
) -> DataFrame:
    """Read each ``line_text`` with its split key: ``encoded_name`` (see ``FILE_NAME``) and ``split_start``."""
    bgzf_sizes = get_bgzf_file_sizes(files)
    dfs = [scan_blocks(spark, bgzf_sizes)] if bgzf_sizes else []
    if non_bgzf_paths := [
        storage.escape_globs(path) for path in files if path not in bgzf_sizes
    ]:
        with storage.limit_listing_parallelism(spark):
            lines = spark.read.text(non_bgzf_paths, lineSep=separator)
        split_key_exprs = (
            "_metadata.file_name AS encoded_name",
            "_metadata.file_block_start AS split_start",
        )
        dfs.append(lines.selectExpr(*split_key_exprs, "value AS line_text"))
    return reduce(DataFrame.union, dfs)


def get_unsplittable_files(files: Sequence[str]) -> list[str]:
    """Return the files that must each be decompressed by a single task."""
    bgzf_sizes = get_bgzf_file_sizes(files)
    return [
        path
        for path in files
        if path.endswith(_UNSPLITTABLE_SUFFIXES) and path not in bgzf_sizes
    ]


def aggregate_lines_by_file(
    spark: SparkSession, files: Sequence[storage.FileEntry], **agg_exprs: str
) -> DataFrame:
    """Compute counts or sums over each file's ``line_text``. Line numbers aren't needed, so no lines are copied."""
    file_names = spark.createDataFrame(
        [(entry.name,) for entry in files], "file_name string"
    )
    if not files:
        return file_names.select(
            "file_name", *named_columns(**dict.fromkeys(agg_exprs, "0L"))
        )
    lines = scan_splits(spark, [entry.path for entry in files])
    file_totals = (
        lines.groupBy("encoded_name")
        .agg(*named_columns(**agg_exprs))
        .selectExpr(f"{FILE_NAME} AS file_name", *agg_exprs)
    )
    return file_names.join(file_totals, "file_name", "left").fillna(0)


def text_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the uncompressed size of a file or folder (non-recursive). Only compressed files are read."""
    files = storage.list_files(spark, path)
    plain_text_bytes = sum(
        entry.size for entry in files if not entry.name.endswith(_COMPRESSED_SUFFIXES)
    )
    if compressed_paths := [
        entry.path for entry in files if entry.name.endswith(_COMPRESSED_SUFFIXES)
    ]:
        return (
            plain_text_bytes
            + scan_splits(spark, compressed_paths)
            .selectExpr(f"coalesce(sum({LINE_BYTES}), 0)")
            .first()[0]
        )
    return plain_text_bytes


def number_in_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``scan_no``, each line's zero-based index within its split.

    A task always reads a split contiguously, regardless of how splits are assigned to tasks.
    """
    last_split, next_scan_no = None, 0
    for batch in batches:
        encoded_names = batch["encoded_name"]
        split_starts = batch["split_start"].to_numpy()
        run_offsets = find_run_offsets(
            encoded_names.dictionary_encode().indices.to_numpy(), split_starts
        )
        scan_nos = places(np.diff(run_offsets))
        if (encoded_names[0], split_starts[0]) == last_split:
            scan_nos[: run_offsets[1]] += next_scan_no
        last_split = (encoded_names[-1], split_starts[-1])
        next_scan_no = scan_nos[-1] + 1
        yield batch.append_column("scan_no", pa.array(scan_nos))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder (non-recursive) into ``file_name``, ``line_no`` and ``line_text`` columns."""
    return read_numbered_lines(
        spark, [entry.path for entry in storage.list_files(spark, path)]
    )


def read_numbered_lines(
    spark: SparkSession,
    files: Sequence[str],
    separator: str | None = None,
    as_one_text: bool = False,
) -> DataFrame:
    """Read plain or compressed files and number their lines from 0.

    Numbering restarts for each file, unless ``as_one_text`` is set to continue it across files in name order.

    Large files are read in parallel splits. A first pass counts the lines per split. Each split then numbers its lines
    locally and adds an offset derived from those counts, so no lines are shuffled or copied. Compressed input other
    than BGZF is staged so that downstream steps can run in parallel on a file that a single task decompressed.
    """
    if not files:
        return spark.createDataFrame([], schemas.LINES)
    lines = scan_splits(spark, files, separator)
    numbered_lines = lines.mapInArrow(
        number_in_splits, f"{lines.schema.toDDL()}, scan_no bigint"
    )
    if get_unsplittable_files(files) or any(path.endswith(".bz2") for path in files):
        lines = numbered_lines = storage.stage(numbered_lines, "lines")
    split_counts = lines.groupBy("encoded_name", "split_start").agg(
        *named_columns(size="count(*)")
    )
    window = (
        "ORDER BY encoded_name, split_start"
        if as_one_text
        else "PARTITION BY encoded_name ORDER BY split_start"
    )
    split_offsets = split_counts.selectExpr(
        "encoded_name",
        "split_start",
        f"{FILE_NAME} AS file_name",
        f"sum(size) OVER ({window}) - size AS shift",
    )
    return numbered_lines.join(
        broadcast_lookup_table(split_offsets, _MAX_FETCHED_SPLITS),
        ["encoded_name", "split_start"],
    ).selectExpr("file_name", "scan_no + shift AS line_no", "line_text")
