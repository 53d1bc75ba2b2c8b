"""Read block-compressed (BGZF) text in parallel, without staging a decompressed copy.

A split contains the blocks that start in its byte range. Block and line boundaries don't align, so a split owns each
line that follows a line feed in its blocks, and reads into subsequent blocks to complete the last line.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strandloom.formats import bgzf
from strandloom.functions.arrays import places
from strandloom.functions.flat import sizes_to_offsets

_SUFFIXES = (".gz", ".bgz")
_MAX_CONCURRENT_FILES = 16
_TEXT_BYTES_PER_BATCH = 4 << 20
_MIN_SPLIT_BYTES = 1 << 16
# Approximate ratio of uncompressed to compressed size.
_COMPRESSION_RATIO = 4


def _get_size_if_bgzf(path: str) -> int | None:
    try:
        filesystem, fs_path = bgzf.locate(path)
    except (pa.ArrowException, OSError):
        return None
    with filesystem.open_input_file(fs_path) as file:
        return file.size() if bgzf.is_bgzf(file) else None


def get_bgzf_file_sizes(paths: Sequence[str]) -> dict[str, int]:
    """Return the sizes of the BGZF files in ``paths``. Files that only Spark can access are treated as plain gzip."""
    compressed_paths = [path for path in paths if path.endswith(_SUFFIXES)]
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return {
            path: size
            for path, size in zip(
                compressed_paths, pool.map(_get_size_if_bgzf, compressed_paths)
            )
            if size
        }


def _read_split_text(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Yield a split's lines in chunks of bounded size."""
    blocks = bgzf.BlockReader(file, start and bgzf.find_block(file, start))
    skip_first_line = start > 0
    buffer = blocks.data
    while blocks.next_offset < end and blocks.read_block():
        if skip_first_line:
            skip_first_line = b"\n" not in buffer
            del buffer[: buffer.find(b"\n") + 1 or len(buffer)]
        if len(buffer) >= _TEXT_BYTES_PER_BATCH and (
            last_line_end := buffer.rfind(b"\n") + 1
        ):
            yield bytes(buffer[:last_line_end])
            del buffer[:last_line_end]
    if bgzf.find_block(file, end) != blocks.next_offset:
        raise ValueError(
            f"the block-compressed file is damaged, or can't be split, near byte {end}"
        )
    if not skip_first_line:
        search_start = len(buffer)
        while buffer.find(b"\n", search_start) < 0 and blocks.read_block():
            pass
        yield bytes(buffer[: buffer.find(b"\n", search_start) + 1 or len(buffer)])


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read splits as lines, handling line endings and stripping the byte order mark like Spark's text reader."""
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = bgzf.locate(split["path"])
        with filesystem.open_input_file(path) as file:
            for chunk_index, text in enumerate(
                filter(None, _read_split_text(file, split["start"], split["end"]))
            ):
                text = (
                    text
                    if chunk_index or split["start"]
                    else text.removeprefix(BOM_UTF8)
                )
                text = (
                    text.replace(b"\r\n", b"\n")
                    .replace(b"\r", b"\n")
                    .removesuffix(b"\n")
                )
                lines = (
                    pc.split_pattern(pa.array([text]), "\n").flatten().view(pa.string())
                )
                name, start = (
                    pa.repeat(value, len(lines))
                    for value in (quote(path.rpartition("/")[2]), split["start"])
                )
                yield pa.record_batch(
                    {"encoded_name": name, "split_start": start, "line_text": lines}
                )


def scan_blocks(spark: SparkSession, sizes_by_path: Mapping[str, int]) -> DataFrame:
    """Read the files from ``get_bgzf_file_sizes`` as ``scan_splits`` rows. Splits are sized like Spark file splits."""
    file_sizes = np.array(list(sizes_by_path.values()))
    bytes_per_core = max(
        -(-int(file_sizes.sum()) // spark.sparkContext.defaultParallelism),
        _MIN_SPLIT_BYTES,
    )
    split_bytes = min(
        bytes_per_core, spark._jconf.filesMaxPartitionBytes() // _COMPRESSION_RATIO + 1
    )
    split_counts = -(-file_sizes // split_bytes)
    file_indices = np.repeat(np.arange(len(file_sizes)), split_counts)
    starts = places(split_counts) * split_bytes
    task_ids = (
        (sizes_to_offsets(file_sizes)[file_indices] + starts) // split_bytes
    ).astype(np.int32)
    splits = {
        "path": pa.array(list(sizes_by_path)).take(file_indices),
        "start": starts,
        "end": starts + split_bytes,
        "task": task_ids,
    }
    partitioned_splits = spark.createDataFrame(pa.table(splits)).repartitionById(
        int(task_ids[-1]) + 1, "task"
    )
    return partitioned_splits.mapInArrow(
        _read_splits, "encoded_name string, split_start bigint, line_text string"
    )
