"""Write gzip-compatible, block-compressed (BGZF) text files with caller-defined names."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom import storage
from strandloom.formats import bgzf
from strandloom.functions import named_columns
from strandloom.functions.arrays import text_bytes
from strandloom.functions.flat import find_run_offsets
from strandloom.session import get_shuffle_partitions
from strandloom.sinks.bam import COMPRESSION_LEVEL, published


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = find_run_offsets(batch["file"].dictionary_encode().indices.to_numpy())
        yield from (batch[start:stop] for start, stop in pairwise(offsets))


def _write_files(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, file_batches in groupby(
        _split_batches_by_file(batches), lambda batch: batch["file"][0].as_py()
    ):
        with published(folder, name) as stream:
            writer = bgzf.BlockWriter(stream, level)
            for batch in file_batches:
                writer.write(text_bytes(batch["text"]).data)
            writer.finish()
        yield pa.record_batch({"file": [name]})


def write_block_files(
    df: DataFrame,
    path: str,
    file: str,
    sort_keys: Sequence[str],
    text_expr: str,
    level: int = COMPRESSION_LEVEL,
) -> int:
    """Write ``text_expr`` and a newline for each row to the file named by ``file``, and return the file count.

    Each file is written by a single task, so file sizes should be bounded. The directory is published atomically.
    """
    spark, file_counts = df.sparkSession, []
    lines = df.select(
        *sort_keys, *named_columns(file=file, text=rf"concat({text_expr}, '\n')")
    )
    ordered = (
        lines.repartition(get_shuffle_partitions(spark), "file")
        .sortWithinPartitions("file", *sort_keys)
        .drop(*sort_keys)
    )

    def write(folder: str) -> None:
        storage.make_folder(spark, folder)
        manifest = ordered.mapInArrow(
            partial(_write_files, storage.qualify_path(spark, folder), level),
            "file string",
        )
        file_counts.append(manifest.count())

    storage.publish_once(spark, path, write)
    return sum(file_counts)
