"""Tests that BGZF text read in multiple splits matches the uncompressed file. All file contents are synthetic."""

import gzip
import io
from itertools import batched
from random import Random

import pytest
from pyspark.errors import PythonException

from strandloom import storage
from strandloom.formats.bgzf import BlockWriter
from strandloom.plans.ingest.reads import chunk_bgzf_fastq
from strandloom.session import setting
from strandloom.sources.fastq import assemble_reads
from strandloom.sources.inputs import Inputs, Paths
from strandloom.sources.lines import read_lines, scan_splits
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.outputs import report, list_data_files
from tests.tables import random_bases


def compress_bgzf(text: bytes, *block_sizes: int) -> bytes:
    """Compress ``text`` as BGZF with randomly chosen block sizes and occasional empty blocks in between."""
    stream = io.BytesIO()
    rng = Random(len(text))
    offset = 0
    writer = BlockWriter(stream, 6)
    while offset < len(text):
        writer.write(text[offset : (offset := offset + rng.choice(block_sizes))])
        writer.finish(ends_file=offset >= len(text) or rng.random() < 0.1)
    return stream.getvalue()


def make_paired_fastq(num_pairs: int) -> bytes:
    """Build paired FASTQ with qualities starting with "@", names ending in "/1", one long read and one invalid pair."""
    rng, fastq_lines = Random(1), []
    for i in range(2 * num_pairs):
        read_len = 30_000 if i == 41 else 50
        fastq_lines += [
            f"@r{i // 2}é/1/{i % 2 + 1}",
            random_bases(rng, read_len),
            "+" * (i != 7),
            "@" * read_len,
        ]
    return "\n".join(fastq_lines).encode()


@pytest.mark.parametrize("ending", ["", "\n"])
def test_lines_match_uncompressed_file(spark, tmp_path, ending):
    fragments = Random(2).choices(
        ["a", "é€", "\n", "\n", "\r\n", "\r", "long" * 60], k=600
    )
    text = f"﻿{''.join(fragments)}last{ending}".encode()
    (tmp_path / "plain").write_bytes(text)
    (tmp_path / "in blocks+.bgz").write_bytes(compress_bgzf(text, 1, 2, 3, 50, 700))
    (tmp_path / "whole.gz").write_bytes(gzip.compress(text))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 900):
        actual = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    expected = [row[1:] for row in actual if row[0] == "plain"]
    assert actual == [
        (name, *row)
        for name in ("in blocks+.bgz", "plain", "whole.gz")
        for row in expected
    ]


def test_reads_single_file_in_parallel_without_staging_a_copy(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.fq").write_bytes(make_paired_fastq(400))
    (tmp_path / "a.fq.gz").write_bytes(compress_bgzf(make_paired_fastq(400), 100, 3000))
    staged_dfs, write_table = [], storage.write_table
    monkeypatch.setattr(
        storage,
        "write_table",
        lambda *args: staged_dfs.append(write_table(*args)) or staged_dfs[-1],
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 12_000):
        assert (
            scan_splits(spark, [f"file:{tmp_path}/a.fq.gz"]).rdd.getNumPartitions() > 10
        )
        sources = (
            Inputs(spark, Paths(fastq=f"{tmp_path}/{name}")).fastq
            for name in ("a.fq.gz", "a.fq")
        )
        assert_tables_equal(
            *(assemble_reads(source).drop("file_name") for source in sources)
        )
    assert max(df.count() for df in staged_dfs) < 200


def test_chunks_contain_complete_pairs_in_order(spark, tmp_path):
    (tmp_path / "a 1.fq.gz").write_bytes(compress_bgzf(make_paired_fastq(60), 999))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 12_000):
        chunks_df = chunk_bgzf_fastq(
            spark,
            Paths(fastq=f"{tmp_path}/a 1.fq.gz"),
            f"{tmp_path}/out",
            chunk_bases=1500,
        )
    chunk_sizes = {0: 15, 1: 5, 21: 11, 22: 15, 23: 13}
    assert collect_sorted_rows(chunks_df.groupBy("file_name", "chunk_no").count()) == [
        ("a 1.fq.gz", *item) for item in chunk_sizes.items()
    ]
    assert collect_sorted_rows(chunks_df, "chunk_no", "sort_no", "read_name")[2:4] == [
        (0, 3, "r2é/1"),
        (0, 4, "r4é/1"),
    ]
    output = b"".join(
        gzip.decompress(path.read_bytes())
        for path in list_data_files(tmp_path / "out/chunks")
    )
    assert [*batched(output.splitlines(), 8)] == [
        pair for pair in batched(make_paired_fastq(60).splitlines(), 8) if all(pair)
    ]
    assert report(tmp_path / "out") == {"chunks": 5, "broken_pairs": 1}


def test_truncated_file_fails_the_job(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(compress_bgzf(make_paired_fastq(60), 999)[:-100])
    with pytest.raises(PythonException):
        read_lines(spark, str(tmp_path)).count()
