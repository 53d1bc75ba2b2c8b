"""Tests split-read segments against full DP matrices over the remaining bases. All sequences are synthetic."""

import re
from functools import partial
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import Row

from strandloom.plans.align.jobs import align_reads_local, align_split_reads
from strandloom.plans.region_files.jobs import aligned_to_region_files
from strandloom.session import run_concurrently
from strandloom.sources.inputs import Paths
from tests.aligning import (
    ADAPTER,
    damaged,
    local_optima,
    repetitive_genome,
    rescore_alignment,
    merge_genome_blocks,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.outputs import report
from tests.tables import (
    dictionary,
    fastq,
    genome_blocks,
    lines,
    random_bases,
    reverse_complement,
    write_tables,
)


def get_query_interval(record: Row, size: int) -> tuple[int, int]:
    """Return the half-open interval of a record's aligned bases in the original read orientation."""
    clips = [
        int(digits or 0)
        for digits in re.fullmatch(
            r"(?:(\d+)[SH])?.*M(?:(\d+)[SH])?", record.cigar
        ).groups()
    ]
    leading_clip, trailing_clip = reversed(clips) if record.flag & 16 else clips
    return leading_clip, size - trailing_clip


def strip_hard_clips(record: Row) -> Row:
    return Row(**record.asDict() | {"cigar": re.sub(r"\d+H", "", record.cigar)})


def assert_optimal_split(
    seq: str, start: int, stop: int, scores: dict, ref_segments: list
) -> None:
    """Assert that the top-scoring segment is optimal for seq[start:stop], then recurse on both flanks."""
    overlapping = {
        interval: score
        for interval, score in scores.items()
        if interval[0] < stop and start < interval[1]
    }
    assert all(
        start <= segment_start and segment_stop <= stop
        for segment_start, segment_stop in overlapping
    )
    optima = local_optima(seq[start:stop], ref_segments)
    assert max(overlapping.values(), default=None) == (
        optima[0].score if optima else None
    )
    if overlapping:
        segment_start, segment_stop = max(overlapping, key=overlapping.get)
        del overlapping[segment_start, segment_stop]
        assert_optimal_split(seq, start, segment_start, overlapping, ref_segments)
        assert_optimal_split(seq, segment_stop, stop, overlapping, ref_segments)


def test_read_spanning_two_breakpoints_is_split_and_routed(spark, tmp_path):
    chr1 = random_bases(Random(1), 900)
    chr2 = random_bases(Random(2), 900)
    seq = "NNN".join([reverse_complement(chr2[100:150]), chr1[200:290], chr1[700:740]])
    qual = "".join(chr(35 + i % 39) for i in range(len(seq)))
    text = [
        "@pair",
        seq,
        "+",
        qual,
        *fastq(("pair", reverse_complement(chr1[400:500]))),
    ]
    blocks = genome_blocks("chr1", chr1) + genome_blocks("chr2", chr2)
    contigs = dictionary(chr1=10**8, chr2=10**8)
    tables = write_tables(
        tmp_path / "in",
        ref_blocks=blocks,
        fastq_lines=lines({"a": text}),
        dict_lines=contigs,
    )
    align_split_reads(spark, tables, f"{tmp_path}/out", max_insert=500)
    records = spark.read.parquet(f"{tmp_path}/out/records")
    assert collect_sorted_rows(
        records,
        "read_no",
        "part",
        "flag",
        "contig",
        "pos",
        "cigar",
        "mate_pos",
        "tlen",
        "seq",
        "qual",
    ) == [
        (0, 0, 99, "chr1", 201, "53S90M43S", 401, 300, seq, qual),
        (
            0,
            1,
            2048 + 99 + 16,
            "chr2",
            101,
            "136H50M",
            401,
            0,
            chr2[100:150],
            qual[:50][::-1],
        ),
        (0, 2, 2048 + 99, "chr1", 701, "146H40M", 401, 0, chr1[700:740], qual[-40:]),
        (1, 0, 147, "chr1", 401, "100M", 201, -300, chr1[400:500], "I" * 100),
    ]
    primary = "chr1,201,+,53S90M43S,60,0;"
    head = "chr2,101,-,136S50M,60,0;"
    tail = "chr1,701,+,146S40M,60,0;"
    assert [
        tags for *_, tags in collect_sorted_rows(records, "read_no", "part", "tags")
    ] == [
        ["XM:i:0", "AS:i:90", f"SA:Z:{head}{tail}"],
        ["XM:i:0", "AS:i:50", f"SA:Z:{primary}{tail}"],
        ["XM:i:0", "AS:i:40", f"SA:Z:{primary}{head}"],
        ["XM:i:0", "AS:i:100"],
    ]
    assert (
        report(tmp_path / "out").items()
        >= {"split_reads": 1, "supplementary": 2}.items()
    )
    aligned_to_region_files(
        spark, Paths(tables, f"{tmp_path}/out/records"), f"{tmp_path}/routed"
    )
    routed = spark.read.parquet(f"{tmp_path}/routed/regions")
    assert collect_sorted_rows(
        routed.select("cigar").distinct()
    ) == collect_sorted_rows(records, "cigar")


def test_each_segment_is_optimal_for_remaining_bases(spark, tmp_path):
    rng = Random(3)
    genome = repetitive_genome(rng)

    def sample_segment(size: int) -> str:
        start = rng.randrange(len(genome) - size)
        bases = genome[start : start + 45] + damaged(
            rng, genome[start + 45 : start + size], size > 100, size // 60
        )
        return (
            rng.choice([bases, reverse_complement(bases)])
            + ADAPTER[: rng.choice([0, 0, 10, 40])]
        )

    seqs = [
        "".join(map(sample_segment, rng.sample([50, 85, 150, 230], i % 4 + 1)))
        for i in range(40)
    ] + [ADAPTER]
    reads = lines(
        {
            name: fastq(*(("r", seq) for seq in seqs[i::2]))
            for i, name in enumerate("01")
        }
    )
    tables = write_tables(
        tmp_path / "in", ref_blocks=genome_blocks("chr1", genome), fastq_lines=reads
    )
    align_split_reads(spark, tables, f"{tmp_path}/out", single_end=True)
    records = (
        spark.read.parquet(f"{tmp_path}/out/records")
        .orderBy("read_no", "file_name", "part")
        .collect()
    )
    ref_segments = merge_genome_blocks(tables)
    for seq, (_, read_records) in zip(
        seqs, groupby(records, lambda row: (row.read_no, row.file_name)), strict=True
    ):
        mapped = [record for record in read_records if record.contig]
        assert_optimal_split(
            seq,
            0,
            len(seq),
            {get_query_interval(row, len(seq)): row.score for row in mapped},
            ref_segments,
        )
        for record in mapped:
            bases = (
                seq[slice(*get_query_interval(record, len(seq)))]
                if record.part
                else seq
            )
            assert record.seq == (
                reverse_complement(bases) if record.flag & 16 else bases
            )
            assert (
                rescore_alignment(strip_hard_clips(record), ref_segments).score
                == record.score
            )
    assert max(record.part for record in records) >= 3 and records[-1].flag == 4


def test_primary_records_match_local_aligner(spark, awkward):
    jobs = (
        partial(job, spark, awkward) for job in (align_split_reads, align_reads_local)
    )
    split, local = run_concurrently(spark, *jobs)
    assert_tables_equal(split.filter("part = 0").select(local.columns), local)


def test_splits_sample_transcript_reads_into_exons(spark, data_dir, tmp_path):
    source_names = {"fastq_lines": "rna_fastq_lines", "ref_blocks": "ref_blocks"}
    input_rows = {
        table: pq.read_table(data_dir / f"sf0.01/{name}.parquet").to_pylist()
        for table, name in source_names.items()
    }
    tables = write_tables(tmp_path / "in", **input_rows)
    align_split_reads(spark, tables, f"{tmp_path}/out")
    supplementary = (
        spark.read.parquet(f"{tmp_path}/out/records").filter("part > 0").collect()
    )
    ref_segments = merge_genome_blocks(tables)
    assert len(supplementary) > 50 and all(
        rescore_alignment(strip_hard_clips(row), ref_segments).score == row.score
        for row in supplementary
    )
