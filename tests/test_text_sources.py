"""Tests that jobs return the same results for text files and line tables. All file contents are synthetic."""

import bz2
import gzip
from itertools import batched, groupby
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from strandloom import catalog
from strandloom.plans.ingest.reads import input_inventory
from strandloom.plans.variants.combining import read_vcf
from strandloom.session import setting
from strandloom.sources import line_groups
from strandloom.sources.inputs import Inputs, Paths
from strandloom.sources.lines import read_lines
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows
from tests.tables import lines, random_bases, write_tables


def export(tables_dir: str, table_name: str, folder: Path) -> str:
    folder.mkdir()
    rows = pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()
    for file_name, file_rows in groupby(
        rows, lambda row: row.get("file_name", table_name)
    ):
        (folder / file_name).write_text(
            "".join(f"{row['line_text']}\n" for row in file_rows)
        )
    return str(folder)


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    file_lines = [
        "" if line_no % 7 == 0 else f"line {line_no} é" * (line_no % 40)
        for line_no in range(3000)
    ]
    (tmp_path / "a b+c[1]%20.txt").write_text("\n".join(file_lines))
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"one\r\ntwo\r\n"))
    (tmp_path / "empty").touch()
    (tmp_path / "inner").mkdir()
    (tmp_path / "inner" / "skipped").write_text("never read\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", 20_000):
        actual_rows = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    expected_rows = [
        ("a b+c[1]%20.txt", line_no, text) for line_no, text in enumerate(file_lines)
    ]
    assert actual_rows == [
        *expected_rows,
        ("packed.gz", 0, "one"),
        ("packed.gz", 1, "two"),
    ]


@pytest.mark.parametrize(
    ("size", "split_bytes", "batch_rows"),
    [(4, 60, 10_000), (8, 700, 7), (4, 1 << 20, 3)],
)
def test_lines_are_grouped_across_batches_splits_and_files(
    spark, tmp_path, size, split_bytes, batch_rows
):
    rng = Random(2)
    counts = {
        "a b+c%20.fq": 203,
        "even.fq": 16,
        "none.fq": 0,
        "one.fq": 1,
        "p.gz": 30,
        "q.gz": 9,
        "r.bz2": 11,
    }
    lines_by_file = {
        name: [random_bases(rng, rng.choice([0, 3, 9, 90])) for _ in range(n)]
        for name, n in counts.items()
    }
    for name, file_lines in lines_by_file.items():
        compress = {".gz": gzip.compress, ".bz2": bz2.compress}.get(
            Path(name).suffix, bytes
        )
        (tmp_path / name).write_bytes(
            compress("".join(f"{line}\n" for line in file_lines).encode())
        )
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes),
        setting(spark, "spark.sql.files.maxPartitionNum", 3),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows),
    ):
        actual_rows = collect_sorted_rows(
            line_groups.read_line_groups(
                Inputs(spark, Paths(fastq=str(tmp_path))).fastq, "abcdefgh"[:size]
            )
        )
    assert actual_rows == [
        (name, group_no, *group, *[None] * (size - len(group)))
        for name, file_lines in lines_by_file.items()
        for group_no, group in enumerate(batched(file_lines, size))
    ]


def test_only_lines_at_split_boundaries_are_shuffled(spark, tmp_path, monkeypatch):
    (tmp_path / "a.fq").write_text("@read\nACGTACG\n+\nIIIIIII\n" * 5000)
    shuffled = []
    original_by_shuffle = line_groups._by_shuffle
    monkeypatch.setattr(
        line_groups,
        "_by_shuffle",
        lambda *args: shuffled.append(args[0]) or original_by_shuffle(*args),
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 12_001):
        pairs = catalog.jobs()["split_mates"](spark, Paths(fastq=str(tmp_path)))
    assert pairs.count() == 2500 and 0 < sum(df.count() for df in shuffled) <= 9 * 8


@pytest.mark.parametrize(
    ("job", "option", "table"),
    [
        ("read_fastq", "fastq", "fastq_lines"),
        ("split_mates", "fastq", "fastq_lines"),
        ("cycle_quality_profile", "fastq", "fastq_lines"),
        ("read_sam", "sam", "sam_lines"),
        ("combine_variants_best", "vcf", "vcf_lines"),
        ("read_features", "gtf", "gtf_lines"),
        ("combine_counts", "counts", "count_lines"),
        ("bed_regions", "region_bed", "region_bed"),
    ],
)
def test_file_and_table_inputs_produce_same_result(
    spark, awkward, tmp_path, job, option, table
):
    files = {
        option: export(awkward, table, tmp_path / "in"),
        "dictionary": export(awkward, "dict_lines", tmp_path / "d"),
    }
    assert_tables_equal(
        catalog.jobs()[job](spark, Paths(**files)), expected(awkward, job)
    )


def test_vcf_input_must_be_a_folder_with_vcf_files(spark, awkward, tmp_path):
    (tmp_path / "calls.txt").write_text("#CHROM\n")
    with pytest.raises(NotADirectoryError):
        read_vcf(spark, Paths(tables=awkward, vcf=str(tmp_path / "calls.txt")))
    with pytest.raises(FileNotFoundError):
        read_vcf(spark, Paths(tables=awkward, vcf=str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        read_vcf(
            spark,
            write_tables(
                tmp_path / "tables", vcf_lines=lines({"calls.VCF": ["#CHROM"]})
            ),
        )


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert catalog.jobs()["split_mates"](spark, Paths(fastq=str(tmp_path))).isEmpty()


def test_missing_input_raises_without_creating_output_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="'fastq'"):
        catalog.jobs()["read_fastq"](spark, Paths(), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_inventory_includes_empty_files(spark, tmp_path):
    (tmp_path / "none.fq").touch()
    (tmp_path / "cut.fq.gz").write_bytes(gzip.compress(b"@a\nAC\n+\nII\n@b\n"))
    assert collect_sorted_rows(input_inventory(spark, Paths(fastq=str(tmp_path)))) == [
        ("fastq", "cut.fq.gz", 5, 14, 2, False),
        ("fastq", "none.fq", 0, 0, 0, True),
    ]


def test_reads_targets_from_gzipped_bed_file(spark, tmp_path):
    (tmp_path / "exome.bed.gz").write_bytes(
        gzip.compress(b"track x\nchr1\t0\t10\tfirst\nchr2\t5\t7\n")
    )
    targets = Inputs(spark, Paths(targets=str(tmp_path / "exome.bed.gz"))).targets
    assert collect_sorted_rows(targets) == [
        (1, "chr1", 0, 10, "first"),
        (2, "chr2", 5, 7, None),
    ]


def test_reads_known_sites_from_all_listed_files_and_folders(spark, tmp_path):
    (tmp_path / "more").mkdir()
    (tmp_path / "a.vcf").write_text(
        "#CHROM\nchr1\t5\trs1\tA\tC,G\t.\t.\tMAF=0.9;AF=0.1,0.25\n"
    )
    (tmp_path / "more" / "a.vcf").write_text("chr1\t6\t.\tA\t.\t.\t.\t.\nbroken\n")
    (tmp_path / "more" / "b.vcf").write_text("chr2\t7\trs3\tAT\tA\t9\tPASS\tAF=x\n")
    sites = Inputs(
        spark, Paths(known_sites=f"{tmp_path}/a.vcf,{tmp_path}/more")
    ).known_sites
    assert collect_sorted_rows(sites) == [
        (f"{tmp_path}/a.vcf", "chr1", 5, "rs1", "A", ["C", "G"], 0.25),
        (f"{tmp_path}/more/a.vcf", "chr1", 6, None, "A", [], None),
        (f"{tmp_path}/more/b.vcf", "chr2", 7, "rs3", "AT", ["A"], None),
    ]
    with pytest.raises(FileNotFoundError):
        Inputs(
            spark, Paths(known_sites=f"{tmp_path}/a.vcf,{tmp_path}/gone")
        ).known_sites.count()


def test_fasta_blocks_reconstruct_each_contig(spark, tmp_path):
    rng = Random(1)
    contigs = {
        name: [random_bases(rng, rng.choice([0, 1, 60, 70])) for _ in range(count)]
        for name, count in (("chr1", 700), ("none", 0), ("chrM", 5))
    }
    text = "".join(
        f">{name} a note\n" + "".join(f"{line}\n" for line in seq_lines)
        for name, seq_lines in contigs.items()
    )
    (tmp_path / "genome.fa").write_text(text + ">last\n")
    reconstructed = dict.fromkeys(contigs, "")
    for contig, start_pos, bases in collect_sorted_rows(
        Inputs(spark, Paths(genome=str(tmp_path))).genome
    ):
        assert start_pos == len(reconstructed[contig]) + 1
        reconstructed[contig] += bases
    assert reconstructed == {
        name: "".join(seq_lines) for name, seq_lines in contigs.items()
    }
