"""Tests that in-place BAM queries match a full scan while reading only part of the file. All records are synthetic."""

import shutil
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from strandloom import catalog, storage
from strandloom.plans.export.jobs import export_bam
from strandloom.plans.quality.jobs import query_bam_table
from strandloom.session import run_concurrently, setting
from strandloom.sinks.output import Output
from strandloom.sources.bam_table import BamTable
from strandloom.sources.inputs import Inputs, Paths
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.tables import dictionary, random_bases, record, write_tables

POS_BEYOND_BAI_LIMIT = 2**29 + 5
ONE_PASS_JOBS = """flag_summary region_read_counts query_bam_table depth_runs target_coverage on_target_rate gene_counts
    assign_fragments_to_genes spliced_read_junctions""".split()


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> Paths:
    """Write one indexed BAM file with a deep pileup, long-spanning records and records that cannot be indexed."""
    rng = Random(1)
    base_dir = tmp_path_factory.mktemp("indexed")
    loci = [("chrM", 9)] * 3000 + [
        (rng.choice(["chr1", "chr2"]), rng.randint(1, 10**7)) for _ in range(9000)
    ]
    records = [
        record(contig=contig, pos=pos, mapq=pos % 60, seq=random_bases(rng, 100))
        for contig, pos in loci
    ]
    records += [
        record(pos=pos, cigar="5M3000000N5M") for pos in (1, 16_384, 16_385, 5_000_000)
    ]
    records += [
        record(pos=POS_BEYOND_BAI_LIMIT),
        record(contig="far", pos=POS_BEYOND_BAI_LIMIT),
    ]
    records += [
        record(flag=4, mapq=0, contig=name, pos=pos)
        for name in ("chr2", None)
        for pos in (None, 16_385)
    ]
    dict_lines = dictionary(chrM=900, chr1=10**9, empty=5, far=10**9, chr2=10**9)
    tables = write_tables(base_dir / "in", alignments=records, dict_lines=dict_lines)
    with setting(spark, "spark.sql.shuffle.partitions", 1):
        bam_dir = export_bam(
            Inputs(spark, tables), Output.create(spark, f"{base_dir}/out"), indexed=True
        )
    return Paths(tables=tables, alignments=bam_dir)


@pytest.fixture(scope="module")
def everything(spark, source):
    return Inputs(spark, source).alignments


@pytest.fixture(scope="module")
def table(spark, source) -> BamTable:
    return BamTable(spark, source.alignments, split_bytes=20_000)


@pytest.mark.parametrize(
    "where",
    [
        "true",
        "contig = 'chrM' AND pos = 9",
        "contig IN ('chr1', 'chr2', 'gone') AND pos > 4999999 AND pos < 5200000 AND mapq >= 30",
        "contig IN ('chr2', 'far')",
        f"contig = 'chr1' AND pos >= {POS_BEYOND_BAI_LIMIT}",
        "pos IN (16384, 16385)",
        "contig IS NULL",
        "contig = 'far' OR flag = 4",
    ],
)
def test_filter_pushdown_matches_full_scan_rows_and_ids(table, everything, where):
    expected = everything.filter(where).toArrow()
    assert expected.num_rows > 0
    assert_tables_equal(table.scan(where), expected)


@pytest.mark.parametrize(
    "where",
    [
        "contig IN ('chrM', 'chr2') AND pos < 5000000",
        "contig IS NULL",
        "contig = 'gone'",
    ],
)
def test_executor_side_index_lookup_matches_full_scan(spark, source, everything, where):
    actual_df = BamTable(
        spark, source.alignments, split_bytes=4000, planned_index_bytes=0
    ).scan(where)
    assert_tables_equal(actual_df, everything.filter(where))
    assert actual_df.rdd.getNumPartitions() > 1


def test_planning_does_not_open_indexes_above_size_limit(spark, source, tmp_path):
    (bam_path,) = Path(source.alignments).glob("*.bam")
    shutil.copy(bam_path, tmp_path)
    # Write a corrupt index so that any attempt to read it fails.
    (tmp_path / f"{bam_path.name}.bai").write_bytes(bytes(100))
    scan_df = BamTable(spark, str(tmp_path), planned_index_bytes=99).scan(
        "contig = 'chr1'"
    )
    assert scan_df.rdd.getNumPartitions() == 1
    with pytest.raises(PythonException, match="not a BAM index"):
        scan_df.count()


def test_record_matching_multiple_filters_is_returned_once(table, everything):
    filters = [
        "contig = 'chr1' AND pos < 900000",
        "pos BETWEEN 16385 AND 2000000 AND mapq < 30",
        "contig IS NULL",
    ]
    expected_df = everything.filter(" OR ".join(filters)).select("rec_id", "flag")
    assert_tables_equal(
        table.scan_any([*filters, F.col("contig").isNull()], ["rec_id", "flag"]),
        expected_df,
    )
    assert table.scan_any([]).count() == 0


def test_scan_result_is_reusable_across_queries(table, everything):
    actual_df = table.scan(F.length("seq") == 10, ["pos", "contig"])
    expected_df = everything.filter("length(seq) = 10").select("pos", "contig")
    assert_tables_equal(
        *(
            df.filter("contig = 'far'").union(df.filter("contig IS NULL"))
            for df in (actual_df, expected_df)
        )
    )
    assert_tables_equal(actual_df, expected_df)
    assert (
        table.scan("contig = 'gone'").count() == 0
        and table.scan("contig = 'chrM'").rdd.getNumPartitions() > 3
    )


def test_reads_only_locus_blocks_unless_index_is_missing(
    spark, source, everything, tmp_path
):
    where, (bam_path,) = "contig = 'chr1' AND pos BETWEEN 6000000 AND 6100000", Path(
        source.alignments
    ).glob("*.bam")
    shutil.copy(bam_path, tmp_path)
    assert collect_sorted_rows(
        BamTable(spark, str(tmp_path)).scan(where), "rec_id"
    ) == collect_sorted_rows(everything.filter(where), "rec_id")

    # Zero out everything except the header and the bytes around the locus.
    content, (offset,) = (
        bam_path.read_bytes(),
        everything.filter(where).selectExpr("min(rec_id) >> 11").first(),
    )
    masked_content = (
        content[:1000].ljust(offset - 20_000, b"\0")
        + content[offset - 20_000 : offset + 90_000]
    )
    assert len(content) > 4 * 110_000
    (tmp_path / bam_path.name).write_bytes(masked_content.ljust(len(content), b"\0"))
    with pytest.raises(PythonException):
        BamTable(spark, str(tmp_path)).scan(where).count()
    shutil.copy(f"{bam_path}.bai", tmp_path)
    indexed_df = query_bam_table(spark, Paths(alignments=str(tmp_path)), where=where)
    assert_tables_equal(indexed_df, query_bam_table(spark, source.tables, where=where))
    overlapping_filters = [f"{where} AND pos < 6060000", f"{where} AND pos > 6040000"]
    multi_filter_df = BamTable(spark, str(tmp_path), planned_index_bytes=0).scan_any(
        overlapping_filters
    )
    assert_tables_equal(
        multi_filter_df.drop("written_at"), everything.filter(where).drop("written_at")
    )


def test_single_pass_jobs_do_not_stage_records(spark, source, awkward, monkeypatch):
    def assert_bam_matches_parquet(job_name: str) -> None:
        input_paths = (source.alignments, f"{source.tables}/alignments.parquet")
        assert_tables_equal(
            *(
                catalog.jobs()[job_name](spark, Paths(awkward, path))
                for path in input_paths
            )
        )

    staged_dfs, write_table = [], storage.write_table
    monkeypatch.setattr(
        storage,
        "write_table",
        lambda df, path: staged_dfs.append(df) or write_table(df, path),
    )
    run_concurrently(
        spark,
        *(partial(assert_bam_matches_parquet, job_name) for job_name in ONE_PASS_JOBS),
    )
    assert not any("seq" in df.columns for df in staged_dfs)
