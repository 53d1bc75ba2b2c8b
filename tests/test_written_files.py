"""Test that output files match the results jobs return and that quarantined records are preserved."""

import inspect

import pytest

from strandloom import catalog
from strandloom.operators.aligners import ExternalAligner
from strandloom.plans.duplicates.jobs import duplicate_metrics
from strandloom.plans.export.jobs import (
    alignment_index,
    alignments_to_fastq,
    coordinate_sort,
    read_locus,
    write_sam,
)
from strandloom.plans.ingest.reads import read_fastq, read_sam, split_mates
from strandloom.plans.preprocess.jobs import set_read_group, validate_alignments
from strandloom.plans.regions.planning import genome_regions, load_regions
from strandloom.plans.regions.ranges import covered_ranges, padded_ranges
from strandloom.plans.rna.counts import combine_counts, gene_counts
from strandloom.plans.rna.junctions import junction_first_pass
from strandloom.plans.variants.combining import combine_variants_best
from strandloom.session import setting
from strandloom.sources.inputs import Inputs, Paths
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows
from tests.outputs import (
    region_folders,
    report,
    snapshot_mtimes,
    read_table_rows,
    text_lines,
    list_data_files,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

REOPENING_JOBS = ("genome_regions", "bed_regions", "dry_run_plan", "stream_")
CONTIG_ORDER = ["chr2", "tiny", "chr1", "HLA:1", "chrÜ", "unsized", "", "Chr1"]


def get_column_in_sort_order(table, column):
    return table.sort_by("sort_no")[column].to_pylist()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in catalog.jobs().items()
        if "output" in inspect.signature(job).parameters
        and not name.startswith(REOPENING_JOBS)
    ],
)
def test_rejects_existing_output_directory(spark, awkward, tmp_path, name):
    (tmp_path / "precious").write_text("keep")
    mtimes_before = snapshot_mtimes(tmp_path)
    options = {"aligner": ExternalAligner()} if name == "align_reads_external" else {}
    with pytest.raises(FileExistsError):
        catalog.jobs()[name](spark, awkward, str(tmp_path), **options)
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_output_is_sorted_across_tasks_and_rolled_files(spark, awkward, tmp_path):
    with setting(spark, "spark.sql.files.maxRecordsPerFile", 70):
        result_df = coordinate_sort(spark, awkward, str(tmp_path / "out"))
    expected_table = expected(awkward, "coordinate_sort")
    assert_tables_equal(result_df, expected_table)
    assert len(list_data_files(tmp_path / "out/records")) > 16
    assert [
        row["rec_id"] for row in read_table_rows(tmp_path / "out/records")
    ] == get_column_in_sort_order(expected_table, "rec_id")
    assert (
        (tmp_path / "out/header.sam")
        .read_text()
        .startswith("@HD\tVN:1.6\tSO:coordinate\n@SQ\tSN:chr2\tLN:2100000\n")
    )


def test_read_locus_returns_overlapping_records_and_prunes_files(
    spark, awkward, tmp_path
):
    alignment_index(spark, awkward, str(tmp_path / "out"))
    locus_df = read_locus(spark, str(tmp_path / "out"), "chr2", 16380, 16390)
    overlapping_ids = [
        (row["rec_id"],)
        for row in expected(awkward, "measured_records").to_pylist()
        if row["is_placed"]
        and row["contig"] == "chr2"
        and row["pos"] <= 16390
        and row["end_pos"] >= 16380
    ]
    assert overlapping_ids and collect_sorted_rows(locus_df, "rec_id") == sorted(
        overlapping_ids
    )
    assert len(locus_df.inputFiles()) < len(list_data_files(tmp_path / "out/records"))
    assert read_locus(spark, str(tmp_path / "out"), "last", 1, 30).isEmpty()


def test_sam_header_precedes_records(spark, awkward, tmp_path):
    write_sam(spark, awkward, str(tmp_path / "out"))
    sam_lines = text_lines(tmp_path / "out/sam")
    expected_body = get_column_in_sort_order(
        expected(awkward, "write_sam"), "line_text"
    )
    assert sam_lines[-len(expected_body) :] == expected_body
    assert [line[:3] for line in sam_lines[: -len(expected_body)]] == [
        "@HD",
        *["@SQ"] * 8,
        *["@RG"] * 3,
    ]


def test_mate_part_files_have_matching_read_names(spark, awkward, tmp_path):
    pairs = collect_sorted_rows(split_mates(spark, awkward, str(tmp_path / "out")))
    for mate in (1, 2):
        expected_lines = [
            line
            for pair in pairs
            for line in (f"@{pair[2]}", pair[1 + 2 * mate], "+", pair[2 + 2 * mate])
        ]
        assert text_lines(tmp_path / f"out/mate{mate}") == expected_lines
    mate1_headers, mate2_headers = (
        {
            path.name: path.read_text().splitlines()[::4]
            for path in list_data_files(tmp_path / "out" / folder)
        }
        for folder in ("mate1", "mate2")
    )
    assert mate1_headers == mate2_headers and len(mate1_headers) > 1
    quarantined_lines = [
        line
        for row in read_table_rows(tmp_path / "out/quarantine")
        for line in row["raw_lines"]
        if line is not None
    ]
    assert (
        8 * len(pairs) + len(quarantined_lines)
        == Inputs(spark, awkward).fastq_lines.count()
    )


def test_interleaved_fastq_keeps_pairs_together(spark, awkward, tmp_path):
    reads_df = alignments_to_fastq(spark, awkward, str(tmp_path / "out"))
    written_reads = []
    for path in list_data_files(tmp_path / "out/fastq"):
        lines = path.read_text().split("\n")[:-1]
        assert lines[0::8] == lines[4::8]
        written_reads += [
            (lines[i][1:], i // 4 % 2 + 1, lines[i + 1], lines[i + 3])
            for i in range(0, len(lines), 4)
        ]
    assert sorted(written_reads) == collect_sorted_rows(reads_df)
    assert (
        report(tmp_path / "out")["names_left_out"]
        == expected(awkward, "pair_mates").num_rows - len(written_reads) // 2
    )


def test_malformed_lines_are_quarantined_with_raw_text(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward)
    malformed_df = (
        read_sam(spark, awkward, str(tmp_path / "sam"))
        .filter("NOT is_valid")
        .select("file_name", "line_no")
    )
    quarantined_rows = sorted(
        (row["file_name"], row["line_no"], row["line_text"])
        for row in read_table_rows(tmp_path / "sam/quarantine")
    )
    assert quarantined_rows == collect_sorted_rows(
        malformed_df.join(inputs.sam_lines, malformed_df.columns)
    )
    assert report(tmp_path / "sam")["malformed"] == len(quarantined_rows)

    read_fastq(spark, awkward, str(tmp_path / "fastq"))
    input_lines = {
        (file_name, line_no): text
        for file_name, line_no, text in collect_sorted_rows(inputs.fastq_lines)
    }
    for row in read_table_rows(tmp_path / "fastq/quarantine"):
        assert row["raw_lines"] == [
            input_lines.get((row["file_name"], 4 * row["read_no"] + i))
            for i in range(4)
        ]


def test_validation_separates_invalid_records_and_counts_errors(
    spark, awkward, tmp_path
):
    errors_df = validate_alignments(spark, awkward, str(tmp_path / "out"))
    valid_ids, invalid_ids = (
        {row["rec_id"] for row in read_table_rows(tmp_path / "out" / name)}
        for name in ("sound", "faulty")
    )
    assert (
        invalid_ids == {rec_id for rec_id, _ in collect_sorted_rows(errors_df)}
        and not valid_ids & invalid_ids
    )
    assert report(tmp_path / "out") == {
        "records": len(valid_ids | invalid_ids),
        **dict(errors_df.groupBy("problem").count().collect()),
    }


def test_set_read_group_replaces_existing_read_group(spark, awkward, tmp_path):
    set_read_group(spark, awkward, str(tmp_path / "once"))
    source = Paths(alignments=str(tmp_path / "once/records"))
    retagged_df = set_read_group(
        spark,
        source,
        str(tmp_path / "twice"),
        read_group="ID:a id:it's:2 XX:y pl:PacBio",
    )
    assert all(
        tags.count("RG:") == 1 and tags.endswith("RG:Z:it's:2")
        for (tags,) in collect_sorted_rows(retagged_df, "tags")
    )
    header = (tmp_path / "twice/header.sam").read_text().splitlines()
    assert header[1:] == ["@RG\tID:it's:2\tLB:LIB1\tPL:PacBio\tPU:UNIT1\tSM:SAMPLE1"]


def test_combine_variants_best_is_idempotent(spark, awkward, tmp_path):
    best_df = combine_variants_best(spark, awkward, str(tmp_path / "once"))
    first_run_lines = text_lines(tmp_path / "once/combined")
    assert first_run_lines[:2] == ["##fileformat=VCFv4.2", "#CHROM"]
    positions = [
        (line.split("\t")[0], int(line.split("\t")[1])) for line in first_run_lines[2:]
    ]
    assert positions == [
        row[1:] for row in collect_sorted_rows(best_df, "sort_key", "contig", "pos")
    ]
    combine_variants_best(
        spark,
        Paths(tables=awkward, vcf=str(tmp_path / "once/combined")),
        str(tmp_path / "twice"),
    )
    assert text_lines(tmp_path / "twice/combined") == first_run_lines


@pytest.mark.parametrize(
    ("job", "line"),
    [
        (covered_ranges, "{contig}:{start_pos}-{end_pos}"),
        (padded_ranges, "{contig}\t{bed_start}\t{bed_end}"),
    ],
)
def test_region_intervals_are_written_in_sequence_dictionary_order(
    spark, awkward, tmp_path, job, line
):
    expected_lines = {}
    for row in sorted(
        job(spark, awkward, str(tmp_path / "out")).collect(),
        key=lambda r: (CONTIG_ORDER.index(r[1]), r[2]),
    ):
        expected_lines.setdefault(row.region_id, []).append(line.format(**row.asDict()))
    assert {
        region: text_lines(folder)
        for region, folder in region_folders(tmp_path / "out/regions").items()
    } == expected_lines


def test_gene_count_files_round_trip_through_combine_counts(spark, awkward, tmp_path):
    counts_df = gene_counts(spark, awkward, str(tmp_path / "counted"))
    combined_df = combine_counts(
        spark,
        Paths(counts=str(tmp_path / "counted/counts")),
        str(tmp_path / "combined"),
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        counts_df, "gene_id", "fragments"
    )
    assert text_lines(tmp_path / "combined/counts") == [
        f"{gene}\t{count}" for gene, count in collect_sorted_rows(combined_df)
    ]
    statuses = expected(awkward, "assign_fragments_to_genes")["status"].to_pylist()
    assert report(tmp_path / "counted") == {
        status: statuses.count(status) for status in set(statuses)
    }


def test_merged_junction_file_matches_result(spark, awkward, tmp_path):
    result = junction_first_pass(spark, awkward, str(tmp_path / "out")).toArrow()
    assert text_lines(tmp_path / "out/junctions") == get_column_in_sort_order(
        result, "line_text"
    )
    assert report(tmp_path / "out") == {
        "junction_lines": 600,
        "overhang": result["overhang"][0].as_py(),
    }


def test_metrics_file_has_header_and_one_row_per_library(spark, awkward, tmp_path):
    metrics_df = duplicate_metrics(spark, awkward, str(tmp_path / "out"))
    header, *rows = (line.split("\t") for line in text_lines(tmp_path / "out/metrics"))
    assert header == metrics_df.columns
    assert [fields[:2] for fields in rows] == [
        [lib or "", str(count)]
        for lib, count in collect_sorted_rows(metrics_df, "lib", "records")
    ]


def test_genome_regions_overwrites_existing_region_table(spark, awkward, tmp_path):
    fine_df = genome_regions(spark, awkward, str(tmp_path))
    coarse_df = genome_regions(spark, awkward, str(tmp_path), coverage=1)
    assert_tables_equal(load_regions(spark, str(tmp_path)), coarse_df)
    assert fine_df.count() > coarse_df.count()
