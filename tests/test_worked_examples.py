"""Tests processing rules on small examples that can be verified by hand. All records are synthetic."""

from strandloom.operators.read_groups import ReadGroup
from strandloom.operators.regions import estimate_coverage, wanted_regions
from strandloom.plans.duplicates.jobs import mark_duplicates
from strandloom.plans.preprocess.jobs import (
    alignment_spans,
    clean_alignments,
    repair_qualities,
)
from strandloom.plans.regions.planning import bed_regions, genome_regions
from strandloom.plans.regions.ranges import covered_ranges, padded_ranges
from strandloom.plans.regions.routing import assign_regions
from strandloom.sources.inputs import Paths
from tests.comparing import collect_sorted_rows
from tests.tables import dictionary, lines, record, write_tables

# With this contig length, region 0 covers positions 0 to 10001, region 1 starts at 10002, and so on.
GENOME = dictionary(chr1=12_600_000)


def test_estimates_coverage_and_region_count():
    assert (estimate_coverage(0), estimate_coverage(86 * 2**30)) == (1, 50)
    assert (wanted_regions(1), wanted_regions(50)) == (25, 1260)


def test_parses_read_group_options():
    assert ReadGroup.parse(" sm:a  SM:b:c lb pu: ") == ReadGroup(
        sample="b:c", platform_unit=""
    )


def test_packs_short_contigs_first_and_splits_long_contigs(spark, tmp_path):
    tables = write_tables(
        tmp_path, dict_lines=dictionary(a=20, long=250, b=1, c=29, d=0, e=100)
    )
    assert collect_sorted_rows(
        genome_regions(spark, tables, coverage=0.16),
        "region_id",
        "contig",
        "start_pos",
        "end_pos",
    ) == [
        (0, "a", 0, 21),
        (0, "b", 0, 2),
        (1, "c", 0, 30),
        (2, "d", 0, 1),
        (2, "long", 0, 84),
        (3, "long", 85, 169),
        (4, "long", 170, 254),
        (5, "e", 0, 101),
    ]


def test_bed_regions_extend_backward_and_to_contig_boundaries(spark, tmp_path):
    bed = lines(
        {
            "": [
                "chr1\t10\t500",
                "CHR1\t0\t300000",
                "chr1\t0\t400000",
                "other\t0\t9",
                "chr1\t0\t7",
            ]
        }
    )
    assert collect_sorted_rows(
        bed_regions(spark, write_tables(tmp_path, dict_lines=GENOME, region_bed=bed))
    ) == [
        (0, 0, "chr1", 0, 501),
        (1, 2, "chr1", 200_001, 12_600_000),
        (2, 4, "chr1", 0, 12_600_000),
    ]


def test_assigns_regions_by_read_and_mate_endpoints(spark, tmp_path):
    records = [
        record(pos=9991),
        record(pos=9992, mate_contig="chr1", mate_pos=30_005),
        record(contig="unknown", mate_contig="chr1", mate_pos=None),
        record(flag=4),
    ]
    routed = assign_regions(
        spark, write_tables(tmp_path, alignments=records, dict_lines=GENOME)
    )
    expected_rows = [
        (1, 0, True),
        (2, 0, True),
        (2, 1, False),
        (2, 2, False),
        (2, 3, False),
        (3, 0, True),
    ]
    assert (
        collect_sorted_rows(routed, "rec_id", "region_id", "is_home") == expected_rows
    )


def test_computes_alignment_spans(spark, tmp_path):
    records = [record(cigar="2H3S5M2I4D1N6M1S7H", flag=flag) for flag in (0, 16, 4)]
    records += [record(cigar="5M\n"), record(cigar="1M1D" * 20_000)]
    spans = alignment_spans(spark, write_tables(tmp_path, alignments=records))
    assert [
        row[1:]
        for row in collect_sorted_rows(spans, "rec_id", "span", "end_pos", "five_prime")
    ] == [
        (16, 115, 95),
        (16, 115, 123),
        (16, None, None),
        (0, None, None),
        (40_000, 40_099, 100),
    ]


def test_cleaning_clips_cigars_to_51_remaining_contig_bases(spark, tmp_path):
    cases = {
        "50M2D45M5S": "50M50S",
        "51M": "51M",
        "3H52=4H": "3H51=1S4H",
        "51M3I2M": "51M5S",
        "40M20N": "40M",
        "5S60D5M": "5S60D5M",
    }
    records = [record(cigar=cigar) for cigar in [*cases, *cases.values()]]
    cleaned = clean_alignments(
        spark,
        write_tables(tmp_path, alignments=records, dict_lines=dictionary(chr1=150)),
    )
    assert [cigar for _, cigar in collect_sorted_rows(cleaned, "rec_id", "cigar")] == [
        *cases.values()
    ] * 2


def test_infers_quality_encoding_from_first_read_in_region(spark, tmp_path):
    quals = {1: None, 2: "^@", 3: "h?", 4: "II", 20_000: "]]", 20_001: "hh"}
    records = [record(pos=pos, seq="AC", qual=qual) for pos, qual in quals.items()]
    repaired = repair_qualities(
        spark, write_tables(tmp_path, alignments=records, dict_lines=GENOME)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(repaired, "rec_id", "encoding", "failed", "qual")
    ] == [
        ("ILLUMINA", False, None),
        ("ILLUMINA", False, "?!"),
        ("ILLUMINA", True, "h?"),
        ("ILLUMINA", False, "**"),
        ("SANGER", False, "]]"),
        ("SANGER", False, "hh"),
    ]


def test_duplicate_marking_uses_unclipped_start_and_is_idempotent(spark, tmp_path):
    records = [
        record(read_name="a", qual="/" * 9 + "I"),
        record(read_name="c", qual="0" * 10),
        record(read_name="b", qual="0" * 10, pos=102, cigar="2S8M", flag=1024),
        record(read_name="d", flag=256 + 1024),
        record(read_name="e", lib=None),
    ]
    first_pass = mark_duplicates(
        spark, write_tables(tmp_path / "in", alignments=records), str(tmp_path / "out")
    )
    expected_rows = [
        (1, 40, True, 1024),
        (2, 150, True, 1024),
        (3, 150, False, 0),
        (4, 400, False, 256),
        (5, 400, False, 0),
    ]
    assert collect_sorted_rows(first_pass) == expected_rows
    assert (
        collect_sorted_rows(
            mark_duplicates(spark, Paths(alignments=str(tmp_path / "out/records")))
        )
        == expected_rows
    )


def test_ranges_merge_across_50_base_gaps_or_300_with_padding(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        alignments=[record(pos=pos) for pos in (100, 160, 221, 530, 840)],
        dict_lines=GENOME,
    )
    ranges = collect_sorted_rows(
        covered_ranges(spark, tables), "start_pos", "end_pos", "records", "list_name"
    )
    assert [row[:3] for row in ranges] == [
        (100, 169, 2),
        (221, 230, 1),
        (530, 539, 1),
        (840, 849, 1),
    ]
    assert {row[3] for row in ranges} == {"4regions_chr1-100"}
    assert collect_sorted_rows(
        padded_ranges(spark, tables), "bed_start", "bed_end", "ranges"
    ) == [(0, 538, 3), (538, 848, 1)]
    assert collect_sorted_rows(
        padded_ranges(spark, tables, keep_last_base=True), "bed_end"
    ) == [(539,), (849,)]
