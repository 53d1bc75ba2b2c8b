"""Test many jobs against hand-computed results for one synthetic sample of ten records."""

from concurrent.futures import ThreadPoolExecutor
from math import exp

import pytest

from strandloom import catalog
from strandloom.operators.folding import RegionAggregator
from strandloom.plans.regions.routing import region_custom_step
from tests.comparing import collect_sorted_rows
from tests.tables import dictionary, lines, record, write_tables

# Optical duplicates of one fragment, 50 pixels apart. The second has higher base qualities.
NEAR = "m:1:f:1:7:100:100"
BEST = "m:1:f:1:7:150:100"


def pair(name, qual):
    yield record(
        read_name=name, flag=99, pos=100, mate_contig="chr1", mate_pos=20_000, qual=qual
    )
    yield record(
        read_name=name,
        flag=147,
        pos=20_000,
        mate_contig="chr1",
        mate_pos=100,
        qual=qual,
    )


def exon(start, end, attributes):
    return f"chr1\tmade_up\texon\t{start}\t{end}\t.\t+\t.\t{attributes}"


def site(file_name, pos, ref, alts, **extra_fields):
    return {
        "file_name": file_name,
        "contig": "chr1",
        "pos": pos,
        "ref_allele": ref,
        "alt_alleles": alts,
    } | extra_fields


def sam(flag, contig, pos, mate_contig, mate_pos):
    return (
        f"r\t{flag}\t{contig}\t{pos}\t60\t4M\t{mate_contig}\t{mate_pos}\t0\tACGT\tIIII"
    )


CALLS = [
    "chr2\t50\t.\tA\tG\t9\tPASS\t.",
    "chr1\t102\t.\tg\tC,t\t50\tPASS\t.",
    "chr1\t102\t.\tG\tA\t20\tPASS\t.",
]

# chr2 is short and becomes region 0. On chr1, region 1 is positions 0 to 9993, region 2 follows, and 3 starts at 19988.
SAMPLE = {
    "dict_lines": dictionary(chr1=12_590_001, chr2=9_999),
    "alignments": [
        *pair(NEAR, "5" * 10),
        *pair(BEST, "I" * 10),
        record(
            read_name="split",
            flag=65,
            pos=105,
            cigar="5M90N5M",
            mate_contig="chr2",
            mate_pos=50,
        ),
        record(
            read_name="split",
            flag=129,
            contig="chr2",
            pos=50,
            mapq=5,
            mate_contig="chr1",
            mate_pos=105,
        ),
        record(read_name="gap", pos=98, cigar="4M2D6M", lib=None, read_group=None),
        record(
            read_name="old",
            flag=4,
            contig=None,
            pos=None,
            file_name="b.bam",
            qual="h" * 9 + "?",
        ),
        record(read_name="second", flag=256, pos=9_990),
        record(read_name="stale", flag=1024 + 512, pos=300),
    ],
    "targets": [
        {"target_id": target_id, "contig": "chr1", "start_pos": start, "end_pos": end}
        for target_id, (start, end) in enumerate(
            [(95, 101), (99, 103), (500, 510), (7, 7)], 1
        )
    ],
    "known_sites": [
        site("k1", 102, "g", ["t"], site_name="rs9"),
        site("k2", 102, "G", ["T", "A"], allele_freq=0.5),
        site("k2", 5_000, "C", []),
    ],
    "gtf_lines": lines(
        {
            "g.gtf": [
                exon(101, 109, 'old_gene_id "x"; gene_id "A"; transcript_id "A1";'),
                exon(200, 220, 'transcript_id "A1"; gene_id "A"; gene_name "Ä";'),
                exon(204, 305, 'gene_id "B";'),
                exon(9, 8, 'gene_id "inverted";'),
            ]
        }
    ),
    "junction_lines": lines(
        {
            "a": ["chr1\t110\t199\t1\t1\t0\t3\t1\t20"],
            "b": [
                "chr1\t110\t199\t2\t1\t0\t4\t0\t9",
                "chr1\t110\t203\t1\t1\t0\t1\t0\t5",
            ],
        }
    ),
    "vcf_lines": lines({"a.vcf": ["#CHROM", *CALLS[:2]], "b.vcf": CALLS[2:]}),
    "region_bed": lines(
        {"": ["# chr1\t1\t2", "chr1\t0\t10\tname", "Chr1\t9\t5", "chr1\t-1\t5"]}
    ),
    "sam_lines": lines(
        {
            "a.sam": ["@SQ\tSN:HLA:1\todd", "@CO\ta\tb:c", "@HD"],
            "b.sam": [
                "@RG\tID:x",
                sam(65, "chr1", 9_992, "=", 20_000),
                sam(65, "other", 5, "=", 9),
                sam(65, "chr1", 5, "chr2", 9),
                sam(4, "*", 0, "*", 0),
                "log line",
            ],
        }
    ),
    "fastq_lines": lines(
        {
            "a.fq": ["@r", "AN", "+", "I5", "@r", "A", "+", "#"],
            "b.fq": ["@s", "n", "+", "h"],
        }
    ),
}

# Job name -> (columns to compare, or "" for all columns; expected rows).
EXPECTED_RESULTS = {
    "single_end_to_region_files": (
        "region_id sort_no rec_id flag",
        [
            (0, 1, 6, 129),
            (1, 1, 7, 0),
            (1, 2, 1, 1123),
            (1, 3, 3, 99),
            (1, 4, 5, 65),
            (1, 5, 10, 512),
            (1, 6, 9, 256),
        ]
        + [(2, 1, 9, 256), (3, 1, 2, 1171), (3, 2, 4, 147)],
    ),
    "region_files_restart": (
        "region_id records duplicates first_rec_id last_rec_id",
        [(0, 2, 0, 5, 6), (1, 9, 2, 7, 6), (2, 1, 0, 9, 9), (3, 4, 2, 1, 4)],
    ),
    "filter_counters": (
        "file_name lines_in malformed kept unmapped different_contig region_rows unrouted",
        [("a.sam", 0, 0, 0, 0, 0, 0, 0), ("b.sam", 5, 1, 2, 1, 1, 3, 1)],
    ),
    "split_pair_links": ("", [("chr1", 1, "chr2", 0, 1, 0, 105, 105, 50, 50)]),
    "exome_region_intervals": (
        "region_id target_id bed_start bed_end",
        [(1, 1, 97, 101), (1, 2, 99, 103), (3, 1, 99, 101), (3, 2, 99, 103)],
    ),
    "region_known_sites": (
        "region_id file_name pos alt_text",
        [
            (region, *site)
            for region in (0, 1, 3)
            for site in (("k1", 102, "t"), ("k2", 102, "T,A"))
        ],
    ),
    "region_custom_step": (
        "",
        [
            (0, 2, 5, 6, None, 0),
            (1, 9, 7, 6, 10_010, 2),
            (2, 1, 9, 9, None, 0),
            (3, 4, 1, 4, 19_900, 1),
        ],
    ),
    "mark_duplicate_pairs": (
        "",
        [(NEAR, "libA", 400, BEST, 2, True), (BEST, "libA", 800, BEST, 2, False)]
        + [("split", "libA", 800, "split", 1, False)],
    ),
    "optical_duplicate_clusters": ("", [(NEAR, NEAR, 2), (BEST, NEAR, 2)]),
    "depth_runs": (
        "start_pos end_pos depth",
        [
            (98, 99, 1),
            (100, 101, 3),
            (102, 103, 2),
            (104, 104, 3),
            (105, 109, 4),
            (200, 204, 1),
            (20_000, 20_009, 2),
        ],
    ),
    "target_coverage": (
        "",
        [(1, 6, 4, 8 / 6, 0, 3), (2, 4, 4, 2.5, 2, 3), (3, 10, 0, 0.0, 0, 0)],
    ),
    "target_lengths": ("", [("chr1", 3, 20, 18, 18 / 12_590_001)]),
    "on_target_rate": ("", [(None, 1, 1, 10, 4, 0.4), ("libA", 5, 2, 50, 8, 0.16)]),
    "intersect_targets_exons": (
        "target_id line_no bed_start bed_end gene_id",
        [(1, 0, 100, 101, "A"), (2, 0, 100, 103, "A")],
    ),
    "assign_fragments_to_genes": (
        "",
        [
            ("gap", 1, "assigned", "A"),
            (NEAR, 1, "assigned", "A"),
            (BEST, 1, "assigned", "A"),
        ]
        + [("split", 2, "ambiguous", None), ("stale", 1, "assigned", "B")],
    ),
    "region_gene_counts": ("", [("A", 3, 2, 1), ("B", 1, 1, 1)]),
    # The shared fragment is allocated 3:1, in proportion to the unique fragment counts.
    "shared_fragment_gene_counts": (
        "",
        [("A", 3, 1, pytest.approx(3.75)), ("B", 1, 1, pytest.approx(1.25))],
    ),
    "junction_support": (
        "",
        [("chr1", 110, 199, 2, 7, 1, 20, True), ("chr1", 110, 203, 1, 1, 0, 5, False)],
    ),
    "spliced_read_junctions": ("", [("chr1", 110, 199, 1, 1, 1, 5)]),
    "combine_variants_all": (
        "sort_no sort_key line_text",
        [(1, 101, CALLS[1]), (2, 101, CALLS[2]), (3, 2**32 + 49, CALLS[0])],
    ),
    "merge_known_sites": (
        "",
        [("chr1", 102, "G", "A", 1, None, 0.5), ("chr1", 102, "G", "T", 2, "rs9", 0.5)],
    ),
    "known_site_allele_counts": (
        "",
        [("chr1", 102, 0, 0, 2, 0, 0, 1), ("chr1", 5_000, 0, 0, 0, 0, 0, 0)],
    ),
    "annotate_calls": (
        "",
        [
            ("chr1", 102, "g", "C,t", True, True, "A"),
            ("chr2", 50, "A", "G", False, False, None),
        ],
    ),
    "read_sam_headers": (
        "",
        [
            ("a.sam", 0, 1, "SQ", "SN", "HLA:1", True),
            ("a.sam", 0, 2, "SQ", None, "odd", True),
        ]
        + [
            ("a.sam", 1, 1, "CO", None, "a\tb:c", True),
            ("b.sam", 0, 1, "RG", "ID", "x", False),
        ],
    ),
    "read_bed": (
        "",
        [(1, "chr1", 0, 10, True, "chr1:1-10"), (2, "Chr1", 9, 5, False, "Chr1:10-5")],
    ),
    "read_features": (
        "line_no start_pos end_pos gene_id transcript_id gene_name",
        [
            (0, 101, 109, "A", "A1", None),
            (1, 200, 220, "A", "A1", "Ä"),
            (2, 204, 305, "B", None, None),
        ],
    ),
    "flag_summary": (
        "",
        [
            (None, 1, 0, 0, 1, 1, 0, 0, 0, 0, 0, 1.0),
            ("lane1", 9, 1, 0, 8, 7, 1, 1, 4, 0, 1, 7 / 8),
        ],
    ),
    "quality_encoding_by_file": (
        "",
        [("a.bam", "SANGER", 9, 0, 2, 20, 40), ("b.bam", "ILLUMINA", 1, 1, 1, 30, 71)],
    ),
    "cycle_quality_profile": (
        "encoding mate cycle bases mean_score uncalled",
        [("ILLUMINA", 1, 1, 1, 40, 1), ("SANGER", 1, 1, 1, 40, 0)]
        + [("SANGER", 1, 2, 1, 20, 1), ("SANGER", 2, 1, 1, 2, 0)],
    ),
    "stream_hourly_counters": (
        "read_group records kept unmapped different_contig",
        [(None, 1, 0, 0, 1), ("lane1", 9, 4, 1, 4)],
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sample"), **SAMPLE)


@pytest.fixture(scope="module")
def results(spark, tables):
    """Yield futures keyed by job name, running four jobs at a time since each leaves most cores idle."""

    def run_job(name):
        return collect_sorted_rows(
            catalog.jobs()[name](spark, tables), *EXPECTED_RESULTS[name][0].split()
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED_RESULTS[name][1]


def test_region_read_counts(spark, tables):
    counts_df = catalog.jobs()["region_read_counts"](spark, tables)
    assert counts_df.count() == 1261
    assert collect_sorted_rows(
        counts_df.filter("region_id < 5"),
        "region_id",
        "records",
        "home_records",
        "load_factor",
    ) == [
        (0, 2, 1, 0.5),
        (1, 9, 6, 2.25),
        (2, 1, 0, 0.25),
        (3, 4, 2, 1.0),
        (4, 0, 0, 0.0),
    ]


def test_library_size_estimate(spark, tables):
    ((lib, pairs, distinct, size, distinct_at_2x),) = collect_sorted_rows(
        catalog.jobs()["library_size_estimate"](spark, tables)
    )
    assert (lib, pairs, distinct) == ("libA", 3, 2)
    assert (size * (1 - exp(-3 / size)), size * (1 - exp(-6 / size))) == pytest.approx(
        (2, distinct_at_2x)
    )


def test_custom_step_preserves_region_sort_order_across_tasks(spark, tmp_path):
    records = [record(pos=1000 - i) for i in range(400)]
    step = RegionAggregator(
        columns=["pos"],
        schema="positions array<bigint>, stretches int",
        summarise=lambda batch: {"positions": batch["pos"].to_pylist(), "stretches": 1},
        combine=lambda left, right: {
            name: left[name] + right[name] for name in ("positions", "stretches")
        },
        result=["positions", "stretches > 1 AS is_shared"],
    )
    tables = write_tables(tmp_path, alignments=records, dict_lines=SAMPLE["dict_lines"])
    assert collect_sorted_rows(region_custom_step(spark, tables, step=step)) == [
        (1, list(range(601, 1001)), True)
    ]
