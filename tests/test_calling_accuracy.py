"""Validate variant calls on the sample donors' reads against naive per-position base counts."""

import re
from collections import Counter, defaultdict
from math import ceil

import pyarrow.parquet as pq

from strandloom.functions.flags import CONFIDENT_MAPQ
from strandloom.operators.calling import CallingOptions
from strandloom.plans.region_files.analysis import fastq_to_vcf
from strandloom.plans.region_files.jobs import aligned_to_region_files
from strandloom.plans.variants.analysis import call_variants
from strandloom.sources.inputs import Paths

# Unmapped, secondary, QC fail, duplicate and supplementary.
EXCLUDED_FLAGS = 4 | 256 | 512 | 1024 | 2048


def high_quality_bases(read: dict) -> list[tuple[int, str]]:
    is_complete = all(read[field] for field in ("pos", "cigar", "seq", "qual"))
    if (
        read["flag"] & EXCLUDED_FLAGS
        or read["mapq"] < CONFIDENT_MAPQ
        or not is_complete
    ):
        return []
    pos, offset, aligned_pairs = read["pos"], 0, []
    for length, op in re.findall(r"(\d+)(\D)", read["cigar"]):
        if op in "M=X":
            aligned_pairs += [(pos + i, offset + i) for i in range(int(length))]
        pos, offset = pos + int(length) * (op in "MDN=X"), offset + int(length) * (
            op in "MIS=X"
        )
    if offset != len(read["seq"]):
        return []
    seq = read["seq"].upper()
    min_qual = chr(33 + CallingOptions().min_base_score)
    return [
        (pos, seq[offset])
        for pos, offset in aligned_pairs
        if seq[offset] in "ACGT" and read["qual"][offset] >= min_qual
    ]


def pileup(regions_dir) -> dict[tuple[str, int], Counter]:
    """Return base counts per position, taken from the output region with the highest depth at that position."""
    counts = defaultdict(Counter)
    for read in pq.read_table(regions_dir).to_pylist():
        for pos, base in high_quality_bases(read):
            counts[read["contig"], pos, read["region_id"]][base] += 1
    return {
        site[:2]: base_counts
        for site, base_counts in sorted(
            counts.items(), key=lambda entry: entry[1].total()
        )
    }


def assert_calls_match_pileup(calls, tables, regions_dir) -> None:
    blocks = pq.read_table(tables / "ref_blocks.parquet").to_pylist()
    genome = {
        (block["contig"], pos): base
        for block in blocks
        for pos, base in enumerate(block["bases"].upper(), block["start_pos"])
    }
    site_counts = pileup(regions_dir)
    expected_snps = {
        (*site, base)
        for site, base_counts in site_counts.items()
        for base, count in base_counts.items()
        if genome.get(site, "N") not in ("N", base)
        and count >= max(3, 0.3 * base_counts.total())
    }
    called = {
        (call.contig, call.pos, allele[0])
        for call in calls
        for allele in call.alt_allele.split(",")
    }
    assert expected_snps and len(expected_snps - called) <= ceil(
        len(expected_snps) / 10
    )
    assert all(
        site_counts[contig, pos][base] > 1
        for contig, pos, base in called
        if base != genome[contig, pos]
    )
    assert [call.depth for call in calls] == [
        site_counts[call.contig, call.pos].total() for call in calls
    ]


def test_calls_on_aligned_diploid_reads_match_pileup(spark, data_dir, tmp_path):
    tables = data_dir / "sf0.01"
    source = Paths(
        tables=str(tables), alignments=str(tables / "donor2_alignments.parquet")
    )
    aligned_to_region_files(spark, source, str(tmp_path / "out"))
    calls = call_variants(spark, source, region_files=str(tmp_path / "out")).collect()
    assert_calls_match_pileup(calls, tables, tmp_path / "out/regions")
    assert {call.genotype for call in calls} == {"0/1", "1/1", "1/2"}


def test_fastq_to_vcf_calls_match_pileup(spark, data_dir, tmp_path):
    calls = fastq_to_vcf(
        spark, str(data_dir / "sf0.01"), str(tmp_path / "out")
    ).collect()
    assert_calls_match_pileup(calls, data_dir / "sf0.01", tmp_path / "out/regions")
