"""Test the variant caller against simulated variants and a naive pileup implementation."""

from collections import defaultdict
from decimal import Decimal
from itertools import combinations_with_replacement
from math import prod
from random import Random

import pytest

from strandloom.operators.calling import CallingOptions, call_regions
from strandloom.operators.regions import EvenRegions
from strandloom.operators.routing import route
from strandloom.plans.region_files.analysis import fastq_to_vcf
from strandloom.plans.regions.options import Routing
from strandloom.plans.variants.analysis import call_variants
from strandloom.plans.variants.combining import combine_variants_best
from strandloom.sources.inputs import Inputs, Paths
from tests.comparing import expected, collect_sorted_rows
from tests.outputs import text_lines
from tests.tables import (
    dictionary,
    fastq,
    genome_blocks,
    lines,
    mutate_bases,
    random_bases,
    record,
    write_tables,
)

GENOME = random_bases(Random(7), 1500)
# Regions are 1002 bp wide and genome tiles are 1024 bp, so the sample spans both boundaries.
DICTIONARY = dictionary(chr1=1_260_000)


def base(pos):
    return GENOME[pos - 1]


def sample_reads():
    """Yield reads from two haplotypes sharing a SNP at 1002; one also has a second SNP, an insertion and a deletion."""
    rng = Random(8)
    shared_haplotype = mutate_bases(GENOME, 1001)
    for pos in range(1, 1400, 2):
        offset, cigar = pos - 1, "60M"
        haplotype = (
            mutate_bases(shared_haplotype, 299) if pos % 4 == 1 else shared_haplotype
        )
        seq = haplotype[offset : offset + 60]
        if pos % 4 == 1 and 550 <= pos <= 600:
            seq = haplotype[offset:600] + "TTG" + haplotype[600 : offset + 57]
            cigar = f"{600 - offset}M3I{offset - 543}M"
        elif pos % 4 == 1 and 965 <= pos <= 1022:
            seq = haplotype[offset:1022] + haplotype[1026 : offset + 64]
            cigar = f"{1022 - offset}M4D{offset - 962}M"
        noisy_seq = mutate_bases(seq, *(i for i in range(60) if rng.random() < 0.002))
        yield record(
            read_name=f"read{pos}", pos=pos, seq=noisy_seq, cigar=cigar, qual="?" * 60
        )


def test_simulated_variants_are_called_and_can_be_combined(spark, tmp_path):
    artefact = {"pos": 700, "seq": mutate_bases(GENOME[699:759], 30)}
    ignored_reads = [
        record(read_name=f"copy{i}", **artefact, **overrides)
        for i in range(20)
        for overrides in (
            {},
            {"mapq": 3, "lib": str(i)},
            {"flag": 256},
            {"qual": None},
            {"cigar": "10M"},
        )
    ]
    known_site = {
        "file_name": "k",
        "contig": "chr1",
        "pos": 300,
        "site_name": "rs1",
        "ref_allele": base(300).lower(),
    }
    tables = write_tables(
        tmp_path / "in",
        alignments=[*sample_reads(), *ignored_reads],
        ref_blocks=genome_blocks("chr1", GENOME.lower()),
        dict_lines=DICTIONARY,
        known_sites=[known_site | {"alt_alleles": [mutate_bases(base(300), 0)]}] * 2,
    )
    calls = call_variants(spark, tables, str(tmp_path / "out"))
    assert collect_sorted_rows(
        calls,
        "pos",
        "region_id",
        "ref_allele",
        "alt_allele",
        "genotype",
        "filter_text",
        "site_name",
    ) == [
        (300, 0, base(300), mutate_bases(base(300), 0), "0/1", "PASS", "rs1"),
        (600, 0, base(600), base(600) + "TTG", "0/1", "PASS", None),
        (1002, 1, base(1002), mutate_bases(base(1002), 0), "1/1", "PASS", None),
        (1022, 1, GENOME[1021:1026], base(1022), "0/1", "PASS", None),
    ]
    combined = combine_variants_best(
        spark, Paths(tables=tables, vcf=str(tmp_path / "out/calls"))
    )
    columns = ("pos", "ref_allele", "alt_allele", "qual")
    assert collect_sorted_rows(combined, *columns) == collect_sorted_rows(
        calls, *columns
    )


def test_calls_one_genotype_per_position_across_all_alleles(spark, tmp_path):
    genome = (
        GENOME[:99]
        + "T"
        + GENOME[100:299]
        + "C"
        + GENOME[300:499]
        + "GACACACAT"
        + GENOME[508:]
    )
    # Give each read its own library so that none is marked as a duplicate.
    observations = (
        [(70, "A")] * 20 + [(70, "C")] * 20 + [(270, "A")] * 48 + [(270, "G")] * 2
    )
    reads = [
        {
            "pos": start + 1,
            "seq": genome[start : start + 29]
            + allele
            + genome[start + 30 : start + 60],
        }
        for start, allele in observations
    ]
    for prefix_len in (30, 32, 35) * 4:
        reads.append(
            {
                "pos": 471,
                "seq": genome[470:500] + genome[502:532],
                "cigar": f"{prefix_len}M2D{60 - prefix_len}M",
            }
        )
    reads += [{"pos": 445, "seq": genome[444:504]}] * 3
    tables = write_tables(
        tmp_path / "in",
        alignments=[record(lib=str(i), **fields) for i, fields in enumerate(reads)],
        ref_blocks=genome_blocks("chr1", genome),
        dict_lines=DICTIONARY,
    )
    calls = call_variants(spark, tables, str(tmp_path / "out"))
    assert collect_sorted_rows(
        calls, "pos", "ref_allele", "alt_allele", "genotype", "depth", "allele_depths"
    ) == [
        (100, "T", "A,C", "1/2", 40, "0,20,20"),
        (300, "C", "A", "1/1", 50, "0,48"),
        (500, "GAC", "G", "1/1", 15, "3,12"),
    ]
    combined = combine_variants_best(
        spark, Paths(tables=tables, vcf=str(tmp_path / "out/calls"))
    )
    assert collect_sorted_rows(combined, "pos", "alt_allele") == collect_sorted_rows(
        calls, "pos", "alt_allele"
    )


def test_fastq_to_vcf_calls_simulated_variants(spark, tmp_path):
    reads = [(read["read_name"], read["seq"]) for read in sample_reads()]
    known_site = {
        "file_name": "k",
        "contig": "chr1",
        "pos": 300,
        "ref_allele": base(300),
    }
    tables = write_tables(
        tmp_path / "in",
        fastq_lines=lines({"a.fq": fastq(*reads)}),
        ref_blocks=genome_blocks("chr1", GENOME),
        dict_lines=DICTIONARY,
        known_sites=[known_site | {"alt_alleles": [mutate_bases(base(300), 0)]}],
    )
    calls = fastq_to_vcf(
        spark,
        tables,
        str(tmp_path / "out"),
        routing=Routing("single_end"),
        read_group="SM:donor",
    )
    sizes = calls.selectExpr(
        "sort_no",
        "pos",
        "len(alt_allele) - len(ref_allele) AS size",
        "genotype",
        "is_known",
    )
    assert collect_sorted_rows(sizes) == [
        (1, 300, 0, "0/1", True),
        (2, 600, 3, "0/1", False),
        (3, 1002, 0, "1/1", False),
        (4, 1022, -4, "0/1", False),
    ]
    header = text_lines(tmp_path / "out/calls")[:-4]
    assert header[-2] == "##contig=<ID=chr1,length=1260000>" and header[-1].endswith(
        "FORMAT\tdonor"
    )


def brute_force_call(observations, ref):
    """Score all ten genotypes from (base, error rate) pairs; return the ALT of each most likely one, and QUAL."""

    def compute_posterior(genotype):
        alt_alleles = set(genotype) - {ref}
        prior = (
            0.9985
            if not alt_alleles
            else 1e-6 if len(alt_alleles) == 2 else 0.001 if ref in genotype else 0.0005
        )
        likelihoods = (
            sum(1 - error if allele == read_base else error / 3 for allele in genotype)
            / 2
            for read_base, error in observations
        )
        return Decimal(prior) * prod(map(Decimal, likelihoods))

    posteriors = {
        genotype: compute_posterior(genotype)
        for genotype in combinations_with_replacement("ACGT", 2)
    }
    best_genotypes = (
        genotype
        for genotype, value in posteriors.items()
        if value / max(posteriors.values()) > 1 - 1e-12
    )
    best_alts = {",".join(sorted(set(genotype) - {ref})) for genotype in best_genotypes}
    return best_alts, -10 * float(
        (posteriors[ref, ref] / sum(posteriors.values())).log10()
    )


def test_snp_calls_match_naive_pileup(spark, awkward):
    records = {
        row["rec_id"]: row for row in expected(awkward, "usable_records").to_pylist()
    }
    genome = {
        (row["contig"], row["pos"]): row["genome_letter"]
        for row in expected(awkward, "genome_letters").to_pylist()
    }
    assignments = {
        (row["rec_id"], row["region_id"])
        for row in expected(awkward, "assign_regions").to_pylist()
    }
    region_rows = expected(awkward, "genome_regions").to_pylist()
    pileup = defaultdict(list)
    for rec_id, contig, pos, read_pos in (
        row.values() for row in expected(awkward, "usable_bases").to_pylist()
    ):
        if set((read := records[rec_id])["cigar"]) & set("ID"):
            continue
        region_ids = [
            row["region_id"]
            for row in region_rows
            if row["contig"] == contig and row["start_pos"] <= pos <= row["end_pos"]
        ]
        if (
            region_ids
            and (rec_id, region_ids[0]) in assignments
            and read["qual"]
            and len(read["seq"] or "") == read["cigar_bases"]
        ):
            score = ord(read["qual"][read_pos - 1]) - 33
            if (
                score >= 13
                and (read_base := read["seq"][read_pos - 1].upper()) in "ACGT"
            ):
                pileup[contig, pos].append(
                    (read_base, 10 ** (-min(score, read["mapq"], 40) / 10))
                )
    naive_calls = {
        site: brute_force_call(observations, genome[site])
        for site, observations in pileup.items()
        if genome.get(site, "N") != "N"
    }

    inputs = Inputs(spark, awkward)
    regions = EvenRegions(inputs.contigs)
    ungapped_reads = route(inputs.alignments.filter("cigar NOT RLIKE '[ID]'"), regions)
    calls = call_regions(
        ungapped_reads,
        ["rec_id"],
        inputs.genome,
        regions,
        CallingOptions(emit_confidence=10),
    ).collect()
    expected_quals = {
        site: quality for site, (_, quality) in naive_calls.items() if quality >= 10
    }
    assert {(call.contig, call.pos): call.qual for call in calls} == pytest.approx(
        expected_quals, abs=0.01
    )
    assert all(
        call.alt_allele in naive_calls[call.contig, call.pos][0] for call in calls
    )
    assert {(call.filter_text, call.qual >= 30) for call in calls} == {
        ("PASS", True),
        ("LowQual", False),
    }
