"""Tests for the built-in aligner against brute force and reads of known origin. All sequences are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from strandloom.functions.fitting import GAPPED
from strandloom.operators import genome_index, placement
from strandloom.operators.placement import place_reads
from strandloom.plans.align.jobs import (
    align_reads_gapped,
    align_reads_ungapped,
    rna_two_pass_alignment,
)
from strandloom.plans.duplicates.jobs import mark_duplicates
from strandloom.plans.region_files.analysis import rna_fastq_to_regions_and_counts
from strandloom.plans.region_files.jobs import aligned_to_region_files
from strandloom.plans.regions.options import Routing
from strandloom.sources.fastq import parse_valid_reads
from strandloom.sources.inputs import Inputs, Paths
from tests.aligning import merge_genome_blocks
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows
from tests.outputs import report, text_lines
from tests.tables import (
    dictionary,
    fastq,
    genome_blocks,
    lines,
    mutate_bases,
    random_bases,
    reverse_complement,
    write_tables,
)


def brute_force_ungapped_alignment(seq, segments):
    hits = []
    for contig, start, bases in (
        segment for segment in segments if len(segment[2]) >= len(seq) >= 60
    ):
        windows = sliding_window_view(np.array(list(bases)), len(seq))
        for is_reverse, query in ((False, seq), (True, reverse_complement(seq))):
            mismatches = ((windows != list(query)) | (windows == "N")).sum(axis=1)
            hits += [
                (mismatches[i], contig, start + i, is_reverse)
                for i in np.flatnonzero(mismatches <= 2)
            ]
    best_hits = [hit for hit in hits if hit[0] == min(hits)[0]]
    return best_hits[0] if len(best_hits) == 1 else (None,) * 4


@pytest.mark.parametrize("max_broadcast_seeds", [10**6, 0])
def test_ungapped_alignment_matches_brute_force(
    spark, awkward, monkeypatch, max_broadcast_seeds
):
    monkeypatch.setattr(genome_index, "MAX_BROADCAST_SEEDS", max_broadcast_seeds)
    inputs = Inputs(spark, awkward)
    segments = merge_genome_blocks(awkward)
    aligned = place_reads(
        parse_valid_reads(inputs.fastq_lines), inputs.genome
    ).collect()
    assert {read.mismatches for read in aligned} == {0, 1, 2, None}
    for read in aligned:
        assert (
            read.mismatches,
            read.contig,
            read.pos,
            read.is_reverse,
        ) == brute_force_ungapped_alignment(read.seq, segments)


def test_aligns_reads_in_and_around_high_copy_repeat(spark, tmp_path):
    rng = Random(4)
    repeat_unit = random_bases(rng, 110)
    copies = (
        mutate_bases(repeat_unit, *rng.sample(range(110), i % 3)) for i in range(90)
    )
    genome = "".join(copy + random_bases(rng, 40) for copy in copies)
    starts = range(0, len(genome) - 100, 53)
    reads = [
        ("r", mutate_bases(genome[pos : pos + 100], *rng.sample(range(100), pos % 3)))
        for pos in starts
    ]
    tables = write_tables(
        tmp_path,
        ref_blocks=genome_blocks("chr1", genome),
        fastq_lines=lines({"a": fastq(*reads)}),
    )
    assert_tables_equal(
        align_reads_ungapped(spark, tables), expected(tables, "align_reads_ungapped")
    )


def brute_force_gapped_alignment(seq, segments):
    """Find the unique best gapped alignment by trying every strand, start, gap length and gap position."""
    hits, read_len = [], len(seq)
    for (contig, start, bases), is_reverse, gap in product(
        segments, (False, True), range(-10, 11)
    ):
        read = np.array(list(reverse_complement(seq) if is_reverse else seq))
        ins_len = max(-gap, 0)
        span = read_len + gap
        gap_starts = (
            np.arange(10, read_len - ins_len - 9) if gap else np.array([read_len])
        )
        if span > len(bases) or len(gap_starts) == 0:
            continue
        windows = sliding_window_view(np.array(list(bases)), span)
        flanks = (
            (windows[:, : read_len - ins_len], read[: read_len - ins_len]),
            (windows[:, span - read_len + ins_len :], read[ins_len:]),
        )
        left, right = (
            np.cumsum((ref != query) | (ref == "N"), axis=1) for ref, query in flanks
        )
        mismatches = left[:, gap_starts - 1] + right[:, -1:] - right[:, gap_starts - 1]
        for offset, gap_idx in zip(
            *np.nonzero(mismatches + 2 * bool(gap) < read_len // 20)
        ):
            count = int(mismatches[offset, gap_idx])
            gap_start = int(gap_starts[gap_idx])
            cigar = f"{gap_start}M" + (
                f"{abs(gap)}{'ID'[gap > 0]}{read_len - gap_start - ins_len}M"
                if gap
                else ""
            )
            hits.append(
                (
                    (count + 2 * bool(gap), abs(gap)),
                    (contig, start + offset, is_reverse),
                    gap_start,
                    -gap,
                    cigar,
                    count,
                )
            )
    best_hits = [hit for hit in sorted(hits) if hit[0] == min(hits)[0]]
    return (
        (*best_hits[0][1], *best_hits[0][-2:])
        if len({hit[1] for hit in best_hits}) == 1
        else (None,) * 5
    )


def test_gapped_alignment_matches_brute_force_across_read_lengths(spark, tmp_path):
    rng = Random(6)
    repeat_unit = random_bases(rng, 90)
    genome = (
        repeat_unit
        + "A" * 14
        + random_bases(rng, 150)
        + "CA" * 15
        + mutate_bases(repeat_unit, 40)
        + random_bases(rng, 200)
    )
    reads = [genome[120:170], genome[110:145] + genome[148:183], genome[300:319]]
    for i in range(250):
        read_len = rng.choice([30, 50, 60, 70, 100])
        start = rng.randrange(470)
        gap = rng.randint(-12, 12)
        gap_start = start + rng.randint(5, read_len - 5)
        seq = (
            genome[start:gap_start]
            + random_bases(rng, max(-gap, 0))
            + genome[gap_start + max(gap, 0) :]
        )[:read_len]
        seq = mutate_bases(seq, *rng.sample(range(len(seq)), rng.choice([0, 0, 1, 2])))
        reads.append(reverse_complement(seq) if i % 2 else seq)
    # Three reference bases are missing, so no alignment may cover them or span them with a deletion.
    blocks = genome_blocks("chr1", genome[:450]) + genome_blocks(
        "chr1", genome[453:], start_pos=454
    )
    reads.append(genome[400:450] + genome[453:503])
    tables = write_tables(
        tmp_path,
        ref_blocks=blocks,
        fastq_lines=lines({"a": fastq(*(("r", seq) for seq in reads))}),
    )
    inputs = Inputs(spark, tables)
    aligned = (
        place_reads(parse_valid_reads(inputs.fastq_lines), inputs.genome, GAPPED)
        .orderBy("read_no")
        .collect()
    )
    assert [(read.pos, len(read.cigar or "")) for read in aligned[:3]] == [
        (121, 3),
        (111, 8),
        (None, 0),
    ]
    for read in aligned:
        expected_alignment = brute_force_gapped_alignment(
            read.seq, merge_genome_blocks(tables)
        )
        assert (
            read.contig,
            read.pos,
            read.is_reverse,
            read.cigar,
            read.mismatches,
        ) == expected_alignment


def test_candidate_count_scales_linearly_with_diverged_repeat_copies(
    spark, tmp_path, monkeypatch
):
    def spy_candidates(*args):
        candidates_df = original_candidates(*args)
        counts[-1] += candidates_df.count()
        return candidates_df

    original_candidates = placement.candidates
    counts = []
    rng = Random(5)
    monkeypatch.setattr(placement, "candidates", spy_candidates)
    repeat_unit = random_bases(rng, 100)
    for num_copies in (400, 800):
        copies = [
            mutate_bases(repeat_unit, *rng.sample(range(100), 3))
            for _ in range(num_copies)
        ]
        genome = genome_blocks(
            "chr1", "".join(copy + random_bases(rng, 30) for copy in copies)
        )
        reads = lines({"a": fastq(*enumerate(copies))})
        inputs = Inputs(
            spark,
            write_tables(
                tmp_path / str(num_copies), ref_blocks=genome, fastq_lines=reads
            ),
        )
        counts.append(0)
        assert (
            place_reads(parse_valid_reads(inputs.fastq_lines), inputs.genome)
            .filter("mismatches = 0")
            .count()
            >= num_copies - 10
        )
    assert counts[1] < 2.5 * counts[0]


def test_very_long_read_has_one_candidate_per_locus(spark, tmp_path, monkeypatch):
    def spy_candidates(*args):
        candidates_df = original_candidates(*args)
        counts.append(candidates_df.count())
        return candidates_df

    original_candidates = placement.candidates
    counts = []
    genome = random_bases(Random(8), 41_000)
    monkeypatch.setattr(placement, "candidates", spy_candidates)
    reads = lines({"a": fastq(("long", mutate_bases(genome[500:40_500], 7, 20_000)))})
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, ref_blocks=genome_blocks("chr1", genome), fastq_lines=reads
        ),
    )
    aligned_df = place_reads(
        parse_valid_reads(inputs.fastq_lines), inputs.genome, GAPPED
    )
    assert collect_sorted_rows(aligned_df, "pos", "cigar", "mismatches") == [
        (501, "40000M", 2)
    ] and counts == [1]


@pytest.mark.parametrize("job", [align_reads_gapped, rna_two_pass_alignment])
def test_output_records_have_mate_fields_and_support_duplicate_marking(
    spark, tmp_path, job
):
    genome = random_bases(Random(7), 3000)
    fragments = {"a": (100, 300), "b": (100, 300), "c": (700, 500), "d": (100, 2000)}
    reads = [
        (name, seq)
        for name, (forward, reverse) in fragments.items()
        for seq in (
            genome[forward : forward + 100],
            reverse_complement(genome[reverse : reverse + 100]),
        )
    ]
    tables = write_tables(
        tmp_path / "in",
        ref_blocks=genome_blocks("chr1", genome),
        fastq_lines=lines({"a.fq": fastq(*reads)}),
        dict_lines=dictionary(chr1=10**8),
    )
    job(spark, tables, str(tmp_path / "out"))
    source = Paths(tables=tables, alignments=str(tmp_path / "out/records"))
    records_df = Inputs(spark, source).alignments
    assert collect_sorted_rows(records_df, "read_name", "flag", "tlen") == [
        *((name, *mate) for name in "ab" for mate in ((99, 300), (147, -300))),
        *[("c", 97, -300), ("c", 145, 300), ("d", 97, 2000), ("d", 145, -2000)],
    ]
    duplicates_df = (
        mark_duplicates(spark, source)
        .filter("flag & 1024 > 0")
        .join(records_df, "rec_id")
    )
    region_duplicates_df = aligned_to_region_files(spark, source).filter(
        "flag & 1024 > 0"
    )
    assert (
        collect_sorted_rows(duplicates_df, "read_name")
        == collect_sorted_rows(region_duplicates_df, "read_name")
        == [("b",), ("b",)]
    )


def test_rejects_records_missing_required_column(spark, awkward, tmp_path):
    Inputs(spark, awkward).alignments.drop("cigar").write.parquet(
        str(tmp_path / "records")
    )
    with pytest.raises(ValueError, match="lack cigar"):
        mark_duplicates(spark, Paths(alignments=str(tmp_path / "records")))


def test_detects_and_counts_reference_skips_of_any_length_and_nearby_junctions(
    spark, tmp_path
):
    rng = Random(11)
    upstream, downstream = (
        random_bases(rng, 99) + base + random_bases(rng, 900) for base in "AC"
    )
    reads = {
        "long": upstream[50:100] + downstream[100:150],
        "short": upstream[300:350] + upstream[355:405],
        "first": upstream[500:550] + upstream[750:800],
        "close": upstream[510:560] + upstream[760:810],
    }
    exons = [
        f'chr1\t.\texon\t{start}\t{start + 9}\t.\t+\t.\tgene_id "g{start}";'
        for start in (520, 900, 600_120)
    ]
    tables = write_tables(
        tmp_path / "in",
        ref_blocks=genome_blocks("chr1", upstream)
        + genome_blocks("chr1", downstream, start_pos=600_001),
        fastq_lines=lines({"a.fq": fastq(*reads.items())}),
        dict_lines=dictionary(chr1=10**9),
        gtf_lines=lines({"g": exons}),
    )
    result_df = rna_fastq_to_regions_and_counts(
        spark, tables, str(tmp_path / "out"), routing=Routing("single_end")
    )
    skips_df = result_df.selectExpr(
        "sort_no",
        "read_name",
        "regexp_extract(cigar, '([0-9]+[DN])') AS skip",
        "gene_id",
    )
    assert collect_sorted_rows(skips_df) == [
        (1, "long", "600000N", "g600120"),
        (2, "short", "5D", None),
        (3, "first", "200N", "g520"),
        (4, "close", "200N", "g520"),
    ]
    assert text_lines(tmp_path / "out/genes/counts") == [
        "g520\t2",
        "g600120\t1",
        "g900\t0",
    ]


def test_two_pass_alignment_spans_known_and_novel_junctions(spark, tmp_path):
    genome = random_bases(Random(9), 5000)
    # These introns share a prefix with the next exon, so splicing at 998, 999 or 1000 yields the same transcript.
    for end in (1500, 4000):
        genome = (
            genome[: end - 3] + mutate_bases(genome[997:1001], 0, 3) + genome[end + 1 :]
        )
    known, other_known, novel, undetected = (
        genome[:1000] + genome[end:] for end in (1500, 3000, 4000, 4500)
    )
    reads = {
        "inside": (genome[900:1000], (0, 901, "100M", 0)),
        "retained": (genome[950:1050], (0, 951, "100M", 0)),
        "spliced": (mutate_bases(known[970:1070], 40, 70), (0, 971, "30M500N70M", 2)),
        "reverse": (
            reverse_complement(other_known[908:1008]),
            (16, 909, "92M2000N8M", 0),
        ),
        "finder": (novel[950:1050], (0, 951, "48M3000N52M", 0)),
        "follower": (novel[988:1088], (0, 989, "10M3000N90M", 0)),
        "unseen": (undetected[988:1088], (4, None, None, None)),
    }
    evidence = "\t1\t1\t0\t5\t0\t30"
    junctions = [
        f"chr1\t1001\t1500{evidence}",
        f"chr1\t1001\t3000{evidence}",
        "chr1\t1001\t4500",
        "",
    ]
    tables = write_tables(
        tmp_path / "in",
        ref_blocks=genome_blocks("chr1", genome),
        junction_lines=lines({"a.tab": junctions, "b.tab": junctions[:1]}),
        fastq_lines=lines(
            {"a.fq": fastq(*((name, seq) for name, (seq, _) in reads.items()))}
        ),
    )
    aligned_df = rna_two_pass_alignment(
        spark, tables, str(tmp_path / "out"), single_end=True
    )
    actual = collect_sorted_rows(
        aligned_df, "read_name", "flag", "pos", "cigar", "mismatches"
    )
    assert actual == sorted(
        (name, *expected_alignment) for name, (_, expected_alignment) in reads.items()
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out/junctions"))) == [
        ("chr1", 999, 3998, True),
        ("chr1", 1001, 1500, False),
        ("chr1", 1001, 3000, False),
    ]
    counters = report(tmp_path / "out")
    assert (counters["overhang"], counters["mapped"], counters["spliced"]) == (99, 6, 4)


def test_first_pass_discovers_introns_without_known_junctions(spark, tmp_path):
    rng = Random(10)
    genome = random_bases(rng, 9000)
    transcript = "".join(genome[start : start + 150] for start in range(0, 9000, 900))
    starts = range(0, len(transcript) - 100, 7)
    reads = [
        (
            str(pos),
            mutate_bases(transcript[pos : pos + 100], *rng.sample(range(100), pos % 2)),
        )
        for pos in starts
    ]
    (tmp_path / "genome.fa").write_text(f">chr1\n{genome}\n")
    (tmp_path / "reads.fq").write_text("\n".join(fastq(*reads)))
    source = Paths(fastq=str(tmp_path / "reads.fq"), genome=str(tmp_path / "genome.fa"))
    aligned = rna_two_pass_alignment(
        spark, source, str(tmp_path / "out"), single_end=True
    ).collect()
    introns = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out/junctions")))
    assert [(start // 900, end - start + 1) for _, start, end, _ in introns] == [
        (exon, 750) for exon in range(9)
    ]
    for read in aligned:
        exon, offset = divmod(int(read.read_name), 150)
        if offset <= 50 or 15 <= 150 - offset <= 85:
            assert read.pos == 900 * exon + offset + 1 and ("750N" in read.cigar) == (
                offset > 50
            )
