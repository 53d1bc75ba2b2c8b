"""Compare local and paired-end alignment with full-matrix dynamic programming. Sequences are synthetic."""

import json
from itertools import batched, product
from random import Random

import numpy as np
import pytest

from strandloom import bounded
from strandloom.functions.extension import Scores
from strandloom.operators import genome_index
from strandloom.operators.local_alignment import AlignmentSearch
from strandloom.plans.align.jobs import align_reads_local, place_mates_together
from strandloom.plans.region_files.jobs import fastq_to_region_files
from tests.aligning import (
    ADAPTER,
    Place,
    damaged,
    local_optima,
    repetitive_genome,
    rescore_alignment,
    merge_genome_blocks,
)
from tests.comparing import collect_sorted_rows
from tests.outputs import report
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


def write_input_tables(folder, blocks, seqs) -> str:
    reads = lines(
        {"a.fq": fastq(*((f"pair{i // 2}", seq) for i, seq in enumerate(seqs)))}
    )
    return write_tables(
        folder / "in",
        ref_blocks=blocks,
        fastq_lines=reads,
        dict_lines=dictionary(chr1=10**8),
    )


def read_output_records(spark, folder) -> list:
    return (
        spark.read.parquet(f"{folder}/out/records")
        .orderBy("file_name", "read_no")
        .collect()
    )


def test_soft_clips_and_indels_have_expected_cigar_and_score(spark, tmp_path):
    left = random_bases(Random(1), 300)
    right = random_bases(Random(2), 500)
    genome = left + "G" + "T" * 8 + "C" + "A" * 12 + "G" + right
    cases = {
        left[200:300] + "C" * 40: (201, "100M40S", 100),
        reverse_complement(left[200:300] + "C" * 40): (201, "100M40S", 100),
        left[250:]
        + "G"
        + "T" * 6
        + "C"
        + "A" * 15
        + "G"
        + right[:50]: (251, "51M2D7M3I63M", 104),
        left[250:]
        + "G"
        + "T" * 8
        + "C"
        + "N" * 12
        + "G"
        + right[:50]: (251, "60M12I12D51M", 75),
        left[100:] + "G" + right[78:250]: (101, None, 267),
        left[:29]: (None, None, None),
        left[:30].lower(): (1, "30M", 30),
        left[:20] + "N" + left[21:60]: (1, "60M", 55),
    }
    actual = align_reads_local(
        spark,
        write_input_tables(tmp_path, genome_blocks("chr1", genome), cases),
        single_end=True,
    )
    for read, (pos, cigar, score) in zip(
        actual.orderBy("read_no").collect(), cases.values(), strict=True
    ):
        assert (read.pos, read.cigar, read.score) == (pos, cigar or read.cigar, score)


@pytest.mark.parametrize(
    "scores", [Scores(), Scores(2, 3, 2, 2, min_score=70, min_match=13)]
)
def test_scores_match_full_matrix_alignment(spark, tmp_path, monkeypatch, scores):
    if scores != Scores():
        monkeypatch.setattr(genome_index, "MAX_BROADCAST_SEEDS", 0)
        monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    rng, seqs = Random(scores.match), []
    genome = repetitive_genome(rng)
    for pos in range(0, len(genome) - 160, 29):
        head, tail = (
            damaged(rng, genome[start : start + 60], pos % 3, pos % 4)
            for start in (pos, pos + 85)
        )
        seq = (head + genome[pos + 60 : pos + 85] + tail)[
            : rng.choice([110, 150, 200])
        ] + ADAPTER[: pos % 5 * 9]
        seqs.append(reverse_complement(seq) if pos % 2 else seq)
    # Two bases are missing from the reference, so no alignment may span them, even with a deletion.
    blocks = genome_blocks("chr1", genome) + genome_blocks(
        "chr1", ADAPTER[::-1][:34], start_pos=len(genome) + 3
    )
    tables = write_input_tables(
        tmp_path, blocks, [*seqs, genome[-40:] + ADAPTER[::-1][:34]]
    )
    align_reads_local(spark, tables, f"{tmp_path}/out", scores=scores, single_end=True)
    records = read_output_records(spark, tmp_path)
    ref_segments = merge_genome_blocks(tables)
    for record in records:
        best, *others = local_optima(record.seq, ref_segments, scores) or [None]
        assert record.score == (best and best.score)
        if best:
            hit = rescore_alignment(record, ref_segments, scores)
            alt_score = max(
                (other.score for other in [best, *others] if not other.overlaps(hit)),
                default=-99,
            )
            assert hit.score == best.score and record.mapq == min(
                6 * (best.score - alt_score) // scores.match, 60
            )
    assert {0, 60} < {record.mapq for record in records}
    assert sum((record.cigar or "").count("M") > 2 for record in records) > 20


def test_fetched_reference_bases_are_proportional_to_read_length(
    spark, tmp_path, monkeypatch
):
    def spy_with_texts(search, bands):
        bands_with_ref = original_with_texts(search, bands)
        fetched_base_counts.append(
            bands_with_ref.selectExpr("coalesce(sum(length(genome)), 0)").first()[0]
        )
        return bands_with_ref

    original_with_texts = AlignmentSearch.with_texts
    fetched_base_counts = []
    rng = Random(3)
    monkeypatch.setattr(AlignmentSearch, "with_texts", spy_with_texts)
    reference = random_bases(rng, 30_000)
    decoy = "".join(
        reference[pos : pos + 25] + random_bases(rng, 900)
        for pos in range(0, 30_000, 500)
    )
    seq = "".join(
        mutate_bases(reference[pos : pos + 497], 100, 200)
        for pos in range(0, 30_000, 500)
    )
    tables = write_input_tables(
        tmp_path, genome_blocks("chr1", reference) + genome_blocks("chr2", decoy), [seq]
    )
    (read,) = align_reads_local(spark, tables, single_end=True).collect()
    assert (read.pos, read.cigar.count("D"), read.score) == (1, 59, 60 * 487 - 59 * 9)
    assert sum(fetched_base_counts) < 1.1 * len(seq)


def insert_size(first: Place | None, second: Place | None) -> int | None:
    if (
        first
        and second
        and first.contig == second.contig
        and first.is_reverse != second.is_reverse
    ):
        forward, reverse = sorted([first, second], key=lambda hit: hit.is_reverse)
        return (
            max(first.end, second.end) - forward.pos + 1
            if forward.pos <= reverse.pos
            else None
        )


def assert_optimal_pair(mates, ref_segments, max_insert: int) -> int | None:
    """Assert that the mates have the best pair score among all local optima, and return their insert size.

    Also check the proper-pair flag, and that each MAPQ reflects the margin over the next-best pair.
    """

    def score_pair(pair) -> int:
        return sum(hit.score for hit in pair if hit) + 17 * (
            (insert_size(*pair) or 1e99) <= max_insert
        )

    chosen = [
        record.contig and rescore_alignment(record, ref_segments) for record in mates
    ]
    seqs = (
        reverse_complement(record.seq) if record.flag & 16 else record.seq
        for record in mates
    )
    candidates = list(
        product(*(local_optima(seq, ref_segments) or [None] for seq in seqs))
    )
    assert score_pair(chosen) == max(map(score_pair, candidates)), mates
    for mate_index, (record, hit) in enumerate(zip(mates, chosen)):
        alt_scores = [
            score_pair(pair)
            for pair in candidates
            if hit and not pair[mate_index].overlaps(hit)
        ]
        assert record.mapq == (
            min(6 * (score_pair(chosen) - max(alt_scores, default=0)), 60) if hit else 0
        ), mates
        assert bool(record.flag & 2) == ((insert_size(*chosen) or 1e99) <= max_insert)
    return insert_size(*chosen)


def test_paired_alignment_maximizes_pair_score(spark, tmp_path):
    rng, seqs = Random(4), []
    genome = repetitive_genome(rng)
    for i, pos in enumerate(range(0, len(genome) - 400, 31)):
        fragment = genome[
            pos : pos + (70 if i % 25 == 0 else round(rng.gauss(300, 25)))
        ]
        first, second = (
            (strand + ADAPTER)[:100]
            for strand in (fragment, reverse_complement(fragment))
        )
        if i % 6 == 1:
            second = mutate_bases(second, *range(i % 15, 100, 15))
        if i % 20 == 2:
            second = rng.choice(
                [random_bases(rng, 100), genome[-100:], reverse_complement(second)]
            )
        seqs += [first, second] if i % 2 else [second, first]
    tables = write_input_tables(tmp_path, genome_blocks("chr1", genome), seqs)
    ((max_insert,),) = collect_sorted_rows(
        place_mates_together(spark, tables, f"{tmp_path}/out")
        .select("max_insert")
        .distinct()
    )
    pairs = list(batched(read_output_records(spark, tmp_path), 2))
    ref_segments = merge_genome_blocks(tables)
    sizes = [
        size
        for mates in pairs
        if (size := assert_optimal_pair(mates, ref_segments, max_insert))
    ]
    q1, q3 = np.percentile(sizes, [25, 75])
    assert max_insert == pytest.approx(q3 + 3 * (q3 - q1), rel=0.05)
    assert (
        json.loads((tmp_path / "out/insert_sizes.json").read_text())["max_insert"]
        == max_insert
    )
    assert (
        report(tmp_path / "out")["proper"]
        == 2 * sum(size <= max_insert for size in sizes)
        > 350
    )


def test_pipeline_aligns_multimapping_and_high_mismatch_reads_near_their_mates(
    spark, tmp_path
):
    rng = Random(5)
    repeat = random_bases(rng, 100)
    spacers = [random_bases(rng, 1900) for _ in range(4)]
    genome = (
        spacers[0]
        + repeat
        + spacers[1]
        + repeat
        + spacers[2]
        + mutate_bases(repeat, 30, 50, 70)
        + spacers[3]
    )
    second_copy_mate, third_copy_mate = (
        reverse_complement(spacer[200:300]) for spacer in spacers[2:]
    )
    seqs = [
        repeat,
        second_copy_mate,
        repeat,
        mutate_bases(third_copy_mate, *range(12, 100, 13)),
    ]
    tables = write_input_tables(tmp_path, genome_blocks("chr1", genome), seqs)
    fastq_to_region_files(spark, tables, f"{tmp_path}/out", method="pairs")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/regions"),
        "read_no",
        "flag",
        "pos",
        "mapq",
        "tlen",
    ) == [
        (0, 99, 3901, 60, 400),
        (1, 147, 4201, 60, -400),
        (2, 99, 5901, 12, 400),
        (3, 147, 6201, 60, -400),
    ]
