"""Brute-force reference aligners and generators for repetitive genomes. All sequences are synthetic test data."""

import re
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from strandloom.functions.extension import Scores, SpliceScores
from tests.tables import mutate_bases, random_bases, reverse_complement

_IMPOSSIBLE_SCORE = -(10**6)
ADAPTER = "AGATCGGAAGAGCACACGTCTGAACTCCAGTCAC" * 3


class Place(NamedTuple):
    """An alignment of one strand of a read."""

    score: int
    contig: str
    is_reverse: bool
    pos: int
    end: int

    def overlaps(self, other: "Place") -> bool:
        """Return whether the two alignments share a reference position."""
        return (
            self.contig == other.contig
            and self.pos <= other.end
            and other.pos <= self.end
        )


def merge_genome_blocks(tables_dir: str) -> list[list]:
    """Merge adjacent reference blocks into segments of contig, start position and uppercase bases."""
    segments = []
    for block in sorted(
        pq.read_table(f"{tables_dir}/ref_blocks.parquet").to_pylist(),
        key=lambda b: tuple(b.values()),
    ):
        contig, start, bases = block.values()
        if (
            segments
            and segments[-1][0] == contig
            and segments[-1][1] + len(segments[-1][2]) == start
        ):
            segments[-1][2] += bases.upper()
        else:
            segments.append([contig, start, bases.upper()])
    return segments


def _best_alignment_per_end(
    read: str, genome: str, scores: Scores
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and start of the best alignment ending at each base, using full-matrix Gotoh alignment."""
    ref_bases = np.array(list(genome))
    size = len(genome)
    initial = np.arange(size - 1, -1, -1)
    gap_offsets = np.arange(size) * scores.gap_extend * size
    best = aligned = inserted = deleted = np.full(size, _IMPOSSIBLE_SCORE * size)
    for base in read:
        match_scores = (
            np.where(
                (ref_bases == base) & (base in "ACGT"), scores.match, -scores.mismatch
            )
            * size
        )
        prev_row = np.maximum.reduce([aligned, inserted, deleted])
        inserted = (
            np.maximum(prev_row - scores.gap_open * size, inserted)
            - scores.gap_extend * size
        )
        aligned = (
            np.maximum(np.append(_IMPOSSIBLE_SCORE * size, prev_row[:-1]), initial)
            + match_scores
        )
        deleted = (
            np.maximum.accumulate(np.maximum(aligned, inserted) + gap_offsets)
            - gap_offsets
            - scores.gap_open * size
        )
        best = np.maximum(best, aligned)
    return best // size, size - 1 - best % size


def local_optima(
    seq: str, segments: list[list], scores: Scores = Scores()
) -> list[Place]:
    """Return all alignments that reach ``min_score`` and overlap no higher-scoring alignment on the same strand.

    The search is exhaustive, with no seeding or banding.
    """
    optima = []
    for contig, offset, bases in segments:
        for is_reverse, query in (
            (False, seq.upper()),
            (True, reverse_complement(seq.upper())),
        ):
            end_scores, starts = _best_alignment_per_end(query, bases, scores)
            ends = np.flatnonzero(end_scores >= scores.min_score)
            for end in ends:
                if (
                    end_scores[end]
                    == end_scores[
                        ends[(ends >= starts[end]) & (starts[ends] <= end)]
                    ].max()
                ):
                    optima.append(
                        Place(
                            int(end_scores[end]),
                            contig,
                            is_reverse,
                            offset + starts[end],
                            offset + end,
                        )
                    )
    return sorted(optima, reverse=True)


def best_spliced_score(
    read: str, genome: str, junctions: list[tuple[int, int]], scores: SpliceScores
) -> int:
    """Return the best full-matrix spliced alignment score on one strand, allowing an intron between any two bases."""
    ref_bases = np.array(list(genome))
    size = len(genome)
    donor_motifs = np.array([genome[pos + 1 : pos + 3] for pos in range(size)])
    acceptor_motifs = np.array([genome[max(pos - 2, 0) : pos] for pos in range(size)])
    # intron_costs[i, j] is the penalty for aligning genome base j immediately after genome base i.
    intron_costs = np.full((size, size), scores.other_intron, np.int32)
    for donor, acceptor in (("GT", "AG"), ("CT", "AC")):
        intron_costs[np.ix_(donor_motifs == donor, acceptor_motifs == acceptor)] = (
            scores.motif_intron
        )
    intron_costs[np.tril_indices(size)] = -_IMPOSSIBLE_SCORE

    def is_anchor(row: int, pos: int) -> bool:
        return (
            row >= 0
            and sum(map(str.__eq__, read[row:], genome[pos:][: scores.min_anchor]))
            >= scores.min_anchor - 1
        )

    gap_offsets = np.arange(size) * scores.gap_extend
    best = _IMPOSSIBLE_SCORE
    aligned = inserted = deleted = np.full(size, _IMPOSSIBLE_SCORE)
    for row, base in enumerate(read):
        initial = -scores.clip * (row > 0)
        prev_row = np.maximum.reduce([aligned, inserted, deleted])
        candidate_mask = aligned > initial + scores.motif_intron
        spliced = (aligned[candidate_mask, None] - intron_costs[candidate_mask]).max(
            axis=0, initial=initial
        )
        for start, end in junctions:
            if is_anchor(
                row - scores.min_anchor, start - 1 - scores.min_anchor
            ) and is_anchor(row, end):
                spliced[end] = max(
                    spliced[end], aligned[start - 2] - scores.known_intron
                )
        inserted = np.maximum(prev_row - scores.gap_open, inserted) - scores.gap_extend
        match_scores = np.where(ref_bases == base, scores.match, -scores.mismatch)
        aligned = (
            np.maximum(np.append(_IMPOSSIBLE_SCORE, prev_row[:-1]), spliced)
            + match_scores
        )
        deleted = (
            np.maximum.accumulate(np.maximum(aligned, inserted) + gap_offsets)
            - gap_offsets
            - scores.gap_open
        )
        best = max(best, aligned.max() - scores.clip * (row < len(read) - 1))
    return int(best)


def rescore_alignment(record, segments: list[list], scores: Scores = Scores()) -> Place:
    """Recompute a record's alignment score from its CIGAR and the reference bases. Introns are not penalized."""
    assert re.fullmatch(
        r"(\d+S)?\d+M((\d+[IDN])+\d+M)*(\d+S)?", record.cigar
    ), record.cigar
    contig_segments = (
        segment[1:] for segment in segments if segment[0] == record.contig
    )
    base_by_pos = {
        pos: base
        for start, bases in contig_segments
        for pos, base in enumerate(bases, start)
    }
    read_pos, ref_pos, score, mismatches = 0, record.pos, 0, 0
    for size, op in (
        (int(size), op) for size, op in re.findall(r"(\d+)(.)", record.cigar)
    ):
        ref_bases = (
            [base_by_pos[ref_pos + offset] for offset in range(size)]
            if op in "MD"
            else []
        )
        if op == "M":
            op_mismatches = sum(
                base != ref or ref not in "ACGT"
                for base, ref in zip(record.seq[read_pos:], ref_bases)
            )
            score = (
                score
                + (size - op_mismatches) * scores.match
                - op_mismatches * scores.mismatch
            )
            mismatches = mismatches + op_mismatches
        score -= (
            scores.gap_open + size * scores.gap_extend
            if op in "ID"
            else scores.clip * (op == "S")
        )
        read_pos, ref_pos = read_pos + size * (op in "MIS"), ref_pos + size * (
            op in "MDN"
        )
    assert (read_pos, mismatches) == (len(record.seq), record.mismatches)
    return Place(score, record.contig, bool(record.flag & 16), record.pos, ref_pos - 1)


def repetitive_genome(rng: Random) -> str:
    """Generate a genome with exact, diverged, inverted and tandem repeats and a run of Ns between unique segments."""
    repeat = random_bases(rng, 160)
    features = [
        repeat,
        repeat,
        mutate_bases(repeat, 40, 90),
        reverse_complement(repeat),
        "N" * 12,
        "CA" * 40,
        "A" * 45,
    ]
    features += [random_bases(rng, 70) * 5, ""]
    return "".join(random_bases(rng, 600) + feature for feature in features)


def damaged(rng: Random, seq: str, num_indels: int, num_mismatches: int) -> str:
    """Return ``seq`` with random insertions, deletions and substitutions."""
    for _ in range(num_indels):
        pos = rng.randrange(len(seq))
        size = rng.choice([1, 1, 2, 5, 14])
        seq = seq[:pos] + rng.choice(
            [random_bases(rng, size) + seq[pos:], seq[pos + size :]]
        )
    return mutate_bases(seq, *rng.sample(range(len(seq)), num_mismatches))
