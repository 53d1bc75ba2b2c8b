"""Banded dynamic programming that extends read anchors into alignments with soft clips, affine gaps and introns.

A *search* is one strand of a read plus its *bands* of diagonals, each with its reference sequence. Searches are batched
into a DP matrix with one row per read base and one column per diagonal, so the cost is linear in the read length.
A path stays in its column while bases align, moves left on an insertion, and moves right on a deletion or an intron.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from strandloom.functions.arrays import (
    UNKNOWN_BASE_CODE,
    to_base_codes,
    code_points,
    text_lengths,
)
from strandloom.functions.fitting import UNKNOWN
from strandloom.functions.flat import (
    sizes_to_offsets,
    iter_batch_slices,
    ranges,
    find_run_offsets,
)
from strandloom.options import option

ALIGNMENT_FIELDS = "pos bigint, end_pos bigint, cigar string, score bigint, mismatches bigint, clipped bigint"
# Search columns consumed by the extension. All other columns are passed through to the output alignments.
SEARCH_COLUMNS = ("bases", "bands", "floor")
# Shorter reference skips are reported as deletions.
MIN_INTRON = 21

_MAX_BATCH_CELLS = 1 << 20
_MISSING_REFERENCE_CODE = UNKNOWN_BASE_CODE + 1
# Canonical splice motifs (the first and last two bases of an intron) for genes on either strand.
_SPLICE_MOTIFS = (("GT", "AG"), ("CT", "AC"))


@dataclass(frozen=True)
class Scores:
    """Local alignment scoring parameters and the limits within which the search is exhaustive."""

    match: int = option("what a matching base earns", 1)
    mismatch: int = option("what any other aligned base costs", 4)
    gap_open: int = option(
        "what an insertion or a deletion costs, whatever its length", 6
    )
    gap_extend: int = option("what each of its bases costs", 1)
    clip: int = option("what a clipped end costs", 0)
    min_score: int = option("what an alignment must reach", 30)
    min_match: int = option(
        "an alignment is sure to be found if it has so many matches in a row", 20
    )
    max_gaps: int = option("and if its gaps have at most so many bases in all", 100)

    def __post_init__(self) -> None:
        if min(self.match, self.gap_extend, self.min_score, self.min_match) < 1:
            raise ValueError(
                "match, gap_extend, min_score and min_match must be at least 1"
            )
        if min(self.mismatch, self.gap_open, self.clip, self.max_gaps) < 0:
            raise ValueError("costs are given without a sign")

    def ceiling(self, size: str, covered: str) -> str:
        """Return SQL for a read's maximum score if only ``covered`` bases can be in runs of ``min_match`` matches.

        The remaining bases are either clipped or incur one mismatch or gap per ``min_match`` bases.
        """
        min_penalty = min(
            self.match + self.mismatch,
            self.gap_open + self.gap_extend,
            self.match * self.min_match,
        )
        return f"({size} * {self.match} - greatest({size} - {covered}, 0) * {min_penalty} div {self.min_match})"


@dataclass(frozen=True)
class SpliceScores(Scores):
    """``Scores`` for spliced RNA alignment, where a read may span any number of introns."""

    clip: int = option("what a clipped end costs", 5)
    min_score: int = option("what an alignment must reach", 20)
    max_gaps: int = option(
        "and if its gaps lead at most so far from the diagonals of such runs", 5
    )
    known_intron: int = option(
        "what a given junction costs; one that the first pass has found costs 1 more", 1
    )
    motif_intron: int = option(
        "what any other intron costs that begins and ends as most do", 10
    )
    other_intron: int = option("what the remaining ones cost", 16)
    max_introns: int = option(
        "a read is sure to be found if its introns have at most so many bases in all",
        1_000_000,
    )
    min_anchor: int = option(
        "the bases that a read needs on either side to follow a known junction", 8
    )
    min_aligned: float = option(
        "the share of a read, without a tail of A or a head of T, that can't be clipped",
        0.9,
    )


def _format_cigar_op(lengths: np.ndarray, op: str) -> pa.Array:
    return pc.if_else(
        lengths > 0,
        pc.binary_join_element_wise(pa.array(lengths).cast(pa.string()), op, ""),
        "",
    )


def _select_best_non_overlapping(
    search_ids: np.ndarray, score: np.ndarray, pos: np.ndarray, end_pos: np.ndarray
) -> np.ndarray:
    """Return a mask that greedily keeps each search's best alignments and drops lower-scoring overlapping ones."""
    keep_mask = np.zeros(len(search_ids), bool)
    remaining = np.lexsort((-score, search_ids))
    while len(remaining):
        offsets = find_run_offsets(search_ids[remaining])
        best = np.repeat(remaining[offsets[:-1]], np.diff(offsets))
        keep_mask[best] = True
        is_suppressed = (
            (score[remaining] < score[best])
            & (pos[remaining] <= end_pos[best])
            & (pos[best] <= end_pos[remaining])
        )
        remaining = remaining[~is_suppressed & (remaining != best)]
    return keep_mask


class _AlignmentMatrix:
    """DP matrix for a batch of searches, with each band widened on both sides by its search's entry in ``margins``.

    Each value packs a score into its high bits and the path's last aligned cell into its low bits. Taking the
    maximum over all transitions into a cell therefore also yields the traceback pointer.
    """

    def __init__(self, searches: pa.RecordBatch, margins: np.ndarray, scores: Scores):
        self._searches = searches
        self._scores = scores
        self._bands = searches["bands"].flatten()
        self._owners = np.repeat(
            np.arange(len(searches)), searches["bands"].value_lengths()
        )
        low, high, reference_starts = (
            self._bands.field(name).to_numpy() for name in ("low", "high", "start_pos")
        )
        widths = high - low + 1 + 2 * margins[self._owners]
        self._band = np.repeat(np.arange(len(widths)), widths)
        self._search, self._diagonal = self._owners[self._band], ranges(
            low - margins[self._owners], widths
        )
        self._sizes = text_lengths(searches["bases"])
        self._rows = int(self._sizes.max())

        # Separate the bands' sequences with missing-base sentinels so that a deletion cannot cross between bands.
        sequences = pc.binary_join_element_wise(
            2 * UNKNOWN, self._bands.field("genome"), ""
        )
        genome = to_base_codes(sequences) + (code_points(sequences) == ord(UNKNOWN))
        self._genome = np.pad(
            genome, (0, self._rows + 1), constant_values=_MISSING_REFERENCE_CODE
        )
        self._text_at = (
            sizes_to_offsets(text_lengths(sequences))[:-1] + 2 - reference_starts
        )[self._band] + self._diagonal

        self._unit = 1 << (self._rows * len(self._band) + 1).bit_length()
        self._stays, self._starts = self._unit - 1, self._unit - 2
        self._never = self._rows * scores.match + 2 * scores.clip + 1

    def _gains(self) -> np.ndarray:
        """Return each cell's substitution score. Aligning a read's first or last base also cancels a clip penalty."""
        scores = self._scores
        read_lengths = self._sizes[self._search]
        columns = np.arange(len(self._band))
        bases = np.pad(to_base_codes(self._searches["bases"]), (0, self._rows))
        read = sliding_window_view(bases, self._rows)[
            sizes_to_offsets(self._sizes)[self._search]
        ].T.copy()
        genome = sliding_window_view(self._genome, self._rows)[self._text_at].T.copy()
        self._differs = (read != genome) | (read == UNKNOWN_BASE_CODE)
        cell_scores = np.where(
            self._differs, np.int32(-scores.mismatch), np.int32(scores.match)
        )
        cell_scores[0] += scores.clip
        cell_scores[read_lengths - 1, columns] += scores.clip
        cell_scores[
            (genome == _MISSING_REFERENCE_CODE)
            | (np.arange(self._rows)[:, None] >= read_lengths)
        ] = -self._never
        return cell_scores

    def _skip_introns(
        self, row: int, aligned: np.ndarray, incoming: np.ndarray
    ) -> None:
        """Subclass hook: update ``incoming`` in place with better transitions from the previous row's ``aligned``."""

    def _fill(self) -> np.ndarray:
        """Record the traceback pointer of every cell and return the best packed value of each column."""
        unit = np.int64(self._unit)
        prohibitive_cost = self._never
        columns = np.arange(len(self._band))
        gap_open_cost = self._scores.gap_open * unit
        # A deletion's cost is a difference of prefix sums, so a running maximum finds the best deletion of any length.
        is_barrier = (
            np.diff((self._genome == _MISSING_REFERENCE_CODE).view(np.int8), prepend=0)
            > 0
        )
        prefix_costs = (
            np.cumulative_sum(
                self._scores.gap_extend + prohibitive_cost * is_barrier,
                include_initial=True,
            )
            * unit
        )
        insertion_costs = (
            np.where(
                self._band[1:] == self._band[:-1],
                self._scores.gap_extend,
                prohibitive_cost,
            )
            * unit
        )

        self._origins = np.empty(
            (self._rows, len(columns)), np.min_scalar_type(self._unit)
        )
        self._run_starts = np.zeros(
            (self._rows, len(columns)), np.min_scalar_type(self._rows)
        )
        aligned, inserted, best = np.full((3, len(columns)), -prohibitive_cost * unit)
        for row, cell_scores in enumerate(self._gains()):
            row_costs = prefix_costs[row:].take(self._text_at)
            deleted = (
                np.maximum.accumulate(np.maximum(aligned, inserted) + row_costs)
                - row_costs
                - gap_open_cost
            )
            # Ties prefer continuing on the diagonal, then starting a new alignment, then a gap. This left-aligns gaps.
            incoming = np.maximum(
                np.maximum(deleted, inserted),
                np.maximum(aligned | self._stays, self._starts),
            )
            self._skip_introns(row, aligned, incoming)
            inserted[:-1] = (
                np.maximum(aligned[1:] - gap_open_cost, inserted[1:]) - insertion_costs
            )
            self._origins[row] = backpointers = incoming & self._stays
            self._run_starts[row] = np.where(
                backpointers == self._stays, self._run_starts[row - 1], row
            )
            aligned = (
                incoming
                - backpointers
                + cell_scores * unit
                + (columns + row * len(columns))
            )
            np.maximum(best, aligned, out=best)
        return best

    def _runs(self, cells: np.ndarray) -> np.ndarray:
        """Trace back from the end cells and return each ungapped run's path, column, first and last row, in order."""
        runs = [np.empty((4, 0), np.int64)]
        path_ids = np.arange(len(cells))
        while len(path_ids):
            last_rows, columns = np.divmod(cells.astype(np.int64), len(self._band))
            first_rows = self._run_starts[last_rows, columns]
            runs.append(np.stack([path_ids, columns, first_rows, last_rows]))
            cells = self._origins[first_rows, columns]
            path_ids = path_ids[cells != self._starts]
            cells = cells[cells != self._starts]
        runs = np.concatenate(runs, axis=1)
        return runs[:, np.lexsort((runs[2], runs[0]))]

    def _skips(self, lengths: np.ndarray) -> pa.Array:
        return _format_cigar_op(lengths, "D")

    def _described(self, runs: np.ndarray) -> dict:
        path_ids, columns, first_rows, last_rows = runs
        offsets = find_run_offsets(path_ids)
        run_lengths = last_rows - first_rows + 1
        first_runs = offsets[:-1]
        last_runs = offsets[1:] - 1
        inserted = first_rows - np.roll(last_rows, 1) - 1
        left_clips = np.zeros_like(run_lengths)
        right_clips = np.zeros_like(run_lengths)
        skipped = (
            self._diagonal[columns] - np.roll(self._diagonal[columns], 1) + inserted
        )
        inserted[first_runs] = skipped[first_runs] = 0
        left_clips[first_runs], right_clips[last_runs] = (
            first_rows[first_runs],
            self._sizes[self._search[columns[last_runs]]] - last_rows[last_runs] - 1,
        )
        cigar_ops = [
            _format_cigar_op(left_clips, "S"),
            _format_cigar_op(inserted, "I"),
            self._skips(skipped),
            _format_cigar_op(run_lengths, "M"),
        ]
        run_cigars = pc.binary_join_element_wise(
            *cigar_ops, _format_cigar_op(right_clips, "S"), ""
        )
        cumulative_mismatches = sizes_to_offsets(
            self._differs[
                ranges(first_rows, run_lengths), np.repeat(columns, run_lengths)
            ]
        )
        return {
            "cigar": pc.binary_join(
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), run_cigars), ""
            ),
            "mismatches": np.diff(
                cumulative_mismatches[sizes_to_offsets(run_lengths)[offsets]]
            ),
            "clipped": left_clips[first_runs] + right_clips[last_runs],
        }

    def solve(self, slack: int) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
        """Return each search's top score, then the search indices and records of alignments within ``slack`` of it."""
        score, cells = np.divmod(self._fill(), self._unit)
        score -= 2 * self._scores.clip
        top_scores = np.maximum.reduceat(score, find_run_offsets(self._search)[:-1])
        candidates = np.flatnonzero(
            score
            >= np.maximum(self._searches["floor"].to_numpy(), top_scores - slack)[
                self._search
            ]
        )
        path_ids, columns, first_rows, last_rows = runs = self._runs(cells[candidates])
        search_ids = self._search[candidates]
        score = score[candidates]
        offsets = find_run_offsets(path_ids)
        diagonals = self._diagonal[columns]
        pos = (diagonals + first_rows)[offsets[:-1]]
        end_pos = (diagonals + last_rows)[offsets[1:] - 1]
        keep_mask = _select_best_non_overlapping(search_ids, score, pos, end_pos)
        alignment_columns = {
            "pos": pos[keep_mask],
            "end_pos": end_pos[keep_mask],
            "score": score[keep_mask],
        }
        alignment_columns |= self._described(runs[:, keep_mask[path_ids]])
        alignments = self._searches.drop_columns(list(SEARCH_COLUMNS)).take(
            search_ids[keep_mask]
        )
        for name in (field.split()[0] for field in ALIGNMENT_FIELDS.split(",")):
            alignments = alignments.append_column(
                name, pa.array(alignment_columns[name])
            )
        return top_scores, search_ids[keep_mask], alignments


class _SplicedAlignmentMatrix(_AlignmentMatrix):
    """DP matrix in which an intron can jump to any later column of a search, at a lower cost for known junctions.

    Each band lists its incoming junctions as ``crossings``: a transition from diagonal ``source`` to ``target``
    after ``offset`` bases of the strand, with penalty ``cost``.
    """

    def __init__(
        self, searches: pa.RecordBatch, margins: np.ndarray, scores: SpliceScores
    ):
        super().__init__(searches, margins, scores)
        self._apart = self._search * (self._never * self._unit)
        dinucleotides = self._genome[:-1] * 8 + self._genome[1:]

        def compute_motif_penalties(motif: str) -> np.ndarray:
            return (
                dinucleotides != "ACGT".index(motif[0]) * 8 + "ACGT".index(motif[1])
            ) * (self._never * self._unit)

        self._motif_tolls = [
            (compute_motif_penalties(start), np.roll(compute_motif_penalties(end), 2))
            for start, end in _SPLICE_MOTIFS
        ]

        junction_lists = self._bands.field("crossings")
        junctions = {
            field.name: junction_lists.flatten().field(field.name).to_numpy()
            for field in junction_lists.type.value_type
        }
        search_ids = np.repeat(self._owners, junction_lists.value_lengths())
        sources, targets = (
            self._columns_of(search_ids, junctions[endpoint])
            for endpoint in ("source", "target")
        )
        edges = np.stack([junctions["offset"], sources, targets, junctions["cost"]])[
            :, sources >= 0
        ]
        self._edges = edges[:, np.argsort(edges[0])]
        self._edge_bounds = np.searchsorted(self._edges[0], np.arange(self._rows + 1))

    def _columns_of(self, search_ids: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        """Return the column index of each (search, diagonal) pair, or -1 if it is not in the matrix."""
        column_keys = (self._search << 36) + self._diagonal
        lookup_keys = (search_ids << 36) + diagonals
        columns = np.searchsorted(column_keys, lookup_keys)
        return np.where(
            column_keys.take(columns, mode="clip") == lookup_keys, columns, -1
        )

    def _skip_introns(
        self, row: int, aligned: np.ndarray, incoming: np.ndarray
    ) -> None:
        outgoing = aligned + self._apart
        spliced = (
            np.maximum.accumulate(outgoing) - self._scores.other_intron * self._unit
        )
        for start_penalties, end_penalties in self._motif_tolls:
            motif_spliced = np.maximum.accumulate(
                outgoing - start_penalties[row:].take(self._text_at)
            )
            motif_spliced -= (
                end_penalties[row:].take(self._text_at)
                + self._scores.motif_intron * self._unit
            )
            np.maximum(spliced, motif_spliced, out=spliced)
        np.maximum(incoming, spliced - self._apart, out=incoming)
        _, sources, targets, costs = self._edges[
            :, self._edge_bounds[row] : self._edge_bounds[row + 1]
        ]
        np.maximum.at(incoming, targets, aligned[sources] - costs * self._unit)

    def _skips(self, lengths: np.ndarray) -> pa.Array:
        return pc.if_else(
            lengths < MIN_INTRON,
            _format_cigar_op(lengths, "D"),
            _format_cigar_op(lengths, "N"),
        )


def _columns(searches: pa.RecordBatch, margins: np.ndarray) -> np.ndarray:
    bands = searches["bands"].flatten()
    band_counts = searches["bands"].value_lengths().to_numpy()
    widths = bands.field("high").to_numpy() - bands.field("low").to_numpy() + 1
    return (
        np.diff(sizes_to_offsets(widths)[sizes_to_offsets(band_counts)])
        + 2 * margins * band_counts
    )


def _iter_alignment_matrices(
    searches: pa.RecordBatch,
    is_selected: np.ndarray,
    margins: np.ndarray,
    scores: Scores,
) -> Iterator[tuple[np.ndarray, _AlignmentMatrix]]:
    """Batch the selected searches into matrices of bounded size, bucketed by read length."""
    matrix_cls = (
        _SplicedAlignmentMatrix
        if isinstance(scores, SpliceScores)
        else _AlignmentMatrix
    )
    read_lengths = text_lengths(searches["bases"])
    cell_counts = read_lengths * _columns(searches, margins)
    buckets = np.log2(read_lengths).astype(int)
    for rows in (
        np.flatnonzero(is_selected & (buckets == bucket))
        for bucket in np.unique(buckets[is_selected])
    ):
        for batch_slice in iter_batch_slices(cell_counts[rows], _MAX_BATCH_CELLS):
            yield rows[batch_slice], matrix_cls(
                searches.take(rows[batch_slice]), margins[rows[batch_slice]], scores
            )


def extend(
    batches: Iterator[pa.RecordBatch], scores: Scores, slack: int
) -> Iterator[pa.RecordBatch]:
    """Yield alignments that reach their search's ``floor``, are within ``slack`` of its best and overlap no better one.

    Each band covers diagonals ``low`` to ``high`` and holds the ``genome`` sequence, starting at ``start_pos``, for
    those diagonals plus a margin of ``max_gaps`` on each side. Narrow searches are first solved without the margin.
    That score bounds the gap length worth considering, so most reads need no second pass with a margin.
    """
    for searches in batches:
        min_scores = searches["floor"].to_numpy().astype(np.int64)
        zero_margins = np.zeros(len(searches), np.int64)
        column_counts, first_pass_results = _columns(searches, zero_margins), []
        is_narrow = (
            column_counts
            <= scores.max_gaps * searches["bands"].value_lengths().to_numpy()
        )
        for rows, matrix in _iter_alignment_matrices(
            searches, is_narrow, zero_margins, scores
        ):
            top_scores, search_ids, alignments = matrix.solve(slack)
            min_scores[rows] = np.maximum(
                min_scores[rows], top_scores - slack * (column_counts[rows] > 1)
            )
            first_pass_results.append((rows[search_ids], alignments))
        gap_budget = (
            text_lengths(searches["bases"]) * scores.match
            - scores.gap_open
            - min_scores
        )
        margins = np.clip(gap_budget // scores.gap_extend, 0, scores.max_gaps)
        yield from (
            alignments.filter(margins[search_ids] == 0)
            for search_ids, alignments in first_pass_results
        )
        yield from (
            matrix.solve(slack)[2]
            for _, matrix in _iter_alignment_matrices(
                searches, ~is_narrow | (margins > 0), margins, scores
            )
        )
