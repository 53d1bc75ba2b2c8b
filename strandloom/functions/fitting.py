"""End-to-end alignment of a read to a reference window, with at most one gap."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.functions.arrays import (
    UNKNOWN_BASE_CODE,
    to_base_codes,
    code_points,
    text_lengths,
)
from strandloom.functions.flat import iter_batch_slices
from strandloom.options import option

# Placeholder for a reference position whose base is not stored. Alignments must not overlap one.
UNKNOWN = "."

_FIT_FIELDS = ("cost", "gap_size", "head", "gap", "shift", "last_shift")
_NO_FIT_COST = 1 << 30
_MAX_BATCH_CELLS = 1 << 20


@dataclass(frozen=True)
class Scoring:
    """Costs and limits for end-to-end alignment. A mismatch costs 1; fits rank by lowest cost, then shortest gap."""

    max_gap: int = option("the longest insertion or deletion; a read may have one", 10)
    gap_cost: int = option("what a gap costs; at least 2", 2)
    min_anchor: int = option("the aligned bases that a gap needs on either side", 10)
    bases_per_cost: int = option(
        "a cost must be below the read's length divided by this, the length of seeds",
        20,
    )
    max_cost: int | None = option("a limit on the cost whatever the read's length")
    min_length: int = option("shorter reads stay unmapped", 1)
    max_insert: int = option(
        "the longest fragment that counts as a proper pair; 0 marks none", 1000
    )

    def __post_init__(self) -> None:
        # The search assumes that the number of seeds an alignment disrupts never exceeds its cost.
        if (
            self.gap_cost < 2
            or not 0 <= self.max_gap <= self.bases_per_cost
            or self.min_anchor < 1
        ):
            raise ValueError(
                "a gap must cost at least 2, be no longer than bases_per_cost, and have anchors"
            )

    def allowed_cost(self, length: str) -> str:
        """Return SQL for the maximum cost allowed at this read length; negative if the read is too short to align."""
        return f"least({length} div {self.bases_per_cost} - 1, {'NULL' if self.max_cost is None else self.max_cost})"


GAPPED = Scoring()
UNGAPPED = Scoring(max_gap=0, max_cost=2, min_length=60, max_insert=0)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, axis=-1, include_initial=True)


def _mismatch_costs(reads: np.ndarray, genome: np.ndarray) -> np.ndarray:
    return np.where(
        genome > UNKNOWN_BASE_CODE,
        _NO_FIT_COST,
        (reads != genome) | (reads == UNKNOWN_BASE_CODE),
    )


def _find_best_gapped_fits(
    reads: np.ndarray, windows: np.ndarray, scoring: Scoring
) -> np.ndarray:
    """Return ``_FIT_FIELDS`` for the best gapped fits whose head or tail lies on the window's center diagonal."""
    length = reads.shape[1]
    center = scoring.max_gap
    rows = np.arange(len(reads))
    mismatch_sums = _prefix_sums(
        _mismatch_costs(reads[:, None], sliding_window_view(windows, length, axis=1))
    )
    missing_sums = _prefix_sums(windows > UNKNOWN_BASE_CODE) * _NO_FIT_COST
    candidates = [np.full((len(_FIT_FIELDS), len(reads)), _NO_FIT_COST)]
    for gap in {*range(-center, center + 1)} - {0}:
        inserted, deleted = max(-gap, 0), max(gap, 0)
        head_lengths = np.arange(
            scoring.min_anchor, length - inserted - scoring.min_anchor + 1
        )
        for shift in (center, center - gap) if len(head_lengths) else ():
            costs = (
                mismatch_sums[:, shift, head_lengths]
                + mismatch_sums[:, shift + gap, -1:]
                - mismatch_sums[:, shift + gap, head_lengths + inserted]
            )
            costs += (
                missing_sums[:, shift + head_lengths + deleted]
                - missing_sums[:, shift + head_lengths]
                + scoring.gap_cost
            )
            best_split = costs.argmin(axis=1)
            candidates.append(
                np.broadcast_arrays(
                    costs[rows, best_split],
                    abs(gap),
                    head_lengths[best_split],
                    gap,
                    shift,
                    shift,
                )
            )
    cost, gap_size, head, gap, shift, _ = fields = np.stack(candidates, axis=-1)
    best = fields[:, rows, np.lexsort([-gap, head, shift, gap_size, cost])[:, 0]]
    best[-1] = np.where(
        (cost == best[0, :, None]) & (gap_size == best[1, :, None]), shift, 0
    ).max(axis=1)
    return best


def _fit_equal_length_reads(
    reads: np.ndarray, windows: np.ndarray, scoring: Scoring
) -> np.ndarray:
    length, center = reads.shape[1], scoring.max_gap
    costs = (
        _mismatch_costs(reads, windows[:, center : center + length])
        .sum(axis=1)
        .clip(max=_NO_FIT_COST)
    )
    fits = np.stack(np.broadcast_arrays(costs, 0, length, 0, center, center))
    if center and len(candidate_rows := np.flatnonzero(costs > scoring.gap_cost)):
        gapped_fits = _find_best_gapped_fits(
            reads[candidate_rows], windows[candidate_rows], scoring
        )
        fits[:, candidate_rows] = np.where(
            gapped_fits[0] < costs[candidate_rows], gapped_fits, fits[:, candidate_rows]
        )
    return fits


def fit_reads(reads: pa.Array, windows: pa.Array, scoring: Scoring) -> pa.Array:
    """Compute ``best_fit`` for one Arrow batch. Reads of equal length are aligned together as rows of a matrix."""
    # Every exactly matching seed of a read yields the same window, so deduplicate (read, window) pairs first.
    pair_ids = (
        pc.binary_join_element_wise(reads, windows, " ").dictionary_encode().indices
    )
    first_indices = np.unique(pair_ids, return_index=True)[1]
    reads = reads.take(first_indices)
    windows = windows.take(first_indices)
    lengths = text_lengths(reads)
    fits = np.zeros((len(_FIT_FIELDS), len(reads)), np.int64)
    for length in np.unique(lengths):
        group_rows = np.flatnonzero(lengths == length)
        for rows in (
            group_rows[batch_slice]
            for batch_slice in iter_batch_slices(
                lengths[group_rows] * (2 * scoring.max_gap + 1), _MAX_BATCH_CELLS
            )
        ):
            sequences = windows.take(rows)
            genome = (
                to_base_codes(sequences) + (code_points(sequences) == ord(UNKNOWN))
            ).reshape(len(rows), -1)
            fits[:, rows] = _fit_equal_length_reads(
                to_base_codes(reads.take(rows)).reshape(len(rows), -1), genome, scoring
            )
    return pa.StructArray.from_arrays(list(fits), _FIT_FIELDS).take(pair_ids)


def best_fit(read: str, window: str, scoring: Scoring) -> Column:
    """Return a read's best fit to a window padded by ``max_gap`` bases at each end, with no limit on ``cost``.

    The fit starts at offset ``shift`` in the window. After ``head`` bases it has a deletion of ``gap`` bases, or an
    insertion if ``gap`` is negative. Ties prefer the earliest start, then the leftmost gap, then a deletion over an
    insertion. ``last_shift`` is the latest start among the tied fits.
    """

    def fit(reads: pa.Array, windows: pa.Array) -> pa.Array:
        return fit_reads(reads, windows, scoring)

    return F.arrow_udf(fit, ", ".join(f"{name} bigint" for name in _FIT_FIELDS))(
        read, window
    )


def fit_to_cigar(fit: str, read: str) -> str:
    """Return SQL for the CIGAR string of a ``best_fit`` result."""
    tail_length = f"length({read}) - {fit}.head + least({fit}.gap, 0)"
    gap_and_tail = (
        f"concat({fit}.gap_size, IF({fit}.gap > 0, 'D', 'I'), {tail_length}, 'M')"
    )
    return f"concat({fit}.head, 'M', IF({fit}.gap = 0, '', {gap_and_tail}))"
