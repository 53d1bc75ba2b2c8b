"""Compute a bin-packing plan from a histogram of piece lengths.

Uses linear grouping (Fernandez de la Vega and Lueker, 1981). Sequences with identical contents are handled as a
single run, so runtime and plan size depend on the capacity rather than on the number of pieces.
"""

import warnings
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Rounding up leaves gaps too narrow for most small pieces, so treat few pieces as large and group them finely.
GROUPS = 256
LARGE_SHARE = 1 / 3

_TOLERANCE = 1e-9
_MAX_PIVOTS_PER_SIZE = 20


class Placement(NamedTuple):
    """An assignment of ``count`` equal-length pieces to consecutive sequences.

    The pieces start at ``first_rank`` among those of the same length. Each sequence from ``first_sequence`` onward
    holds ``per_sequence`` of them, stored contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``room``)."""

    room: int
    first: int
    sequences: int


def split_into_equal_groups(counts: Mapping[int, int], groups: int) -> list[Counter]:
    """Split the pieces, longest first, into groups whose sizes differ by at most one."""
    total = sum(counts.values())
    remaining = Counter(dict(sorted(counts.items())))
    result = []
    for start, stop in pairwise(total * i // groups for i in range(groups + 1)):
        group = Counter()
        while needed := stop - start - group.total():
            length, count = remaining.popitem()
            group[length] = min(count, needed)
            if count > needed:
                remaining[length] = count - needed
        result.append(group)
    return [group for group in result if group]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem for one sequence and return the piece count for each size."""
    step = int(sizes.min())
    # best[capacity + c] is the maximum value for capacity c. It depends only on entries at least ``step`` earlier.
    best = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + step)])
    windows = sliding_window_view(best, step)
    for start in range(capacity + step, 2 * capacity + 1, step):
        best[start : start + step] = (windows[start - sizes] + prices[:, None]).max(
            axis=0, initial=0
        )
    configuration = np.zeros(len(sizes))
    position = 2 * capacity
    while best[position] > 0:
        chosen = np.argmax(best[position - sizes] + prices)
        configuration[chosen] += 1
        position -= sizes[chosen]
    return configuration


def find_optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations that meet the demands in the fewest sequences, and their fractional usage counts.

    Each configuration is a row of counts per size. Uses the simplex method with column generation (Gilmore and
    Gomory, 1961). Every intermediate basis is feasible, so the pivot limit that guards against cycling can't drop
    a piece. Reaching the limit emits a warning and may leave the packing suboptimal.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        ratios = np.where(
            direction > _TOLERANCE,
            inverse @ demands / np.maximum(direction, _TOLERANCE),
            np.inf,
        )
        leaving = np.argmin(ratios)
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    else:
        warnings.warn(
            "the packing is complete, but its configurations aren't proven optimal",
            stacklevel=2,
        )
    return basis.astype(int), inverse @ demands


class _Packer:
    """Tracks open sequences as runs sorted by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._runs: list[_SequenceRun] = []
        self.placed = Counter()
        self.placements: list[Placement] = []

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _put(
        self, run: _SequenceRun, num_sequences: int, length: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add pieces to the first ``num_sequences`` of a run, and return the run's updated and untouched parts."""
        count = num_sequences * per_sequence
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length, self.placed[length], count, run.first, per_sequence, offset
            )
        )
        self.placed[length] += count
        filled = _SequenceRun(
            run.room - per_sequence * length, run.first, num_sequences
        )
        return filled, _SequenceRun(
            run.room, run.first + num_sequences, run.sequences - num_sequences
        )

    def _keep(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.room and run.sequences:
                insort(self._runs, run)

    def substitute(self, slots: list[Counter], num_sequences: int) -> None:
        """Open sequences for one configuration and fill each slot with actual pieces from that slot's group."""
        runs = [self._open(num_sequences)]
        for group in slots:
            pending, runs = runs, []
            for run in pending:
                while run.sequences and group:
                    length = max(group)
                    filled, run = self._put(
                        run, min(run.sequences, group[length]), length, 1
                    )
                    group -= Counter({length: filled.sequences})
                    runs.append(filled)
                self._keep(run)
        self._keep(*runs)

    def best_fit(self, length: int, count: int) -> None:
        """Place each of ``count`` pieces in the fullest sequence it fits in, opening new sequences as needed."""
        while count:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(max(count // (self._capacity // length), 1))
            per_sequence = min(run.room // length, count)
            filled, remainder = self._put(
                run, min(run.sequences, count // per_sequence), length, per_sequence
            )
            self._keep(filled, remainder)
            count -= filled.sequences * per_sequence


def plan_packing(
    counts: Mapping[int, int], capacity: int, groups: int, large_share: float
) -> list[Placement]:
    """Pack ``counts[length]`` pieces of each length from 1 to ``capacity`` into sequences numbered from 0.

    Pieces longer than ``large_share`` of the capacity are rounded up to their group's maximum length, which leaves
    few enough distinct sizes to optimise. Actual pieces then fill the slots in the integer part of that solution.
    The remaining large pieces and all small pieces are placed by best-fit decreasing.
    """
    packer = _Packer(capacity)
    large_counts = {
        length: count
        for length, count in counts.items()
        if large_share * capacity < length < capacity
    }
    groups_by_size: dict[int, Counter] = {}
    for group in split_into_equal_groups(large_counts, groups):
        groups_by_size.setdefault(max(group), Counter()).update(group)
    if groups_by_size:
        sizes = np.array(list(groups_by_size))
        demands = np.array([group.total() for group in groups_by_size.values()])
        for configuration, usage in zip(
            *find_optimal_configurations(sizes, demands, capacity)
        ):
            if (num_sequences := int(usage + _TOLERANCE)) > 0:
                packer.substitute(
                    [groups_by_size[size] for size in np.repeat(sizes, configuration)],
                    num_sequences,
                )
    for length in sorted(counts, reverse=True):
        packer.best_fit(length, counts[length] - packer.placed[length])
    return packer.placements
