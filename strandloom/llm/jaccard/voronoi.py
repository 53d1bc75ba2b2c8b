"""Voronoi partitioning for the similarity join, and the in-memory recursion for a region that fits in one task.

Some members of a region are *open*. The region must connect every matching pair that has an open member, either
directly or transitively.
"""

import numpy as np

from strandloom.functions.flat import sizes_to_offsets, iter_batch_slices, ranges
from strandloom.llm.jaccard.shingles import Similarity
from strandloom.llm.jaccard.templates import TemplateIndex

NUM_PIVOTS = 16

_MAX_BATCH_SHINGLES = 1 << 17
_LOOKUPS_PER_DISTANCE = 2
# Cell windows are widened by this margin to allow for rounding error and tie-breaking.
_TOLERANCE = 1e-9


class ShingleSets:
    """Non-empty shingle sets, stored as a flat array with offsets."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, similarity: Similarity
    ):
        self._shingles = shingles
        self._starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.similarity = similarity

    def _of(self, members: np.ndarray) -> np.ndarray:
        return self._shingles[ranges(self._starts[members], self.sizes[members])]

    def family(self, members: np.ndarray) -> TemplateIndex:
        """Index the members by their diffs from the template, the shingles that most of them contain."""
        return TemplateIndex(self._of(members), self.sizes[members], self.similarity)

    def measure(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's Jaccard distance to each pivot, and a match mask computed with integer arithmetic."""
        vocabulary, codes = np.unique(self._of(pivots), return_inverse=True)
        in_pivot = np.zeros((len(pivots), len(vocabulary) + 1), np.uint8)
        in_pivot[np.repeat(np.arange(len(pivots)), self.sizes[pivots]), codes] = 1
        intersection = np.zeros((len(members), len(pivots)), np.int64)
        for batch_slice in iter_batch_slices(self.sizes[members], _MAX_BATCH_SHINGLES):
            shingles = self._of(members[batch_slice])
            starts = sizes_to_offsets(self.sizes[members[batch_slice]])[:-1]
            codes = np.searchsorted(vocabulary, shingles)
            codes[vocabulary.take(codes, mode="clip") != shingles] = len(vocabulary)
            intersection[batch_slice] = np.add.reduceat(
                in_pivot.take(codes, axis=1), starts, axis=1, dtype=np.int32
            ).T
        union = self.sizes[members, None] + self.sizes[pivots] - intersection
        return 1 - intersection / union, intersection >= self.similarity.least_overlap(
            union
        )


def assign_cells(
    distances: np.ndarray, tie_break_keys: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's home cell (its nearest pivot), and a mask of the cell windows it falls in.

    By the triangle inequality, a member within ``radius`` of any of a cell's home members is at most twice the radius
    farther from that cell's pivot than from its own. ``tie_break_keys`` spread members across equidistant pivots.
    """
    num_pivots = distances.shape[1]
    tie_breaks = (
        (np.arange(num_pivots) + tie_break_keys[:, None] % num_pivots)
        % num_pivots
        * (_TOLERANCE / 2 / num_pivots)
    )
    in_window = (
        distances <= distances.min(axis=1, keepdims=True) + 2 * radius + _TOLERANCE
    )
    return (distances + tie_breaks).argmin(axis=1), in_window


def _minimize_open_members(labels: np.ndarray, is_open: np.ndarray) -> np.ndarray:
    """Use the members outside the largest component as the open ones, if fewer. Edges within it are redundant."""
    unique_labels, sizes = np.unique(labels, return_counts=True)
    is_outside = labels != unique_labels[sizes.argmax()]
    return is_outside if is_outside.sum() < is_open.sum() else is_open


def _merge_components(labels: np.ndarray, members: np.ndarray) -> None:
    member_labels = labels[members]
    if member_labels.min() < member_labels.max():
        labels[np.isin(labels, member_labels)] = member_labels.min()


def _link_to_pivot(
    sets: ShingleSets, labels: np.ndarray, pivot: int, candidates: np.ndarray
) -> None:
    """Compare a pivot to the candidates outside its component, and merge those that match."""
    if len(candidates := candidates[labels[candidates] != labels[pivot]]):
        _, is_match = sets.measure(candidates, np.array([pivot]))
        _merge_components(labels, np.append(candidates[is_match[:, 0]], pivot))


def join_region(sets: ShingleSets, is_open: np.ndarray) -> np.ndarray:
    """Connect all matching pairs that have an open member, and label each set with its component's lowest index.

    Pivots are sampled from the open members. Comparing all members to them finds all of their matches, so they are
    then dropped. The rest are split into cells if that leaves fewer candidate pairs. Otherwise each member is compared
    to the candidates that the template index can't prune (see ``templates``). If that saves no work either, the region
    stays unsplit for the next round of pivots, and the index is retried once half of the pairs are resolved.
    """
    labels = np.arange(len(sets.sizes))
    rng = np.random.default_rng(0)
    regions = [(labels.copy(), is_open, np.inf)]
    while regions:
        members, is_open, reindex_threshold = regions.pop()
        if not is_open.any():
            continue
        pivot_indices = rng.permutation(np.flatnonzero(is_open))[:NUM_PIVOTS]
        distances, is_match = sets.measure(members, members[pivot_indices])
        for matches_pivot in is_match.T:
            _merge_components(labels, members[matches_pivot])
        members, is_open, distances = (
            np.delete(column, pivot_indices, axis=0)
            for column in (members, is_open, distances)
        )
        if not is_open.any():
            continue
        is_open = _minimize_open_members(labels[members], is_open)
        num_pairs = is_open.sum() * len(members)
        home_cells, in_cell = assign_cells(distances, members, sets.similarity.radius)
        # Two open members only need to be compared once, in the lower-numbered of their home cells.
        in_cell &= ~is_open[:, None] | (
            np.arange(len(pivot_indices)) <= home_cells[:, None]
        )
        if 2 * in_cell.sum(axis=0)[home_cells[is_open]].sum() < num_pairs:
            cells = enumerate(in_cell.T)
            regions += [
                (members[mask], (is_open & (home_cells == cell))[mask], np.inf)
                for cell, mask in cells
            ]
        elif is_open.sum() <= NUM_PIVOTS or num_pairs >= reindex_threshold:
            regions.append((members, is_open, reindex_threshold))
        elif (
            template_index := sets.family(members)
        ).lookups > _LOOKUPS_PER_DISTANCE * num_pairs:
            regions.append((members, is_open, num_pairs / 2))
        else:
            for pivot, candidates in template_index.possible_links(is_open):
                _link_to_pivot(sets, labels, members[pivot], members[candidates])
    return labels
