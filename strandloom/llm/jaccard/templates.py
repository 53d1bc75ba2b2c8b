"""Candidate pruning for regions that pivots can't split: pages that all differ slightly from one template.

Such pages are roughly equidistant from every pivot. However, the shingles found in most of them form a *template*,
and two pages are similar only if both are close to the template, or if they differ from it in the same way.

A member's *diffs* are the shingles that it adds to or omits from the template. At a threshold ``t``, its *excess* is
its diff count minus ``(1 - t) / (1 + t)`` times its size. Two members match if and only if the number of diffs they
share is at least the mean of their excesses.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from strandloom.functions.flat import (
    sizes_to_offsets,
    iter_batch_slices,
    ranges,
    find_run_offsets,
)
from strandloom.llm.jaccard.shingles import Similarity

_SKETCH_WORDS = 4
_MAX_BATCH_PAIRS = 1 << 18


def _diff_against_template(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each diff's member, its rank by ascending diff frequency, and whether another member shares it."""
    members = np.repeat(np.arange(len(sizes)), sizes)
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    in_template = 2 * doc_freqs > len(sizes)
    template = np.flatnonzero(in_template)
    is_added = ~in_template[codes]
    is_missing = np.ones((len(sizes), len(template)), bool)
    is_missing[members[~is_added], np.searchsorted(template, codes[~is_added])] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    codes = np.concatenate([codes[is_added], template[missing_cols]])
    diff_freqs = np.where(in_template, len(sizes) - doc_freqs, doc_freqs)
    ranks = np.argsort(np.argsort(diff_freqs, kind="stable"))
    return (
        np.concatenate([members[is_added], missing_rows]),
        ranks[codes],
        diff_freqs[codes] > 1,
    )


class TemplateIndex:
    """An inverted index over flattened shingle sets, keyed by their rarest diffs from the template.

    Internally, members are numbered by ascending excess, and each probes for matches among the later ones.
    ``lookups`` is the number of pairs that probing visits, each at the cost of comparing a few machine words.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, similarity: Similarity):
        (numerator, denominator), num_sets = (
            similarity.at_least.as_integer_ratio(),
            len(sizes),
        )
        members, ranks, is_shared = _diff_against_template(shingles, sizes)
        # Scale excesses to keep them integers: each diff counts as ``_unit``.
        self._unit = numerator + denominator
        excess = np.bincount(members, minlength=num_sets) * self._unit - sizes * (
            denominator - numerator
        )
        self._order = np.argsort(excess, kind="stable")
        excess = excess[self._order]
        members = np.argsort(self._order)[members[is_shared]]
        ranks = ranks[is_shared]
        by_frequency = np.lexsort([ranks, members])
        members, ranks, shared_counts = (
            members[by_frequency],
            ranks[by_frequency],
            np.bincount(members, minlength=num_sets),
        )

        self._spare = shared_counts * self._unit - excess
        self._sketches = np.zeros((num_sets, _SKETCH_WORDS), np.uint64)
        np.bitwise_or.at(
            self._sketches,
            (members, ranks // 64 % _SKETCH_WORDS),
            1 << (ranks % 64).astype(np.uint64),
        )

        # Core members match the lowest-excess member regardless of their diffs. Any other match needs a shared diff,
        # and the rarest shared diff must be followed by enough others in both members (a prefix filter).
        self._core = np.searchsorted(excess, -excess[0], "right")
        max_match_excess = (
            2
            * self._unit
            * (sizes_to_offsets(shared_counts)[members + 1] - np.arange(len(members)))
            - excess[members]
        )
        is_indexed = (members >= self._core) & (max_match_excess >= excess[0])
        is_probe = max_match_excess >= excess.take(
            np.maximum(members, self._core), mode="clip"
        )
        index = np.sort((ranks * num_sets + members)[is_indexed])
        self._listed = index % num_sets
        self._askers = members[is_probe]
        probe_keys = ranks[is_probe] * num_sets
        self._firsts = np.searchsorted(index, probe_keys + self._askers, "right")
        self._counts = np.searchsorted(index, probe_keys + num_sets) - self._firsts
        self.lookups = int(self._counts.sum())

    def possible_links(self, is_open: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield members with their candidates. Verifying these connects every matching pair that has an open member."""
        yield self._order[0], self._order[1 : self._core]
        for batch_slice in iter_batch_slices(self._counts, _MAX_BATCH_PAIRS):
            left = np.repeat(self._askers[batch_slice], self._counts[batch_slice])
            right = self._listed[
                ranges(self._firsts[batch_slice], self._counts[batch_slice])
            ]
            # Each bit that differs between two sketches implies a diff that only one of the members has.
            hamming_distances = np.bitwise_count(
                self._sketches[left] ^ self._sketches[right]
            ).sum(axis=1, dtype=np.int64)
            is_candidate = (
                hamming_distances * self._unit <= self._spare[left] + self._spare[right]
            )
            left = self._order[left[is_candidate]]
            right = self._order[right[is_candidate]]
            has_open_member = is_open[left] | is_open[right]
            left = left[has_open_member]
            right = right[has_open_member]
            for start, stop in pairwise(find_run_offsets(left)):
                yield left[start], np.unique(right[start:stop])
