"""Document shingling, and the Jaccard similarity threshold at which two shingle sets match."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandloom.functions.flat import sizes_to_offsets, ranges
from strandloom.llm.hashing import string_hashes, window_hashes
from strandloom.llm.words import Words

_LENGTH_BITS = 7
_HASH_BITS = 56


@dataclass(frozen=True)
class Similarity:
    """Two documents match if the Jaccard similarity of their ``words``-word shingle sets is ``at_least`` or higher."""

    words: int = 5
    at_least: Fraction = Fraction(4, 5)

    def __post_init__(self):
        if self.words < 1 or not 0 < self.at_least <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must be above 0 and at most 1"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between two matching sets."""
        return float(1 - self.at_least)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for a match, given the size of a set or of the union of two sets."""
        return -(-sizes * self.at_least.numerator // self.at_least.denominator)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles of each ASCII-lowercased text as a flat array, with per-text offsets.

    A text of fewer than ``width`` words has one shingle, and one without words has none. A shingle is an integer that
    packs its length and a hash of its words, so that long shingles, which tend to be rare, sort first.
    """
    words = Words(pc.ascii_lower(texts))
    # Pad each text with empty words so that a short text still fills one shingle.
    padded_offsets = sizes_to_offsets(words.counts + width - 1)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    lengths = np.zeros(padded_offsets[-1], np.int64)
    word_positions = ranges(padded_offsets[:-1], words.counts)
    hashes[word_positions], lengths[word_positions] = (
        string_hashes(words.strings()),
        words.sizes,
    )

    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    window_starts = ranges(padded_offsets[:-1], shingle_counts)
    offsets = sizes_to_offsets(shingle_counts)
    lengths = sizes_to_offsets(lengths)
    inverted_lengths = np.maximum(
        (1 << _LENGTH_BITS)
        - 1
        - lengths[window_starts + width]
        + lengths[window_starts],
        0,
    )
    shingles = inverted_lengths << _HASH_BITS | (
        window_hashes(hashes, width)[window_starts] >> 64 - _HASH_BITS
    ).view(np.int64)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )
