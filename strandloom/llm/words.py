"""Vectorized word splitting and cached word lookups for batches of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandloom.functions.arrays import text_bytes
from strandloom.functions.flat import sizes_to_offsets, byte_lengths, to_arrow_strings
from strandloom.llm.hashing import string_hashes

SPACE = ord(" ")


class Words:
    """Word boundaries for a batch of texts.

    ``data`` holds the bytes of each text followed by a space, and ``text_bounds`` holds the text offsets. Word ``i``
    is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data = text_bytes(padded.view(pa.string()))
        self.text_bounds = sizes_to_offsets(byte_lengths(padded))
        self._in_word = (self.data != SPACE) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.sizes = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words in order."""
        return to_arrow_strings(self.data[self._in_word], sizes_to_offsets(self.sizes))

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their byte offsets."""
        mask = self._in_word.copy()
        mask[self.ends] = True
        normalized = self.data[mask]
        offsets = sizes_to_offsets(self.sizes + 1)
        normalized[offsets[1:] - 1] = SPACE
        return normalized.tobytes(), offsets


class WordCache:
    """Memoize an expensive per-word function, calling it only for cache misses.

    Each word hashes to two slots, either of which may point to its cached value. The stored word is compared first
    to rule out hash collisions. The cache is cleared when it exceeds ``max_bytes``.
    """

    _SLOT_BITS = 23

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], max_bytes: int = 64 << 20
    ):
        self._solve = compute_fn
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._slots = np.zeros(1 << self._SLOT_BITS, np.int32)
        self._words = pa.array([" "])
        self._answers = self._solve(self._words)

    def _holds(self, slots: np.ndarray, words: pa.Array) -> np.ndarray:
        return np.asarray(pc.equal(self._words.take(self._slots[slots]), words))

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return one value per word, computing and caching any that are missing."""
        if self._words.nbytes + self._answers.nbytes > self._max_bytes:
            self._clear()
        encoded = words.dictionary_encode()
        hashes = string_hashes(encoded.dictionary)
        primary_slots = hashes >> (64 - self._SLOT_BITS)
        fallback_slots = hashes & (len(self._slots) - 1)
        use_primary = (self._slots[primary_slots] == 0) | self._holds(
            primary_slots, encoded.dictionary
        )
        slots = np.where(use_primary, primary_slots, fallback_slots)
        entries = self._slots[slots]
        is_miss = ~self._holds(slots, encoded.dictionary)
        if is_miss.any():
            new_words = encoded.dictionary.filter(is_miss)
            self._answers = pa.concat_arrays([self._answers, self._solve(new_words)])
            entries[is_miss] = self._slots[slots[is_miss]] = len(
                self._words
            ) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
        return self._answers.take(entries).take(encoded.indices)
