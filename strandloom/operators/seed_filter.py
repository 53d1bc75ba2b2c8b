"""A Bloom filter over the reads' seeds, with no false negatives and a false positive rate of a few percent."""

from dataclasses import dataclass
from itertools import count
from math import gcd, prod
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from strandloom.functions import named_columns

# Caps the filter at 128 MB. Exceeding its capacity only raises the false positive rate.
MAX_WORDS = 16_000_000
# Above this many seeds the filter could be saturated, with nearly all bits set.
MAX_FILTERED_SEEDS = 64 * MAX_WORDS

_SEEDS_PER_WORD = 8
# A seed modulo each of these gives its bit positions within one 64-bit word.
_MODULI = (53, 59, 61)


@dataclass(frozen=True)
class SeedFilter:
    """A blocked Bloom filter that maps each seed to the word at index ``seed % len(words)``."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, max_rows: int) -> Self:
        """Build a filter over the ``seed`` of up to ``max_rows`` rows. Only the aggregated words reach the driver."""
        target_words = min(max_rows // _SEEDS_PER_WORD, MAX_WORDS)
        num_words = next(
            size for size in count(target_words) if gcd(size, 2 * prod(_MODULI)) == 1
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(seed % {modulus}))" for modulus in _MODULI
        )
        nonzero_words = (
            rows.groupBy(*named_columns(word=f"int(seed % {num_words})"))
            .agg(*named_columns(bits=f"bit_or({mask_expr})"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        for batch in nonzero_words.to_batches():
            words[batch["word"].to_numpy()] = batch["bits"].to_numpy()
        return cls(words)

    def passes(self, seeds: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``seeds`` that may be in the filter."""
        bitmasks = np.bitwise_or.reduce([1 << seeds % modulus for modulus in _MODULI])
        return self.words[seeds % len(self.words)] & bitmasks == bitmasks
