"""Seed extraction: integer-encoded canonical k-mers with a few flanking bases.

A seed is the smaller of a k-mer and its reverse complement, and is ``flipped`` if it is the latter. Its length is odd,
so the two always differ. The ``before`` and ``after`` flanks follow the seed's orientation, nearest base first.
"""

import numpy as np

from strandloom.functions.arrays import UNKNOWN_BASE_CODE

FLANK = 8
SEED_FIELDS = "seed bigint, flipped boolean, before int, after int"

# Sentinels for flank positions without a valid base. Reads and the genome use different codes so they never match.
NO_READ_BASE, NO_GENOME_BASE = 4, 5

_FLANK_BITS = 3


def _pack_kmers(codes: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Pack each window of ``length`` codes into an integer by recursive doubling, first code in the highest bits."""
    if length == 1:
        return codes
    suffix_length = 1 if length % 2 else length // 2
    prefixes = _pack_kmers(codes, length - suffix_length, bits)
    shifted = (
        prefixes[:-suffix_length].astype(np.min_scalar_type((1 << length * bits) - 1))
        << suffix_length * bits
    )
    return shifted | (codes if length % 2 else prefixes)[length - suffix_length :]


def extract_seeds(
    bases: np.ndarray, starts: np.ndarray, length: int, missing_code: int
) -> tuple[np.ndarray, dict]:
    """Return a mask of the ``starts`` with valid k-mers, and their ``SEED_FIELDS``. Flanks must lie in ``bases``."""
    unknown_counts = np.cumulative_sum(bases == UNKNOWN_BASE_CODE, include_initial=True)
    is_seed = unknown_counts[starts + length] == unknown_counts[starts]

    def encode_strand(
        strand: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        after_flanks = _pack_kmers(strand[::-1], FLANK, _FLANK_BITS)[
            len(strand) - positions - length - FLANK
        ]
        return (
            _pack_kmers(strand & 3, length, 2)[positions],
            _pack_kmers(strand, FLANK, _FLANK_BITS)[positions - FLANK],
            after_flanks,
        )

    sequence, complement = (
        np.where(bases == UNKNOWN_BASE_CODE, missing_code, strand)
        for strand in (bases, 3 - bases)
    )
    forward = encode_strand(sequence, starts[is_seed])
    reverse = encode_strand(complement[::-1], len(bases) - starts[is_seed] - length)
    flipped = reverse[0] < forward[0]
    seed, before, after = (np.where(flipped, *pair) for pair in zip(reverse, forward))
    flanks = {"before": before.astype(np.int32), "after": after.astype(np.int32)}
    return is_seed, {"seed": seed.astype(np.int64), "flipped": flipped, **flanks}


def matching_flank_length(flank: str, other_flank: str) -> str:
    """Return SQL for the number of consecutive matching bases in two flanks, counted outwards from the seed."""
    diff_bits = f"(({flank} ^ {other_flank}) | {1 << FLANK * _FLANK_BITS})"
    return f"int(bit_count(({diff_bits} & -{diff_bits}) - 1) div {_FLANK_BITS})"
