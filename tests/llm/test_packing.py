"""Tests that packing places each piece once, without gaps, in about as few sequences as best-fit decreasing."""

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from strandloom.llm.packing import pack_sequences, place_pieces
from strandloom.llm.packing_plan import (
    GROUPS,
    LARGE_SHARE,
    split_into_equal_groups,
    plan_packing,
)
from strandloom.llm.queries import (
    WORD_TOKENIZER,
    compute_piece_placements,
    resolve_tokenizer_path,
)
from strandloom.llm.tokenizing import Tokenization
from tests.llm.corpora import sort_rows, documents, edge_case_rows


def count_sequences(placements, capacity: int) -> int:
    """Count sequences, asserting that (sequence, offset, length) placements fill each from 0 without gaps or overflow."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length
    return len(next_offsets)


def planned_sequences(
    lengths: list[int],
    capacity: int,
    groups: int = GROUPS,
    large_share: float = LARGE_SHARE,
) -> int:
    plan = plan_packing(Counter(lengths), capacity, groups, large_share)
    pieces = [(entry, index) for entry in plan for index in range(entry.count)]
    ranks = sorted((entry.length, entry.first_rank + index) for entry, index in pieces)
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    placements = []
    for entry, index in pieces:
        sequence_index, slot = divmod(index, entry.per_sequence)
        placements.append(
            (
                entry.first_sequence + sequence_index,
                entry.first_offset + slot * entry.length,
                entry.length,
            )
        )
    return count_sequences(placements, capacity)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def test_groups_have_equal_cardinality():
    assert split_into_equal_groups({9: 1, 7: 4, 5: 1}, 3) == [
        {9: 1, 7: 1},
        {7: 2},
        {7: 1, 5: 1},
    ]


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert (
        planned_sequences(lengths, 100, groups=5, large_share=0.2),
        best_fit_decreasing(lengths, 100),
    ) == (90, 110)


@pytest.mark.parametrize("median", [300, 900, 2000])
def test_sequence_count_is_within_tolerance_of_best_fit_decreasing(median):
    rng = Random(median)
    lengths = [
        min(int(rng.lognormvariate(np.log(median), 0.9)) + 1, 4096)
        for _ in range(30_000)
    ]
    assert planned_sequences(lengths, 4096) <= 1.003 * best_fit_decreasing(
        lengths, 4096
    )


def test_plan_size_does_not_grow_with_piece_count():
    counts = {length: 10**9 + length for length in range(1, 513)}
    plan = plan_packing(counts, 512, 32, 0.25)
    assert (
        sum(entry.count for entry in plan) == sum(counts.values())
        and len(plan) < 20 * 512
    )


def test_piece_placements_for_edge_case_rows(spark, library_ids):
    rows = compute_piece_placements(documents(spark, edge_case_rows())).collect()
    expected = []
    for doc_id, text in edge_case_rows():
        ids = np.array(library_ids(text) + [1], "<u4")
        for piece_index, piece_tokens in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    sequence_count = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert sequence_count <= best_fit_decreasing([row.length for row in rows], 4096) + 1


def test_packed_sequences_contain_piece_token_ids(spark, library_ids):
    rows = [(word_count, "word " * word_count) for word_count in range(40)] + [
        (7, "word " * 7)
    ]
    tokenization = Tokenization.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            np.frombuffer(sequence.ids, "<u4")[piece.offset :][: piece.length].tolist(),
        )
        for sequence in pack_sequences(
            documents(spark, rows), tokenization, capacity=16
        ).collect()
        for piece in sequence.pieces
    ]
    tokenized = [(doc_id, library_ids(text) + [1]) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, i // 16, ids[i : i + 16])
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 16)
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert compute_piece_placements(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        place_pieces(
            documents(spark, [(1, 0, 9)], "doc_id bigint, piece int, length bigint"),
            capacity=8,
        )
