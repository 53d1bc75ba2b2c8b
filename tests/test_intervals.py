"""Compare interval operators with brute force, using small tiles so that most intervals cross a tile boundary."""

from random import Random

import pytest

from strandloom.operators.coverage import equal_depth_runs
from strandloom.operators.intervals import gaps_between, merge_intervals, overlap_join
from strandloom.sources.inputs import Inputs
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows

SCHEMA = "contig string, start_pos bigint, end_pos bigint"


def generate_random_intervals(seed):
    rng = Random(seed)
    return [
        (f"c{contig}", start, start + rng.choice([0, 0, 1, 3, 7, 8, 40]))
        for contig in range(60)
        for start in rng.choices(range(-20, 300), k=contig)
    ]


def merge_intervals_naive(intervals, max_distance):
    merged = []
    for contig, start, end in sorted(intervals):
        if merged and merged[-1][0] == contig and start <= merged[-1][2] + max_distance:
            merged[-1] = (
                contig,
                merged[-1][1],
                max(end, merged[-1][2]),
                merged[-1][3] + 1,
            )
        else:
            merged.append((contig, start, end, 1))
    return merged


@pytest.mark.parametrize(
    ("reach", "tile_bits"), [(0, 0), (0, 3), (1, 3), (5, 4), (20, 3), (5, 20)]
)
def test_merge_intervals_matches_brute_force(spark, reach, tile_bits):
    intervals = generate_random_intervals(reach)
    merged = merge_intervals(
        spark.createDataFrame(intervals, SCHEMA), ["contig"], reach, tile_bits=tile_bits
    )
    assert collect_sorted_rows(merged) == merge_intervals_naive(intervals, reach)


@pytest.mark.parametrize("tile_bits", [2, 6])
def test_gaps_between_matches_brute_force(spark, tile_bits):
    intervals = generate_random_intervals(tile_bits)
    merged = merge_intervals_naive(intervals, 1)
    expected_gaps = [
        (left[0], left[2] + 1, right[1] - 1)
        for left, right in zip(merged, merged[1:])
        if left[0] == right[0]
    ]
    assert (
        collect_sorted_rows(
            gaps_between(
                spark.createDataFrame(intervals, SCHEMA), ["contig"], tile_bits
            )
        )
        == expected_gaps
    )


@pytest.mark.parametrize("keep_left", [False, True])
def test_overlap_join_returns_each_pair_once(spark, keep_left):
    left = generate_random_intervals(1)
    right = generate_random_intervals(2)
    dfs = spark.createDataFrame(
        [*left, ("c1", None, None)], SCHEMA
    ), spark.createDataFrame(right, SCHEMA)
    actual = collect_sorted_rows(overlap_join(*dfs, keep_left=keep_left, bin_bits=3))
    pairs = sorted(
        (*a, *b[1:])
        for a in left
        for b in right
        if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
    )
    assert [row for row in actual if row[3] is not None] == pairs
    assert {row[:3] for row in actual} == (
        {*left, ("c1", None, None)} if keep_left else {pair[:3] for pair in pairs}
    )


def test_depth_runs_are_merged_across_tiles(spark, awkward):
    assert_tables_equal(
        equal_depth_runs(Inputs(spark, awkward).alignments, tile_bits=2),
        expected(awkward, "depth_runs"),
    )
