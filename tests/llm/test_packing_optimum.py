"""Tests comparing packing plans for small inputs with the brute-force optimum."""

from collections import Counter
from random import Random

import pytest

from strandloom.llm import packing_plan
from strandloom.llm.packing_plan import GROUPS, LARGE_SHARE, plan_packing

CAPACITY = 100


def min_sequence_count(lengths: list[int], loads: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :]) for i, load in enumerate(loads)
    ]
    return min(
        min_sequence_count(rest, new_loads)
        for new_loads in [*candidates, (*loads, first)]
        if max(new_loads) <= CAPACITY
    )


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    rng, optimality_gaps = Random(0), Counter()
    for _ in range(200):
        lengths = [rng.randint(10, 70) for _ in range(rng.randint(1, 9))]
        plan = plan_packing(Counter(lengths), CAPACITY, GROUPS, LARGE_SHARE)
        sequence_count = max(
            entry.first_sequence + entry.count // entry.per_sequence for entry in plan
        )
        optimality_gaps[sequence_count - min_sequence_count(lengths)] += 1
    assert optimality_gaps.keys() <= {0, 1} and optimality_gaps[0] >= 190


def test_reaching_pivot_limit_warns_and_preserves_all_pieces(monkeypatch):
    monkeypatch.setattr(packing_plan, "_MAX_PIVOTS_PER_SIZE", 0)
    with pytest.warns(UserWarning, match="proven optimal"):
        plan = plan_packing({60: 5, 40: 5}, CAPACITY, GROUPS, LARGE_SHARE)
    assert sum(entry.count for entry in plan) == 10
