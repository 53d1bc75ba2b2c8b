"""Test mixture targets and systematic sampling against plain Python reference implementations."""

from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations, cycle
from random import Random

import pytest

from strandloom.llm.mixing import Mixture, assign_copy_counts, mix_sources
from strandloom.llm.queries import mixed_words
from strandloom.session import run_concurrently, setting
from tests.comparing import assert_tables_equal, expected
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    sort_rows,
    documents,
    edge_case_rows,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = {
    "Z": 30,
    "a": 900,
    "b": 4,
    "c": 60,
    "é": 120,
    "｡": 1,
    "😀": 50,
    "": 25,
    None: 70,
}


def skewed_rows() -> list[tuple]:
    rng = Random(5)
    sources = [*Counter(SOURCES).elements(), "silent"]
    sizes = [*(int(rng.paretovariate(1.2)) * 3 for _ in sources[1:]), 0]
    return [
        (doc_id, "word " * size, source)
        for doc_id, (size, source) in enumerate(zip(sizes, sources))
    ]


def expected_targets(rows: list[tuple], mixture: Mixture) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = (
        mixture.weights
        if isinstance(mixture.weights, dict)
        else dict(zip(sorted_sources, cycle(mixture.weights)))
    )
    targets, excess = dict.fromkeys(sizes, 0), Fraction(mixture.share) * sizes.total()
    while excess and (
        uncapped := [
            name
            for name in sizes
            if weights.get(name) and targets[name] < 3 * sizes[name]
        ]
    ):
        for source in uncapped:
            targets[source] += (
                excess * weights[source] / sum(weights[name] for name in uncapped)
            )
        excess = sum(
            max(target - 3 * sizes[source], 0) for source, target in targets.items()
        )
        targets = {
            source: min(target, 3 * sizes[source]) for source, target in targets.items()
        }
    return targets


def assert_near_targets(rows) -> None:
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert abs(
            sum(row.size * row.copies for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
        assert all(
            (
                abs(row.copies - row.target / row.source_size) < 1
                if row.size
                else not row.copies
            )
            for row in source_rows
        )


@pytest.mark.parametrize(
    "mixture",
    [
        Mixture((5, 2, 1)),
        Mixture((1,), share=4),
        Mixture({"a": 1, "b": 7, None: 2, "gone": 9}, share=0.25),
    ],
)
def test_targets_match_iterative_redistribution(spark, mixture):
    sampled_rows = assign_copy_counts(
        documents(spark, skewed_rows(), SCHEMA), mixture
    ).collect()
    assert {row.source: row.target for row in sampled_rows} == pytest.approx(
        expected_targets(skewed_rows(), mixture)
    )
    assert_near_targets(sampled_rows)


@pytest.mark.parametrize("partitions", [1, 11])
def test_copy_counts_match_sequential_sampling_per_source(spark, partitions):
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        sampled_df = assign_copy_counts(
            documents(spark, skewed_rows(), SCHEMA), Mixture((5, 2, 1), seed=7)
        )
        hash_exprs = (
            "xxhash64(7L, doc_id) AS turn",
            f"pmod(xxhash64(7L, 'offset', source), {2**32}) AS shift",
        )
        rows = sampled_df.selectExpr(
            "*", *hash_exprs, "spark_partition_id() AS task"
        ).collect()
    running_totals = {row.source: Fraction(row.shift, 2**32) for row in rows}
    for row in sorted(rows, key=lambda row: (row.size, row.turn)):
        previous_total = running_totals[row.source]
        running_totals[row.source] += (
            Fraction(row.target) / row.source_size if row.size else 0
        )
        assert row.copies == int(running_totals[row.source]) - int(previous_total)
    assert (
        max(Counter(row.task for row in rows).values()) < 1.5 * len(rows) / partitions
    )


def test_copy_counts_match_expectation_over_any_epoch_range(spark):
    def sample_epoch(epoch: int) -> list:
        return (
            assign_copy_counts(docs, Mixture((5, 2, 1), share=0.5, epoch=epoch))
            .orderBy("doc_id")
            .collect()
        )

    docs = documents(spark, skewed_rows()[:-1], SCHEMA)
    epochs = run_concurrently(
        spark, *(partial(sample_epoch, epoch) for epoch in range(4))
    )
    for start, stop in combinations(range(len(epochs) + 1), 2):
        for doc_rows in zip(*epochs[start:stop], strict=True):
            assert (
                abs(sum(row.copies - row.target / row.source_size for row in doc_rows))
                < 1
            )
    for sampled_rows in epochs:
        assert_near_targets(sampled_rows)
    assert len(
        {tuple(row.copies for row in sampled_rows) for sampled_rows in epochs}
    ) == len(epochs)


def test_mix_replicates_edge_case_rows_by_copy_count(spark):
    rows = [
        (*row, ["web", None, "books"][len(row[1] or "") % 3])
        for row in edge_case_rows()
    ]
    docs = documents(spark, rows, SCHEMA).selectExpr(
        "*", "'old' AS copies", "'old' AS copy"
    )
    mixture = Mixture((5, 1))
    sampled_rows = assign_copy_counts(docs, mixture).collect()
    mixed_rows = mix_sources(docs.repartition(5), mixture).collect()
    assert sort_rows(row[:3] for row in sampled_rows) == sort_rows(rows) and all(
        row.size == len(split_words(row.text)) for row in sampled_rows
    )
    assert sort_rows((*row[:3], row.copy) for row in mixed_rows) == sort_rows(
        (*row[:3], n) for row in sampled_rows for n in range(row.copies)
    )
    assert {row[name] for row in mixed_rows for name in CONFLICTING_COLUMNS} == {"kept"}
    assert_near_targets(sampled_rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_has_zero_targets_and_copies(spark, rows):
    sampled_df = assign_copy_counts(documents(spark, rows, SCHEMA), Mixture((5, 2, 1)))
    assert sort_rows(sampled_df.select("doc_id", "size", "target", "copies")) == [
        (row[0], 0, 0.0, 0) for row in rows
    ]


def test_sample_corpus_word_counts_match_targets(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    mixed_df = mixed_words(spark, input_dir)
    assert_tables_equal(
        mixed_df.drop("taken", "source"), expected(input_dir, "mixture_targets")
    )
    assert_near_targets(
        mixed_df.selectExpr(
            "*", "coalesce(try_divide(taken, size), 0) AS copies"
        ).collect()
    )
