"""Test reverse BM25 search against brute-force scoring of every document for every item."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from strandloom.llm import lexical_search
from strandloom.llm.lexical_search import Bm25, search
from strandloom.llm.queries import benchmark_rankings
from strandloom.session import setting
from tests.comparing import assert_tables_equal, expected
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    edge_case_rows,
    prose,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force(
    docs: list[tuple], items: list[tuple], k: int, k1: int = 12, b: int = 25
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    query_terms, hits = defaultdict(list), []
    for item_id, text in set(items):
        query_terms[item_id] += tokenize(text)

    def score(terms: list[str], tf: Counter) -> int:
        norm = 100 - b + b * tf.total() * len(term_freqs) // total_terms
        idfs = (
            math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        )
        return sum(
            idf * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
            for idf, t in zip(idfs, terms)
            if tf[t]
        )

    for item_id in query_terms.keys() - {None}:
        ranked = sorted(
            (-score(query_terms[item_id], tf), doc_id)
            for doc_id, tf in term_freqs
            if doc_id is not None
        )
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return sort_rows(hits)


def edge_case_items() -> list[tuple]:
    rng = Random(2)
    items = list(
        enumerate(
            [
                *(prose(rng, 40) for _ in range(12)),
                *EDGE_CASE_TEXTS,
                "ONE, One;one_TWO",
                "?!",
                "unheard",
            ]
        )
    )
    return [*items, items[0], (1, "far 3 14"), (None, "one")]


@pytest.mark.parametrize(
    ("k", "bm25", "block_bytes"), [(5, Bm25(), 1 << 20), (100, Bm25(20, 75), 6000)]
)
def test_edge_cases_match_brute_force_for_any_block_size(spark, k, bm25, block_bytes):
    actual = search(
        documents(spark, edge_case_rows()),
        documents(spark, edge_case_items(), ITEM_SCHEMA),
        k,
        bm25,
        block_bytes,
    )
    assert sort_rows(actual) == brute_force(
        edge_case_rows(), edge_case_items(), k, bm25.k1_tenths, bm25.b_percent
    )


def test_ties_are_broken_by_smallest_id_in_both_merge_stages(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_HEAPS_PER_MERGE", 2)
    rows = [
        (doc_id, ["the same page", "another page", "the rest"][doc_id % 3])
        for doc_id in range(-50, 900)
    ]
    Random(3).shuffle(rows)
    items = [(1, "same"), (2, "the page"), (3, "nothing")]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 17):
        actual = sort_rows(
            search(documents(spark, rows), documents(spark, items, ITEM_SCHEMA), 4)
        )
    assert actual == brute_force(rows, items, 4)
    assert [doc_id for item_id, _, doc_id, _ in actual if item_id == 1] == [
        -48,
        -45,
        -42,
        -39,
    ]


def test_term_in_nearly_all_documents_scores_zero(spark):
    docs = documents(spark, [(doc_id, "common") for doc_id in range(600)])
    assert search(docs, documents(spark, [(1, "common")], ITEM_SCHEMA), 3).count() == 0


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "!")], [(1, "?")])],
)
def test_tables_without_terms_return_no_hits(spark, docs, items):
    actual = search(documents(spark, docs), documents(spark, items, ITEM_SCHEMA), 3)
    assert (
        actual.columns == ["item_id", "rank", "doc_id", "score"] and actual.count() == 0
    )


def test_length_normalization_does_not_overflow_on_large_corpus():
    assert Bm25().dampings(
        np.array([10**8]), documents=10**11, terms=10**14
    ).tolist() == [12 * (75 + 25 * 10**5)]


def test_sample_corpus_rankings_match_reference_sql(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    assert_tables_equal(
        benchmark_rankings(spark, input_dir), expected(input_dir, "benchmark_rankings")
    )
