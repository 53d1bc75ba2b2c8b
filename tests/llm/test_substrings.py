"""Tests comparing substring deduplication with a brute-force index of all word n-grams."""

from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest

from strandloom.llm.queries import removed_repeats
from strandloom.llm.substrings import Partitioning, deduplicate_passages, remove_repeats
from strandloom.session import setting
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    sort_rows,
    documents,
    replace_random_words,
    edge_case_rows,
    prose,
    split_words,
)


def brute_force(rows, width: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining words) for each row."""
    first_occurrences = {}
    for doc_id, words in sorted(
        (doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None
    ):
        for start in range(len(words) - width + 1):
            first_occurrences.setdefault(
                tuple(words[start : start + width]), (doc_id, start)
            )
    results = []
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            if first_occurrences[tuple(words[start : start + width])] < (doc_id, start):
                removed.update(range(start, start + width))
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return results


def repetitive_rows() -> list[tuple]:
    rng = Random(2)
    passage, page = prose(rng, 70), prose(rng, 300)
    texts = [
        f"{prose(rng, prefix_length)}\n{passage}\t{prose(rng, rng.randrange(40))}"
        for prefix_length in range(40)
    ]
    texts += [page] * 30 + [
        replace_random_words(rng, page, n_replacements) for n_replacements in range(25)
    ]
    texts += [" ".join(passage.split()[:count]) for count in (19, 20, 21)] + [
        passage.upper(),
        "ab cd ef " * 50,
    ]
    texts += [prose(rng, 400, vocabulary=2) for _ in range(10)]
    rng.shuffle(texts)
    return [*edge_case_rows(), *reversed(list(enumerate(texts, 1000)))]


@pytest.mark.parametrize(
    ("width", "how"),
    [
        (20, Partitioning()),
        (20, Partitioning(2, passes=3, hot_runs=5)),
        (6, Partitioning(6, passes=1, hot_runs=1)),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, width, how):
    rows = repetitive_rows()
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        result_rows = remove_repeats(documents(spark, rows), width, how).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, width))
    assert {(row.doc_id, row.text) for row in result_rows if row.n_removed == 0} <= set(
        rows
    )
    assert {row[name] for row in result_rows for name in CONFLICTING_COLUMNS} == {
        "kept"
    }


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, "a b c d e f"),
        (2, " x\ty a b\nc  d e\n\nz\n"),
        (3, "b c d e f"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = deduplicate_passages(documents(spark, rows), window_words=5)
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[0],
        (2, " x\ty z\n"),
        *rows[3:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_corpus_digests_match_brute_force(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pydict()
    expected = brute_force(list(zip(docs["doc_id"], docs["text"])), 20)
    digests = sort_rows(
        (*fields, sha256(" ".join(words).encode()).hexdigest())
        for *fields, words in expected
    )
    assert sort_rows(removed_repeats(spark, str(data_dir / "sf0.01"))) == digests
