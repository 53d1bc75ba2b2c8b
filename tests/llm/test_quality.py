"""Tests for quality metrics against a Python reference, and for calibrated rules on held-out documents."""

from collections import Counter
from fractions import Fraction
from math import comb, exp
from random import Random

import pyarrow.parquet as pq
import pytest

from strandloom.llm import quality as rules
from strandloom.llm.quality import (
    Guarantee,
    judge_quality,
    filter_by_quality,
    log_binomial_tail,
)
from strandloom.llm.queries import quality_verdicts
from tests.llm.corpora import sort_rows, documents, edge_case_rows, prose, split_words

SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def with_symbols(rng: Random, probability: float) -> str:
    return " ".join(
        word + "#" * (rng.random() < probability) for word in prose(rng, 60).split()
    )


def test_metrics_for_edge_case_rows_without_labels(spark):
    repetitive_texts = [
        "a b c d e a b c d e",
        "a a a a a a",
        "x\n\nx\n \n \nx\r\nx ",
        "1 2 3 4 5 " * 2 + prose(Random(0), 40),
    ]
    rows = [
        (*row, None) for row in [*edge_case_rows(), *enumerate(repetitive_texts, 1000)]
    ]
    result_df = judge_quality(
        documents(spark, rows, SCHEMA),
        documents(spark, [(1000, None), (None, 1)], LABEL_SCHEMA),
    )
    assert sort_rows(result_df.select(*COUNT_COLUMNS)) == sort_rows(
        (doc_id, *measures(text)) for doc_id, text, _ in rows
    )
    assert result_df.filter("kept != base_failed").count() == len(rows)


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (3, 200), (40, 1000)])
def test_binomial_tail_is_exact(spark, failures, trials):
    expected = sum(
        comb(trials, count) * 0.05**count * 0.95 ** (trials - count)
        for count in range(failures + 1)
    )
    log_tail = spark.sql(
        f"SELECT {log_binomial_tail(str(failures), str(trials), 0.05)}"
    ).first()[0]
    assert exp(log_tail) == pytest.approx(expected)


def test_cutoffs_are_calibrated_on_holdout_per_stratum(spark):
    rng = Random(6)
    # High-quality "code" has as many symbols as low-quality text, and "rare" has too few labels to calibrate a cutoff.
    doc_specs = [("prose", 1, 0.0, 900), ("prose", 0, 0.6, 1200), ("code", 1, 0.6, 400)]
    doc_specs += [("rare", 1, 0.0, 20), ("rare", 0, 0.6, 20)]
    examples = [
        (lang, label, with_symbols(rng, rate))
        for lang, label, rate, count in doc_specs
        for _ in range(count)
    ]
    docs_df = documents(
        spark,
        [(doc_id, text, lang) for doc_id, (lang, _, text) in enumerate(examples)],
        SCHEMA,
    )
    labels_df = spark.createDataFrame(
        [(doc_id, row[1]) for doc_id, row in enumerate(examples) if doc_id % 2],
        LABEL_SCHEMA,
    )
    filtered_df = filter_by_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    unlabelled_counts = Counter(
        examples[row.doc_id][:2] for row in filtered_df.collect() if row.doc_id % 2 == 0
    )
    assert (
        unlabelled_counts["prose", 1] >= 0.99 * 450
        and unlabelled_counts["prose", 0] == 0
    )
    assert unlabelled_counts["code", 1] >= 0.95 * 200
    assert unlabelled_counts["rare", 1] == unlabelled_counts["rare", 0] == 10


def test_strata_with_few_or_no_labels_use_only_base_rules(spark):
    rng = Random(3)
    # Pooling the small strata would validate a cutoff that rejects all of the unlabelled "code".
    examples = [(f"small{i % 10}", i % 4 < 2) for i in range(800)]
    rows = [
        (doc_id, with_symbols(rng, 0.6 * (not is_good)), lang)
        for doc_id, (lang, is_good) in enumerate(examples)
    ]
    rows += [(doc_id, with_symbols(rng, 0.6), "code") for doc_id in range(1000, 1050)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(is_good)) for doc_id, (_, is_good) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    assert filter_by_quality(documents(spark, rows, SCHEMA), labels_df).count() == len(
        rows
    )


def test_matches_reference_calibration_with_inclusive_cutoff(spark, monkeypatch):
    def get_symbol_ratio(row) -> Fraction:
        return Fraction(row.n_symbols, row.word_chars)

    def passes_binomial_test(ratios: list[Fraction], cutoff: Fraction) -> bool:
        trials = len(ratios)
        failures = sum(ratio > cutoff for ratio in ratios)
        probabilities = (
            comb(trials, count) * 0.1**count * 0.9 ** (trials - count)
            for count in range(failures + 1)
        )
        return sum(probabilities) <= 0.05 / 3

    monkeypatch.setattr(rules, "_tuned_cutoffs", lambda tuning: {"symbols": 0.25})
    rng = Random(4)
    symbol_limits = {"plain": 12, "marked": 40, None: 150}
    symbol_counts = [
        (lang, rng.randrange(limit))
        for lang, limit in symbol_limits.items()
        for _ in range(200)
    ]
    n_labelled = len(symbol_counts)
    symbol_counts += [
        (lang, count) for lang in [*symbol_limits, "new"] for count in range(0, 200, 4)
    ]
    # Use 12 five-digit words so that 20 symbols give a symbol ratio of exactly 0.25.
    texts = [
        " ".join(map(str, rng.sample(range(10_000, 100_000), 12))) + "#" * count
        for _, count in symbol_counts
    ]
    docs_df = documents(
        spark,
        [(doc_id, text, symbol_counts[doc_id][0]) for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    rows = judge_quality(
        docs_df,
        spark.range(n_labelled).selectExpr("id AS doc_id", "1 AS quality"),
        Guarantee(0.1),
    )
    rows = rows.collect()

    candidate_cutoffs = [
        Fraction(1, 4) + Fraction(3, 4) * Fraction(step, 20) ** 2 for step in range(21)
    ]
    holdout = [row for row in rows if row.doc_id < n_labelled and row.content % 4]
    cutoffs = {}
    for lang in [*symbol_limits, "new"]:
        ratios = [get_symbol_ratio(row) for row in holdout if row.stratum == lang]
        cutoffs[lang] = next(
            (
                cutoff
                for cutoff in candidate_cutoffs
                if passes_binomial_test(ratios, cutoff)
            ),
            1,
        )
    assert len(set(cutoffs.values())) == 4 and any(
        get_symbol_ratio(row) == cutoffs[row.stratum] for row in rows
    )
    assert [row.kept for row in rows] == [
        get_symbol_ratio(row) <= cutoffs[row.stratum] for row in rows
    ]


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    valid_text = prose(Random(2), 50)
    rows = [
        (*row, None)
        for row in [
            *edge_case_rows(),
            (None, "too short"),
            (None, None),
            (1000, valid_text),
            (1000, "short"),
        ]
    ]
    filtered_df = filter_by_quality(
        documents(spark, rows, SCHEMA), documents(spark, [], LABEL_SCHEMA)
    )
    assert sort_rows(filtered_df.select("doc_id", "text", "lang")) == sort_rows(
        row for row in rows if not measures(row[1])[-1]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        judge_quality(
            documents(spark, [], SCHEMA), documents(spark, [], LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_metrics_and_accuracy_on_sample_corpus(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    docs, labels = (
        pq.read_table(tables_dir / f"{name}.parquet").to_pydict()
        for name in ("documents", "labels")
    )
    rows = quality_verdicts(spark, str(tables_dir)).collect()
    expected = [
        (doc_id, *measures(text)) for doc_id, text in zip(docs["doc_id"], docs["text"])
    ]
    assert sort_rows(row[:-1] for row in rows) == sort_rows(expected)
    label_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    matches = [
        row.kept == label_by_id[row.doc_id]
        for row in rows
        if row.doc_id in label_by_id and not row.base_failed
    ]
    assert sum(matches) >= 0.97 * len(matches)
