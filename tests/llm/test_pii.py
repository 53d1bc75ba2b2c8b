"""Tests for PII detection: strict spans against Python regexes, and model accuracy on held-out sentences.

All addresses, numbers and credentials in this file are synthetic test data.
"""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from strandloom.llm.pii.examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from strandloom.llm.pii.features import FEATURE_ARRAY
from strandloom.llm.pii.model import SpanModel, fit_span_model
from strandloom.llm.pii.patterns import CANDIDATES, bind_text
from strandloom.llm.pii.spans import find_personal_data, redact_personal_data
from strandloom.llm.queries import personal_data
from tests.llm.corpora import CONFLICTING_COLUMNS, sort_rows, documents, edge_case_rows


def digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str) -> bool:
    weighted = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(digits(match)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def strict_spans(text: str | None) -> list[tuple]:
    rules, text = REFERENCE_RULES.items(), text or ""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_strict_spans_match_reference_regexes(spark, model):
    rng = Random(7)
    fragments = [*"ab.@-+ 0129.(😀é\n_", "a@b.cd", "10.0.0.1", ".255", "256", "000"]
    fragments += ["4111111111111111", "4111 1111 ", "+49 30 1234"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    rows = [*edge_case_rows(), *enumerate([*random_texts, "a@b.c_d@e.f+g@h.i"], 1000)]
    result_rows = find_personal_data(documents(spark, rows), model).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if not span.added])
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, strict_spans(text)) for doc_id, text in rows
    )


def test_handles_long_character_runs_and_many_spans(spark, model):
    texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
        "x@y.org " * 5000,
    ]
    rows = (
        find_personal_data(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [sum(not span.added for span in row.spans) for row in rows] == [
        0,
        0,
        1,
        5000,
    ]


def test_accuracy_on_held_out_examples(spark, model):
    holdout_df = generate_synthetic_examples(spark, 1500, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(holdout_df, model).collect()

    def is_covered(true_span, spans) -> bool:
        return any(
            span.start <= true_span.start and span.end >= true_span.end
            for span in spans
        )

    detected = [is_covered(row.truth[0], row.spans) for row in rows if row.truth]
    false_positives = [
        any(span.added for span in row.spans) for row in rows if not row.truth
    ]
    assert sum(detected) >= 0.97 * len(detected) and sum(false_positives) <= 0.03 * len(
        false_positives
    )


def test_cross_validated_precision_and_recall_on_held_out_forms(spark, record_property):
    examples_df, rows = (
        generate_synthetic_examples(spark).selectExpr("*", "crc32(form) % 3 AS fold"),
        [],
    )
    for fold in range(3):
        holdout_df = examples_df.filter(f"fold = {fold}").withColumnRenamed(
            "spans", "truth"
        )
        rows += find_personal_data(
            holdout_df, fit_span_model(examples_df.filter(f"fold != {fold}"))
        ).collect()
    true_positives = sum(bool(row.truth and row.spans) for row in rows)
    precision, recall = (
        true_positives / sum(bool(row[column]) for row in rows)
        for column in ("spans", "truth")
    )
    record_property("precision_and_recall", (precision, recall))
    assert precision >= 0.8 and recall >= 0.75


def test_sql_trees_match_fitted_trees_and_model_round_trips_through_json(spark, model):
    candidates_df = generate_synthetic_examples(spark, 500, seed=5).selectExpr(
        f"explode({bind_text(CANDIDATES, 'text')}) AS hit"
    )
    margins_sql = f"array({', '.join(tree.sql('features') for tree in model.trees)})"
    rows = (
        candidates_df.selectExpr(f"{FEATURE_ARRAY} AS features")
        .selectExpr("features", margins_sql)
        .collect()
    )
    features, actual_margins = map(np.array, zip(*rows))
    assert np.array_equal(
        actual_margins.T, [tree.margins(features) for tree in model.trees]
    )
    assert SpanModel.from_json(model.to_json()) == model


def test_overwrites_existing_spans_column(spark, model):
    docs_df = documents(
        spark, [(1, "jo@example.org", 7)], "doc_id bigint, text string, spans int"
    )
    result_df = find_personal_data(docs_df, model)
    assert result_df.columns == docs_df.columns and result_df.first().spans == [
        ("email", 0, 14, False)
    ]


def test_redacts_pii_and_preserves_other_text(spark, model):
    expected_redactions = {
        "😀 mail jo.ek@example.org, 10.1.2.3 now": "😀 mail [EMAIL], [IP] now",
        "ask jo [at] example [dot] org today": "ask [EMAIL] today",
        "von rené.78@mail.example.com an": "von [EMAIL] an",
        "call (202) 555-0143.\nThanks": "call [PHONE].\nThanks",
        "+1 (202) 555-0143 192.0.2.77 end": "[PHONE] [IP] end",
        "My number is 2025550143 thanks": "My number is [PHONE] thanks",
        "mistyped 4111 1111 1111 1112": "mistyped [CARD]",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" ok': 'token = "[SECRET]" ok',
        "SSN 123-45-6789 and DE89 3704 0044 0532 0130 00": "SSN [SSN] and [IBAN]",
    }
    non_pii_texts = [
        None,
        "",
        "Released on 2021-03-14 as version 2.0.",
        "order 4111111111111112 shipped",
    ]
    non_pii_texts += [
        "meet at noon. Bye",
        "The years 1914 1918 1939 1945 matter.",
        "Sizes are 1024 2048 4096 8192 here.",
    ]
    non_pii_texts += ["Scores 100 200 3000 were seen."]
    docs_df = documents(spark, list(enumerate([*expected_redactions, *non_pii_texts])))
    redacted_df = redact_personal_data(docs_df, model)
    rows = redacted_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [*expected_redactions.values(), *non_pii_texts]
    assert redacted_df.columns == docs_df.columns and {
        row[name] for row in rows for name in CONFLICTING_COLUMNS
    } == {"kept"}


def test_redaction_accepts_empty_input_and_training_requires_candidates(spark, model):
    assert redact_personal_data(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="too few candidates"):
        fit_span_model(spark.createDataFrame([(None, None)], EXAMPLE_SCHEMA))


def test_sample_corpus_matches_reference_without_python_udfs_or_shuffle(
    spark, data_dir
):
    result_df = personal_data(spark, str(data_dir / "sf0.01"))
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    docs = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    for row in result_df.collect():
        expected_spans = strict_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected_spans) for kind in REFERENCE_RULES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(re.search("[0-9]{2}", texts[row.doc_id]))
