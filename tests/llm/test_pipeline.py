"""Tests for the corpus pipeline on synthetic documents with known defects. The email address is fictitious."""

from random import Random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    edge_case_rows,
    prose,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(spark, folder, rows, labels) -> str:
    full_rows = [
        (doc_id, text, "en" if text else None, None, text and len(text) or None)
        for doc_id, text in rows
    ]
    documents(spark, full_rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def planted() -> dict[int, str]:
    rng = Random(9)
    texts = {doc_id: prose(rng, 200) for doc_id in range(1000, 1200)}
    texts |= {
        doc_id: " | ".join(prose(rng, 80).split()) for doc_id in range(2000, 2030)
    }
    texts[3000], texts[3001] = texts[1000], replace_random_words(rng, texts[1001], 2)
    texts[3002] = f"{prose(rng, 100)} {' '.join(texts[1002].split()[:60])}"
    texts[3003] = f"{prose(rng, 50)} jo@example.org"
    return texts


def test_each_stage_applies_and_preserves_clean_documents(
    spark, tmp_path, planted, library_ids
):
    labels = [(doc_id, int(doc_id < 2000)) for doc_id in planted if doc_id < 3000]
    tables_dir = write_tables(
        spark, tmp_path, [*edge_case_rows(), *planted.items()], labels
    )
    docs_df, stage_outputs = spark.read.parquet(f"{tables_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, tables_dir).write.parquet(f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}").schema == docs_df.schema
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(
            {row.doc_id: row.text for row in docs_df.collect() if row.doc_id in planted}
        )

    filtered, deduplicated, trimmed, redacted = stage_outputs
    assert filtered == {
        doc_id: text for doc_id, text in planted.items() if not 2000 <= doc_id < 3000
    }
    assert deduplicated == {
        doc_id: text for doc_id, text in filtered.items() if doc_id not in (3000, 3001)
    }
    assert (
        trimmed[3002].split() == planted[3002].split()[:100]
        and trimmed | {3002: planted[3002]} == deduplicated
    )
    assert redacted == trimmed | {
        3003: planted[3003].replace("jo@example.org", "[EMAIL]")
    }
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    token_counts_df = (
        corpus_pipeline.pack(spark, docs_df, tables_dir)
        .filter("doc_id >= 1000")
        .groupBy("doc_id")
        .sum("length")
    )
    assert sort_rows(token_counts_df) == sort_rows(
        (doc_id, len(library_ids(text)) + 1) for doc_id, text in redacted.items()
    )


def test_written_sequences_contain_token_ids_of_redacted_texts(
    spark, tmp_path, planted, library_ids
):
    texts = {doc_id: planted[doc_id] for doc_id in (*range(1010, 1040), 3003)}
    placements = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts.items(), []), f"{tmp_path}/out"
    ).collect()
    texts[3003] = texts[3003].replace("jo@example.org", "[EMAIL]")
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/out/documents")
            .select("doc_id", "text")
            .collect()
        )
        == texts
    )
    sequences = dict(
        spark.read.parquet(f"{tmp_path}/out/sequences")
        .select("sequence_id", "ids")
        .collect()
    )
    actual = {
        p.doc_id: np.frombuffer(
            sequences[p.sequence_id], "<u4", p.length, 4 * p.offset
        ).tolist()
        for p in placements
    }
    assert (
        actual == {doc_id: [*library_ids(text), 1] for doc_id, text in texts.items()}
        and len(sequences) > 1
    )


def test_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [(1, None), (2, "too short")], [])
        ).collect()
        == []
    )
