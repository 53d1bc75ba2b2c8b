"""Tests that output columns overwrite input columns of the same name and do not depend on their values."""

from functools import partial

import pytest

from strandloom.llm.packing import place_pieces
from strandloom.llm.sharding import assign_shards
from strandloom.llm.substrings import remove_repeats
from tests.llm.corpora import documents

SCHEMA = "doc_id bigint, text string, source string, piece int, length int"


@pytest.mark.parametrize(
    ("operator", "results"),
    [
        (partial(assign_shards, shards=2), {"shard": 0, "slot": 0}),
        (remove_repeats, {"n_words": 2, "n_removed": 0}),
        (place_pieces, {"sequence_id": 0, "offset": 0}),
    ],
)
def test_overwrites_existing_output_columns(spark, operator, results):
    docs_df = documents(spark, [(1, "two words", "web", 0, 3)], SCHEMA)
    docs_df = docs_df.selectExpr(*(f"'old' AS `{name}`" for name in results), "*")
    result_df = operator(docs_df)
    assert result_df.columns == docs_df.columns
    assert [row.asDict() for row in result_df.collect()] == [
        docs_df.first().asDict() | results
    ]
