"""Tests for the token store, using round trips and the tokenizers library as a reference."""

import json
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from strandloom.llm.queries import WORD_TOKENIZER, stored_tokens, resolve_tokenizer_path
from strandloom.llm.token_store import read_token_store, write_token_store
from strandloom.llm.tokenizing import Encoder, Tokenization
from strandloom.llm.words import WordCache
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, documents, edge_case_rows


@pytest.fixture(scope="module")
def tokenization() -> Tokenization:
    return Tokenization.from_file(resolve_tokenizer_path(WORD_TOKENIZER), end_id=2)


@pytest.fixture(scope="module")
def store(spark, tokenization, tmp_path_factory) -> Path:
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    write_token_store(documents(spark, edge_case_rows()), str(store_dir), tokenization)
    return store_dir


def ids_by_document(rows) -> list[tuple]:
    return sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizers_library(name):
    ids, offsets = Encoder(
        Tokenization.from_file(resolve_tokenizer_path(name), end_id=7)
    )(pa.array(EDGE_CASE_TEXTS))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in EDGE_CASE_TEXTS
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_encoder_matches_tokenizers_library_on_word_variants(tokenization, library_ids):
    rng = Random(2)
    symbols = [*"aestWIA.,' \né\u030a", "<|endoftext|>", "<|Endoftext|>"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(30))) for _ in range(2000)]
    ids, offsets = Encoder(tokenization)(pa.array(texts))
    assert [
        token_ids[:-1].tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == list(map(library_ids, texts))


def test_word_cache_computes_once_and_stays_correct_after_eviction():
    computed_words = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        computed_words.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()])

    default_cache = WordCache(compute_lengths)
    tiny_cache = WordCache(compute_lengths, max_bytes=1)
    for cache, expected_count in ((default_cache, 1), (tiny_cache, 3)):
        assert cache(pa.array(["aa", "b", "aa"])).to_pylist() == [2, 1, 2]
        assert cache(pa.array(["ccc", "aa"])).to_pylist() == [3, 2]
        assert computed_words.count("aa") == expected_count


def test_edge_case_rows_round_trip(spark, store, library_ids):
    rows = read_token_store(spark, str(store)).orderBy("start").collect()
    assert ids_by_document(rows) == sort_rows(
        (doc_id, library_ids(text) + [2]) for doc_id, text in edge_case_rows()
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in edge_case_rows() if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_document_lookup_needs_only_its_frame_and_zstd_dictionary(
    spark, store, library_ids
):
    entry = next(
        row for row in pq.read_table(store / "index").to_pylist() if row["doc_id"] == 20
    )
    frame = (store / "shards" / entry["shard"]).read_bytes()[entry["offset"] :][
        : entry["size"]
    ]
    dictionary = zstandard.ZstdCompressionDict((store / "dictionary.zstd").read_bytes())
    id_type = json.loads((store / "manifest.json").read_text())["id_type"]
    expected = library_ids(dict(edge_case_rows())[20]) + [2]
    assert (
        np.frombuffer(
            zstandard.ZstdDecompressor(dictionary).decompress(frame), id_type
        ).tolist()
        == expected
    )
    assert len(frame) < len(zstandard.compress(np.array(expected, id_type).tobytes()))

    doc_ids_df = spark.createDataFrame([(20,), (23,), (101,), (-999,)], "doc_id bigint")
    actual = read_token_store(spark, str(store), doc_ids_df).collect()
    assert ids_by_document(actual) == sort_rows(
        (key, library_ids(dict(edge_case_rows())[key]) + [2]) for key in (20, 23, 101)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_with_too_few_documents_to_train_dictionary(
    spark, tokenization, tmp_path, rows
):
    write_token_store(documents(spark, rows), f"{tmp_path}/store", tokenization)
    assert ids_by_document(read_token_store(spark, f"{tmp_path}/store").collect()) == [
        (1, [2])
    ] * len(rows)


def test_rejects_existing_directory_and_shard_from_another_store(
    spark, store, tokenization, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(store), tokenization)
    write_token_store(
        documents(spark, [(1, "alone")]), f"{tmp_path}/store", tokenization
    )
    next((tmp_path / "store/shards").glob("*.bin")).write_bytes(
        next((store / "shards").glob("*.bin")).read_bytes()
    )
    with pytest.raises(PythonException, match="dictionary"):
        read_token_store(spark, f"{tmp_path}/store").collect()


def test_retried_write_task_does_not_affect_output(
    spark, tokenization, library_ids, tmp_path
):
    class FlakyTokenization(Tokenization):
        def on_workers(self, spark):
            get_encoder = tokenization.on_workers(spark)

            def fail_first_attempt():
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("lost")
                return get_encoder()

            return fail_first_attempt

    rows = [(i, f"text {i}") for i in range(30)]
    write_token_store(
        documents(spark, rows),
        f"{tmp_path}/store",
        FlakyTokenization(tokenization.definition, 2),
    )
    actual = read_token_store(spark, f"{tmp_path}/store").collect()
    assert ids_by_document(actual) == sort_rows(
        (doc_id, library_ids(text) + [2]) for doc_id, text in rows
    )


def test_sample_corpus_offsets_and_checksums(spark, data_dir, library_ids):
    docs = (
        pq.read_table(data_dir / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    arrays = [np.array(library_ids(text) + [2], "<u4") for text in docs["text"]]
    expected = zip(
        docs["doc_id"],
        accumulate(map(len, arrays), initial=0),
        map(len, arrays),
        map(zlib.crc32, arrays),
    )
    assert sort_rows(stored_tokens(spark, str(data_dir / "sf0.001"))) == sort_rows(
        expected
    )
