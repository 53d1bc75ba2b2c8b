"""Tests comparing BPE encoding with SentencePiece, and Viterbi token counts with a unigram tokenizer."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from strandloom.llm.piece_codec import PieceCodec, decode_documents, encode_documents
from strandloom.llm.pieces import SPACE_MARK, PieceVocabulary
from strandloom.llm.queries import (
    PIECE_MODEL,
    piece_round_trip,
    resolve_tokenizer_path,
    unigram_token_counts,
)
from strandloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import sort_rows, documents, edge_case_rows

TEXTS = st.lists(st.text() | st.text(" \n▁ataehn=.-é漢"), max_size=8)
FAST_SETTINGS = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary.from_file(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec(vocabulary) -> PieceCodec:
    return PieceCodec(vocabulary)


def unigram_counts(vocabulary: PieceVocabulary, texts) -> list[int]:
    """Count the tokens in each unsplit text using the `tokenizers` Unigram model with the same vocabulary."""
    fallbacks = [
        (piece, 0.0) for piece in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    model = Unigram(
        [*fallbacks, *vocabulary.scores.items()], unk_id=0, byte_fallback=True
    )
    normalized_texts = (
        " " * vocabulary.adds_space + text.replace(SPACE_MARK, " ") if text else ""
        for text in texts
    )
    return [len(model.tokenize(text)) for text in normalized_texts]


@FAST_SETTINGS
@given(TEXTS)
def test_encoding_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


@FAST_SETTINGS
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=8
        ),
        max_size=5,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_encodes_long_words_requiring_many_merges(codec, library):
    texts = [
        " " * 100_001,
        "a" * 100_001,
        "".join(Random(3).choices("theanrs", k=100_000)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_round_trip_of_edge_case_rows(spark, library):
    encoded_df = encode_documents(
        documents(spark, edge_case_rows()), resolve_tokenizer_path(PIECE_MODEL)
    )
    expected = [
        (doc_id, library.encode(text or "")) for doc_id, text in edge_case_rows()
    ]
    assert sort_rows(encoded_df) == sort_rows(expected)
    with_nulls_df = encoded_df.union(
        spark.createDataFrame([(1, None), (2, [None])], encoded_df.schema)
    )
    texts = [(doc_id, library.decode(ids)) for doc_id, ids in expected]
    assert sort_rows(
        decode_documents(with_nulls_df, resolve_tokenizer_path(PIECE_MODEL))
    ) == sort_rows([*texts, (1, ""), (2, "")])


@pytest.mark.parametrize("seed", range(10))
def test_token_counts_match_unigram_tie_breaking(seed):
    rng = Random(seed)
    pieces = sorted(
        {"".join(rng.choices("ab é", k=rng.randint(1, 4))) for _ in range(40)}
    )
    # Scores proportional to length make most segmentations tie.
    scores = {piece: -float(len(piece) + (rng.random() < 0.2)) for piece in pieces}
    vocabulary = PieceVocabulary(
        dict(zip(pieces, range(len(pieces)))), scores, [], [], adds_space=False
    )
    texts = ["".join(rng.choices("aabb é漢", k=rng.randint(0, 40))) for _ in range(200)]
    assert TokenCounter(vocabulary)(pa.array(texts)).tolist() == unigram_counts(
        vocabulary, texts
    )


def test_token_counts_for_edge_case_rows(spark, vocabulary):
    # Break up literals such as "<unk>", which the reference model would treat as fallback tokens.
    rows = [
        (doc_id, text and text.replace("<", "< ")) for doc_id, text in edge_case_rows()
    ]
    doc_ids, texts = zip(*rows)
    assert sort_rows(count_tokens(documents(spark, rows), vocabulary)) == sort_rows(
        zip(doc_ids, unigram_counts(vocabulary, texts))
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
    assert (
        encode_documents(
            documents(spark, []), resolve_tokenizer_path(PIECE_MODEL)
        ).collect()
        == []
    )


def test_sample_corpus_digests_and_token_counts_match_reference(
    spark, data_dir, library, vocabulary
):
    def compute_digests(ids: list[int]) -> tuple:
        return len(ids), *(
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )

    tables_dir = data_dir / "sf0.001"
    docs = pq.read_table(tables_dir / "documents.parquet").to_pydict()
    expected = [
        (doc_id, *compute_digests(ids))
        for doc_id, ids in zip(docs["doc_id"], library.encode(docs["text"]))
    ]
    assert sort_rows(piece_round_trip(spark, str(tables_dir))) == sort_rows(expected)
    counts = unigram_counts(vocabulary, docs["text"])
    assert sort_rows(unigram_token_counts(spark, str(tables_dir))) == sort_rows(
        zip(docs["doc_id"], counts)
    )
