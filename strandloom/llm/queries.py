"""Run each corpus operator with production settings on a directory of tables, returning digests of large outputs."""

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from strandloom.llm.jaccard.classes import find_similarity_components
from strandloom.llm.jaccard.shingles import Similarity
from strandloom.llm.lexical_search import search
from strandloom.llm.merkle import verify_documents, write_manifest
from strandloom.llm.mixing import WORD_COUNT, Mixture, assign_copy_counts
from strandloom.llm.neighbours import nearest_neighbours
from strandloom.llm.packing import split_into_pieces, pack_sequences, place_pieces
from strandloom.llm.piece_codec import encode_documents
from strandloom.llm.pieces import PieceVocabulary
from strandloom.llm.pii.examples import generate_synthetic_examples
from strandloom.llm.pii.model import fit_span_model
from strandloom.llm.pii.patterns import BASE_KINDS
from strandloom.llm.pii.spans import find_personal_data
from strandloom.llm.quality import judge_quality
from strandloom.llm.sharding import assign_shards
from strandloom.llm.substrings import remove_repeats
from strandloom.llm.token_counts import count_tokens
from strandloom.llm.token_store import read_token_store, write_token_store
from strandloom.llm.tokenizing import Tokenization
from strandloom.storage import scratch_path, stage

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"give the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored_tokens(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    output_path = output_path or scratch_path(spark, "token-store")
    tokenization = Tokenization.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=2
    )
    write_token_store(table(spark, tables_dir, "documents"), output_path, tokenization)
    return read_token_store(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _load_packing_tokenization(tokenizer_dir: str | None) -> Tokenization:
    return Tokenization.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=1
    )


def build_packed_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the training sequences described by ``compute_piece_placements``, including their token ids."""
    return pack_sequences(docs, _load_packing_tokenization(tokenizer_dir))


def compute_piece_placements(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence and position in it, with a checksum of its token ids."""
    pieces = split_into_pieces(docs, _load_packing_tokenization(tokenizer_dir))
    return place_pieces(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 4096-token sequences, aiming to minimise the number of sequences."""
    return compute_piece_placements(
        table(spark, tables_dir, "documents"), tokenizer_dir
    )


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages, and hash the remaining words joined by single spaces."""
    normalised_text = (
        r"trim(regexp_replace(coalesce(text, ''), r'\s(?:\s+|(?<! ))', ' '))"
    )
    deduplicated = remove_repeats(
        table(spark, tables_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalised_text}, 256) AS kept_sha256"
    )


def unigram_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, using the SentencePiece model's pieces and scores as a unigram model."""
    vocabulary = PieceVocabulary.from_file(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return count_tokens(table(spark, tables_dir, "documents"), vocabulary)


def mixed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign the documents to eight shards with balanced row counts, stratified by source."""
    digests = table(spark, tables_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(digests, shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, queries=vectors.filter("vec_id % 20 = 0"), k=20)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and hash each document's strict PII matches, and list all spans, including those added by the model."""

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    detections = find_personal_data(
        table(spark, tables_dir, "documents"),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> NOT span.added) AS strict"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(strict, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans('strict')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's text metrics and apply quality rules calibrated per language on the labels."""
    return judge_quality(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def piece_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the SentencePiece model, then hash the token ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_documents(
        table(spark, tables_dir, "documents"), model_path, decode_again=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return find_similarity_components(
        table(spark, tables_dir, "documents"),
        Similarity(words=3, at_least=Fraction(9, 10)),
    )


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return search(
        table(spark, tables_dir, "documents"),
        table(spark, tables_dir, "benchmark"),
        k=20,
    )


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources with weights 5, 2 and 1 in turn, and return the number of words sampled from each document."""
    word_counts = stage(
        table(spark, tables_dir, "documents").selectExpr(
            "doc_id", "source", f"{WORD_COUNT} AS words"
        ),
        "words",
    )
    sampled = assign_copy_counts(
        word_counts, Mixture(weights=(5, 2, 1), share=1.0, max_copies=3), size="words"
    )
    return sampled.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "source"
    )


def audit_copy(
    docs: DataFrame, copied_docs: DataFrame, output_path: str | None = None
) -> DataFrame:
    """Write a manifest for ``docs`` and verify every row of ``copied_docs`` against it."""
    return verify_documents(
        copied_docs,
        write_manifest(
            docs, output_path or scratch_path(docs.sparkSession, "manifest")
        ),
    )
