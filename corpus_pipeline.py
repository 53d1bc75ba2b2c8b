"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input schema, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.llm.jaccard.classes import deduplicate_by_similarity
from strandloom.llm.pii.examples import generate_synthetic_examples
from strandloom.llm.pii.model import fit_span_model
from strandloom.llm.pii.spans import redact_personal_data
from strandloom.llm.quality import filter_by_quality
from strandloom.llm.queries import (
    build_packed_sequences,
    compute_piece_placements,
    table,
)
from strandloom.llm.substrings import deduplicate_passages
from strandloom.sinks.output import Output
from strandloom.storage import staged_result, staging_scope


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists, preserving its type."""
    dtype = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", F.length("text").cast(dtype)) if dtype else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds calibrated on the ``labels`` table.

    Null and empty texts are dropped. Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    return filter_by_quality(docs, table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Rows with a null id or
    no words are not clustered and are kept. Rows with the same id and text are deduplicated to one.
    """
    return deduplicate_by_similarity(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 20-word passage, dropping documents that lose all their words.

    Null, empty and short texts and rows with a null id pass through unchanged. Identical rows get the same result.
    """
    return _refresh_char_counts(deduplicate_passages(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials in each row with placeholders. Null texts remain null."""
    return _refresh_char_counts(
        redact_personal_data(docs, fit_span_model(generate_synthetic_examples(spark)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a 4096-token sequence.

    A null or empty text yields one piece containing only the end token. Rows with null or duplicate ids are packed
    normally.
    """
    return compute_piece_placements(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's result as Parquet for the next.

    Writes the cleaned ``documents``, the packed ``sequences`` with their ids and the piece ``placements`` to the new
    directory ``output``, and returns the placements. Without ``output``, the results last only until the
    application exits.
    """
    sink = Output.create(spark, output)
    docs = table(spark, sf_dir, "documents")
    *initial_stages, final_cleaning_stage, packing_stage = (
        stage for _, stage in STAGES
    )
    with staging_scope():
        for stage in initial_stages:
            docs = staged_result(stage)(spark, docs, sf_dir)
        docs = sink.table(final_cleaning_stage(spark, docs, sf_dir), "documents")
    with staging_scope():
        sink.table(build_packed_sequences(docs), "sequences")
        return sink.table(packing_stage(spark, docs, sf_dir), "placements")
