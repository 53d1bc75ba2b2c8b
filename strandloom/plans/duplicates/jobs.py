"""Detect duplicates across the entire input, regardless of region."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.quality import read_score
from strandloom.operators import duplicates
from strandloom.operators.optical import MAX_PIXEL_DISTANCE, optical_clusters
from strandloom.sinks.ordered import write_tab_separated
from strandloom.sinks.output import Output
from strandloom.sources.inputs import Inputs, Source


def mark_duplicates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Group reads by library, unclipped start, strand and mate position, and flag all but the best as duplicates.

    Existing duplicate flags are reset and no rows are dropped. All records are written to ``records``.
    """
    out = Output.create(spark, output)
    written = out.table(
        duplicates.flag_duplicates(Inputs(spark, source).alignments), "records"
    )
    return written.select("rec_id", read_score().alias("score"), "is_duplicate", "flag")


def mark_duplicate_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate fragments by the unclipped ends of both mates, so mates always get the same duplicate status."""
    return duplicates.judge_pairs(Inputs(spark, source).alignments)


def duplicate_metrics(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute duplication metrics per library and write them to ``metrics`` as TSV."""
    out = Output.create(spark, output)
    metrics = out.table(
        duplicates.library_metrics(Inputs(spark, source).alignments_once()), "table"
    )
    write_tab_separated(metrics, out / "metrics", ["lib"], ".txt", titles=True)
    return metrics


def library_size_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct molecules per library and the yield at twice the sequencing depth."""
    return duplicates.estimate_library_sizes(Inputs(spark, source).alignments_once())


def optical_duplicate_clusters(
    spark: SparkSession, source: Source, *, distance: int = MAX_PIXEL_DISTANCE
) -> DataFrame:
    """Cluster the duplicate pairs that lie within ``distance`` pixels of each other on the flow cell."""
    return optical_clusters(Inputs(spark, source).alignments_once(), distance)
