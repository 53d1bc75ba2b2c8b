"""Read genome annotation files: sequence dictionary, BED and GTF."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.counters import counted
from strandloom.functions.text import interval_text
from strandloom.operators.contigs import with_contig_idx
from strandloom.sinks.output import Output
from strandloom.sources.bed import parse_bed
from strandloom.sources.dictionary import parse_dictionary
from strandloom.sources.gtf import parse_features
from strandloom.sources.inputs import Inputs, Source


def read_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the sequence dictionary into the ordered contig lookup table used by all jobs."""
    return parse_dictionary(Inputs(spark, source).dictionary_lines)


def read_bed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the region BED file, adding each interval's 1-based notation and a flag for whether its contig is known.

    Intervals go to ``intervals``; comments and malformed lines go to ``skipped``.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    parsed, counters = counted(
        parse_bed(inputs.region_bed_lines),
        intervals="count_if(is_valid)",
        skipped_lines="count_if(NOT is_valid)",
    )
    intervals, _ = out.sift(parsed, "intervals", "is_valid", rejects="skipped")
    out.report(**counters.get)
    return with_contig_idx(intervals, inputs.contigs).selectExpr(
        "line_no",
        "contig",
        "bed_start",
        "bed_end",
        "contig_idx IS NOT NULL AS is_known",
        f"{interval_text('contig', 'bed_start + 1', 'bed_end')} AS interval_text",
    )


def read_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse GTF into typed ``features`` with gene and transcript IDs; malformed lines go to ``quarantine``."""
    out = Output.create(spark, output)
    parsed, counters = counted(
        parse_features(Inputs(spark, source).gtf_lines),
        features="count_if(is_valid)",
        malformed="count_if(NOT is_valid)",
    )
    features, _ = out.sift(parsed, "features", "is_valid")
    out.report(**counters.get)
    return features.drop("is_valid", "line_text")
