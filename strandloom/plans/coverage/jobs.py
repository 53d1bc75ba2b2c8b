"""Compute read depth across the genome and over exome capture targets."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions import named_columns
from strandloom.operators import coverage
from strandloom.operators.contigs import with_contigs
from strandloom.operators.intervals import (
    OVERLAP_END,
    OVERLAP_START,
    merge_intervals,
    overlap_join,
)
from strandloom.sources.bed import target_intervals
from strandloom.sources.gtf import parse_exons
from strandloom.sources.inputs import Inputs, Source
from strandloom.sources.schemas import LAYOUT

_TOTAL_BASES = "sum(end_pos - start_pos + 1)"


def target_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize capture targets per contig: target count, total and distinct bases, and fraction covered."""
    inputs = Inputs(spark, source)
    targets = target_intervals(inputs.targets)
    totals = targets.groupBy("contig").agg(
        *named_columns(target_count="count(*)", total_bases=_TOTAL_BASES)
    )
    merged_totals = (
        merge_intervals(targets, ["contig"])
        .groupBy("contig")
        .agg(*named_columns(distinct_bases=_TOTAL_BASES))
    )
    return with_contigs(
        totals.join(merged_totals, "contig"), inputs.contigs
    ).selectExpr(
        *totals.columns,
        "distinct_bases",
        "try_divide(distinct_bases, contig_length) AS contig_share",
    )


def intersect_targets_exons(spark: SparkSession, source: Source) -> DataFrame:
    """Intersect capture targets with annotated exons and return each overlap as a BED interval."""
    inputs = Inputs(spark, source)
    return overlap_join(
        target_intervals(inputs.targets), parse_exons(inputs.gtf_lines)
    ).selectExpr(
        "target_id",
        "file_name",
        "line_no",
        "contig",
        f"{OVERLAP_START} - 1 AS bed_start",
        f"{OVERLAP_END} AS bed_end",
        "gene_id",
    )


def depth_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute run-length encoded read depth across the genome.

    Counts only aligned bases from primary records with MAPQ >= 10, excluding duplicates and QC failures.
    """
    return coverage.equal_depth_runs(Inputs(spark, source).alignments_once(*LAYOUT))


def target_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report breadth and depth of coverage per capture target to identify failed targets."""
    inputs = Inputs(spark, source)
    return coverage.compute_target_depth(
        inputs.alignments_once(*LAYOUT), target_intervals(inputs.targets)
    )


def on_target_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Measure on-target reads and aligned bases per library."""
    inputs = Inputs(spark, source)
    return coverage.on_target_by_library(
        inputs.alignments_once(*LAYOUT, "lib"), target_intervals(inputs.targets)
    )
