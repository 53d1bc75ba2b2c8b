"""Run-level summaries and base quality recalibration."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.functions import derive_columns, flags, named_columns
from strandloom.functions.cigar import READ_LENGTH
from strandloom.functions.flags import IS_MAPPED, IS_PRIMARY, has
from strandloom.operators import load, qualities, recalibration
from strandloom.sinks.output import Output
from strandloom.sources.fastq import parse_valid_reads
from strandloom.sources.inputs import Inputs, Source
from strandloom.storage import stage

INSERT_SIZE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def flag_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count SAM flags and low mapping qualities per read group, as a QC check before processing a run."""
    is_primary_mapped = f"{IS_PRIMARY} AND {IS_MAPPED}"
    conditions = {
        "secondary": has(flags.SECONDARY),
        "supplementary": has(flags.SUPPLEMENTARY),
        "primaries": IS_PRIMARY,
        "mapped": is_primary_mapped,
        "failed_checks": f"{IS_PRIMARY} AND {has(flags.FAILED_CHECKS)}",
        "flagged_duplicates": f"{IS_PRIMARY} AND {has(flags.DUPLICATE)}",
        "proper_pairs": f"{is_primary_mapped} AND {has(flags.PAIRED | flags.PROPER_PAIR)}",
        "mate_unmapped": f"{is_primary_mapped} AND {has(flags.PAIRED | flags.MATE_UNMAPPED)}",
        "low_mapq": f"{is_primary_mapped} AND mapq < {flags.CONFIDENT_MAPQ}",
    }
    aggs = named_columns(
        records="count(*)",
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    )
    summary = (
        Inputs(spark, source)
        .alignments_once("read_group", "flag", "mapq")
        .groupBy("read_group")
        .agg(*aggs)
    )
    return derive_columns(summary, mapped_share="try_divide(mapped, primaries)")


def summarise_selections(inputs: Inputs, filters: Mapping[str, str]) -> DataFrame:
    """Return the ``query_bam_table`` summary for each filter, labelled by ``filter_name``."""
    keys = ("contig", "read_group", "flag")
    aggs = {
        "records": "count(*)",
        "bases": f"sum({READ_LENGTH})",
        "min_pos": "min(pos)",
        "max_pos": "max(pos)",
    }
    filtered_dfs = (
        inputs.alignments_once(*keys, "pos", "seq", where=condition).withColumn(
            "filter_name", F.lit(name)
        )
        for name, condition in filters.items()
    )
    return (
        reduce(DataFrame.union, filtered_dfs)
        .groupBy("filter_name", *keys)
        .agg(*named_columns(**aggs))
    )


def query_bam_table(
    spark: SparkSession, source: Source, *, where: str = "true"
) -> DataFrame:
    """Count the records and bases that match a SQL filter, by contig, read group and flag.

    BAM files are queried in place, in one pass. For indexed files, a filter on contig and position avoids a full scan.
    """
    return summarise_selections(Inputs(spark, source), {"": where}).drop("filter_name")


def quality_encoding_by_file(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each alignment file's quality encoding from its first read, and report how well the other reads match it."""
    return qualities.encoding_by_file(Inputs(spark, source).alignments)


def cycle_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile base qualities and uncalled bases of FASTQ reads by sequencing cycle, converting legacy encodings."""
    reads = parse_valid_reads(Inputs(spark, source).fastq).drop("read_name")
    return qualities.profile_cycles(stage(reads, "reads"))


def approx_insert_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate insert size quantiles of proper pairs for each library."""
    return load.insert_size_quantiles(
        Inputs(spark, source).alignments_once(), INSERT_SIZE_PERCENTS
    )


def recalibration_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute empirical base error rates by read group, reported quality and cycle, excluding known variant sites."""
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    counts = recalibration.count_errors(
        inputs.alignments_once(), inputs.genome, inputs.known_sites
    ).drop("held_out")
    return out.table(
        derive_columns(counts, empirical_score=recalibration.EMPIRICAL_SCORE), "table"
    )


def base_error_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit a model of base error probability on read group, reported quality and cycle, and save it as ``model``.

    Records at even positions form the training set. Returns the saved model's predictions for the held-out
    records alongside their observed mismatches, so that it can be evaluated on unseen data.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    counts = recalibration.count_errors(
        inputs.alignments, inputs.genome, inputs.known_sites, held_out="pos % 2 = 1"
    )
    counts = out.table(counts, "counts")
    model = out.table(
        recalibration.fit_error_model(counts.filter("NOT held_out")), "model"
    )
    return recalibration.predict_errors(
        counts.filter("held_out").drop("held_out"), model
    )


def recalibrate_base_qualities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Recalibrate base qualities to match empirical error rates, and write the result to ``records``.

    ``model`` is the directory of a saved error model. If omitted, a model is first fitted on all records.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    if model:
        error_model = spark.read.parquet(model)
    else:
        counts = recalibration.count_errors(
            inputs.alignments, inputs.genome, inputs.known_sites
        )
        error_model = out.table(recalibration.fit_error_model(counts), "model")
    recalibrated = out.table(
        recalibration.recalibrate(inputs.alignments, error_model), "records"
    )
    return recalibrated.select("rec_id", "read_group", "recalibrated", "qual")
