"""Plan region boundaries."""

from pyspark.sql import DataFrame, SparkSession

from strandloom import storage
from strandloom.functions import named_columns
from strandloom.functions.text import LINE_BYTES
from strandloom.operators import load
from strandloom.operators.regions import (
    DEFAULT_COVERAGE,
    EvenRegions,
    estimate_coverage,
    regions_from_bed,
    wanted_regions,
)
from strandloom.session import run_concurrently
from strandloom.sinks.output import Output
from strandloom.sinks.versions import load_latest, save_version
from strandloom.sources.bed import parse_bed
from strandloom.sources.inputs import Inputs, Source
from strandloom.sources.lines import text_size_bytes

REGION_TABLE = "region_table"


def save_regions(out: Output, table: DataFrame) -> tuple[DataFrame, int]:
    """Save ``table`` as the latest version of the region table, and return it with the region count."""
    saved, counters = save_version(
        table.coalesce(1), out / REGION_TABLE, regions="size(collect_set(region_id))"
    )
    return saved, counters["regions"]


def has_regions(out: Output) -> bool:
    """Return whether the output directory contains a saved region table."""
    return bool(storage.list_names(out.spark, out / REGION_TABLE))


def load_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest region table from a job's output directory."""
    return load_latest(spark, f"{folder}/{REGION_TABLE}")


def bed_region_table(inputs: Inputs) -> DataFrame:
    """Build the region table from the input BED file."""
    return regions_from_bed(
        parse_bed(inputs.region_bed_lines).filter("is_valid"), inputs.contigs
    )


def fastq_size_bytes(inputs: Inputs) -> int:
    """Return the uncompressed size of the FASTQ input in bytes."""
    if inputs.paths.fastq:
        return text_size_bytes(inputs.spark, inputs.paths.fastq)
    return inputs.fastq_lines.selectExpr(f"coalesce(sum({LINE_BYTES}), 0L)").first()[0]


def input_size_bytes(inputs: Inputs) -> int:
    """Return the input size in bytes: the on-disk size of alignment files, or else the SAM or FASTQ text size."""
    if inputs.paths.alignments:
        return sum(
            entry.size
            for entry in storage.list_files(inputs.spark, inputs.paths.alignments)
        )
    return (
        text_size_bytes(inputs.spark, inputs.paths.sam)
        if inputs.paths.sam
        else fastq_size_bytes(inputs)
    )


def genome_regions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    coverage: float = DEFAULT_COVERAGE,
) -> DataFrame:
    """Split the genome into regions of similar length and save the region table. Higher coverage gives more regions."""
    return save_regions(
        Output.open(spark, output),
        EvenRegions(Inputs(spark, source).contigs, coverage).table,
    )[0]


def bed_regions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Create one region per BED line, so that no gene is split across regions, and save the region table."""
    return save_regions(
        Output.open(spark, output), bed_region_table(Inputs(spark, source))
    )[0]


def dry_run_plan(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    coverage: float = DEFAULT_COVERAGE,
) -> DataFrame:
    """Measure the FASTQ input size and plan the regions without processing any reads.

    Returns one row for the coverage estimated from the input size and one for the given ``coverage``.
    Only the region table for the given coverage is saved.
    """
    inputs = Inputs(spark, source)
    out = Output.open(spark, output)
    contigs = inputs.contigs

    def plan_from_input_size() -> tuple[int, int]:
        size = fastq_size_bytes(inputs)
        return (
            size,
            EvenRegions(contigs, estimate_coverage(size))
            .table.select("region_id")
            .distinct()
            .count(),
        )

    (input_bytes, estimated_region_count), (_, given_region_count) = run_concurrently(
        spark,
        plan_from_input_size,
        lambda: save_regions(out, EvenRegions(contigs, coverage).table),
    )
    plans = (
        ("estimated", estimate_coverage(input_bytes), estimated_region_count),
        ("given", coverage, given_region_count),
    )
    values = ", ".join(
        f"'{name}', {depth}D, {wanted_regions(depth)}, {region_count}"
        for name, depth, region_count in plans
    )
    return (
        contigs.agg(*named_columns(genome_length="coalesce(sum(contig_length), 0L)"))
        .selectExpr(
            "genome_length",
            f"stack(2, {values}) AS (coverage_source, coverage, wanted_regions, actual_regions)",
        )
        .selectExpr(
            "coverage_source",
            f"{input_bytes}L AS input_bytes",
            "coverage",
            "wanted_regions",
            "genome_length",
            "greatest(genome_length div wanted_regions, 1L) AS region_length",
            "actual_regions",
        )
    )


def approx_balanced_regions(
    spark: SparkSession, source: Source, *, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Compute boundaries that approximately balance regions by record count instead of length."""
    inputs = Inputs(spark, source)
    return load.compute_balanced_boundaries(
        inputs.alignments, inputs.contigs, wanted_regions(coverage)
    )


def approx_pileup_hotspots(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find start positions that account for at least ``share`` of all placed records and would skew any region."""
    return load.find_hot_positions(Inputs(spark, source).alignments, share)
