"""Export published regions as BAM files for tools outside Spark."""

from pyspark.sql import DataFrame

from strandloom import storage
from strandloom.functions import derive_columns, named_columns
from strandloom.plans.region_files.run import (
    REGIONS,
    RegionFiles,
    small_file_read_settings,
)
from strandloom.session import run_concurrently
from strandloom.sinks.bam import split_for_bam, with_header_contigs, write_indexed_bam
from strandloom.sinks.ordered import PART_FILE_EXPR, part_sort_key
from strandloom.sinks.output import QUARANTINE, REPORT, Output

_REGION_FILE_NAME_EXPR = "format_string('region-%06d', region_id)"
REGION_ID_FROM_FILE_EXPR = "int(regexp_extract(file_name, '([0-9]+)'))"


def write_region_bams(files: RegionFiles, out: Output) -> DataFrame:
    """Write one indexed BAM per region and return its written (``records``) and quarantined (``left_out``) counts."""
    # Each file split is already sorted, so it can be written as one BAM part without a shuffle. Only records
    # with a null contig need reordering: they sort first in a region but must come last in a BAM file.
    split_key = f"int(contig IS NULL), {part_sort_key(PART_FILE_EXPR)}, _metadata.file_block_start"
    records = derive_columns(
        files.records(), piece=f"format_string('%d-%08d-%03d-%015d', {split_key})"
    ).drop("contig_idx")
    encodable, unencodable = split_for_bam(
        with_header_contigs(records, files.header), sound_only=False
    )
    written_files, quarantined_count = run_concurrently(
        out.spark,
        lambda: write_indexed_bam(
            encodable, files.header, out / REGIONS, _REGION_FILE_NAME_EXPR, "piece"
        ),
        lambda: out.set_aside(unencodable.drop("piece")),
    )
    out.report(left_out=quarantined_count)
    counts = written_files.selectExpr(
        f"{REGION_ID_FROM_FILE_EXPR} AS region_id", "records", "0L AS left_out"
    )
    quarantined = (
        out.spark.read.schema("region_id int")
        .parquet(out / QUARANTINE)
        .selectExpr("region_id", "0L", "1L")
    )
    return (
        counts.union(quarantined)
        .groupBy("region_id")
        .agg(*named_columns(records="sum(records)", left_out="sum(left_out)"))
    )


def write_bams_if_complete(files: RegionFiles) -> None:
    """Export a job's regions to its ``bam`` subdirectory if all of them have been published."""
    spark = files.out.spark
    if storage.exists(spark, files.out / REPORT):
        with small_file_read_settings(spark):
            storage.publish_once(
                spark,
                files.out / "bam",
                lambda path: write_region_bams(files, Output(spark, path)),
            )
