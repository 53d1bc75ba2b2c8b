"""Downstream jobs that merge, export and query the output of the region pipeline."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strandloom import storage
from strandloom.functions import derive_columns
from strandloom.operators.contigs import COORDINATE_ORDER
from strandloom.plans.region_files.bams import (
    REGION_ID_FROM_FILE_EXPR,
    write_region_bams,
)
from strandloom.plans.region_files.jobs import write_aligned_regions
from strandloom.plans.region_files.run import (
    REGIONS,
    RegionFiles,
    small_file_read_settings,
)
from strandloom.sinks.ordered import write_numbered
from strandloom.sinks.output import HEADER, Output
from strandloom.sources.bam_index import fetch_overlapping
from strandloom.sources.bed import target_intervals
from strandloom.sources.inputs import Inputs, Source
from strandloom.sources.schemas import SAM_FIELDS


@contextmanager
def open_region_files(inputs: Inputs, folder: str | None) -> Iterator[RegionFiles]:
    """Yield the completed region output in ``folder``, or run the region job on the input alignments if none is given."""
    files = (
        RegionFiles.finished(inputs.spark, folder)
        if folder
        else write_aligned_regions(inputs)
    )
    with small_file_read_settings(inputs.spark):
        yield files


def merge_region_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    region_files: str | None = None,
) -> DataFrame:
    """Merge region outputs into one deduplicated, coordinate-sorted dataset.

    Keeps the copy from a record's home region, falling back to the lowest region ID. ``region_files`` is the
    output directory of a region job. If omitted, that job is run first.
    """
    out = Output.create(spark, output)
    with open_region_files(Inputs(spark, source), region_files) as files:
        key = files.key
        # Window partitions stay small because a record appears in at most four regions.
        record_window = f"PARTITION BY {', '.join(key)}"
        ranked = derive_columns(
            files.records(),
            choice=f"row_number() OVER ({record_window} ORDER BY is_home DESC, region_id)",
            copies=f"int(count(*) OVER ({record_window}))",
        )
        merged = write_numbered(
            ranked.filter("choice = 1").drop("choice"),
            out / "records",
            [*COORDINATE_ORDER, *key],
        )
    out.note(HEADER, files.header.text)
    return merged.select(
        *key, "sort_no", "region_id", "copies", "flag", "contig", "pos", "cigar", "qual"
    )


def region_bam_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    region_files: str | None = None,
) -> DataFrame:
    """Export each region as a sorted, indexed BAM file, and return its ``records`` and ``left_out`` counts.

    Only records that BAM cannot encode are excluded; they go to ``quarantine``. ``region_files`` is the output
    directory of a region job. If omitted, that job is run first.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    with open_region_files(inputs, region_files) as files:
        return write_region_bams(files, out)


def bam_index_fetch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    region_bams: str | None = None,
) -> DataFrame:
    """Fetch the records that overlap each target from the region BAM files, using their indexes to avoid a full scan.

    Results are written to ``fetched``. ``region_bams`` is the output directory of ``region_bam_files``. If omitted,
    the BAM files are first exported to ``output``.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    if region_bams is None:
        with open_region_files(inputs, None) as files:
            write_region_bams(files, out)
    listing = storage.list_files(spark, f"{region_bams or out.path}/{REGIONS}")
    bam_files = [entry for entry in listing if entry.name.endswith(".bam")]
    fetched = fetch_overlapping(bam_files, target_intervals(inputs.targets))
    records = fetched.selectExpr(
        "target_id",
        f"{REGION_ID_FROM_FILE_EXPR} AS region_id",
        *SAM_FIELDS,
        "read_group",
        "tags",
    )
    return out.table(records, "fetched").select(
        "target_id", "region_id", "read_name", "flag", "contig", "pos", "cigar"
    )
