"""Compute the genomic ranges covered by alignments and intersect them with targets and known sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns
from strandloom.functions.cigar import END_POS, IS_PLACED
from strandloom.operators.intervals import (
    OVERLAP_END,
    OVERLAP_START,
    merge_intervals,
    overlap_join,
)

# A record is merged into a range if it starts at most this many bases after the range's end.
RANGE_REACH = 51
# Known sites up to this many bases before a range's start are included.
SITE_PADDING = 301


def covered(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the ranges covered by placed records, grouped by ``within`` and contig, with a ``records`` count."""
    intervals = derive_columns(
        records.filter(IS_PLACED), start_pos="pos", end_pos=END_POS
    )
    return merge_intervals(
        intervals, [*within, "contig"], RANGE_REACH
    ).withColumnRenamed("members", "records")


def merge_covered(ranges: DataFrame) -> DataFrame:
    """Merge ``covered`` results computed on separate subsets of the input."""
    return merge_intervals(
        ranges, ["contig"], RANGE_REACH, weight="records"
    ).withColumnRenamed("members", "records")


def padded(
    ranges: DataFrame, padding: int = SITE_PADDING, keep_last_base: bool = False
) -> DataFrame:
    """Pad the start of each range and merge per region, returning BED intervals with a ``ranges`` count.

    As in all the job's BED exports, a range's last base is excluded unless ``keep_last_base`` is set.
    """
    return merge_intervals(
        ranges, ["region_id", "contig"], reach=max(padding - 1, 0)
    ).selectExpr(
        "region_id",
        "contig",
        f"greatest(start_pos - {padding}, 1L) - 1 AS bed_start",
        f"end_pos - {0 if keep_last_base else 1} AS bed_end",
        "members AS ranges",
    )


def covered_targets(
    ranges: DataFrame, targets: DataFrame, keep_last_base: bool = False
) -> DataFrame:
    """Return the intersection of each overlapping range and target as a BED interval."""
    if not keep_last_base:
        ranges = derive_columns(
            ranges.filter("start_pos < end_pos"), end_pos="end_pos - 1"
        )
    return overlap_join(ranges, targets).selectExpr(
        "region_id",
        "target_id",
        f"{OVERLAP_START} - 1 AS bed_start",
        "contig",
        f"{OVERLAP_END} AS bed_end",
    )


def sites_within(sites: DataFrame, bed: DataFrame) -> DataFrame:
    """Return one row per site and region whose BED intervals contain the site's ``pos``."""
    points = derive_columns(
        sites.filter("pos IS NOT NULL"), start_pos="pos", end_pos="pos"
    )
    intervals = bed.filter("bed_start < bed_end").selectExpr(
        "region_id", "contig", "bed_start + 1 AS start_pos", "bed_end AS end_pos"
    )
    return overlap_join(points, intervals).select("region_id", *sites.columns)
