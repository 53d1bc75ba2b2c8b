"""Read depth, and coverage of capture targets and known sites."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.cigar import ALIGNED_OPS, total_length
from strandloom.operators.blocks import IS_USABLE, SEQ_FITS_CIGAR, aligned_blocks
from strandloom.operators.intervals import (
    OVERLAP_BASES,
    TILE_BITS,
    split_at_tile_boundaries,
    merge_across_tiles,
    merge_intervals,
    overlap_join,
)
from strandloom.operators.salting import SEEN_SALTS, join_salted, with_salt

# Sites are denser than other features, so their join uses narrower bins.
SITE_BIN_BITS = 8


def _depth_runs_by_tile(records: DataFrame, tile_bits: int) -> DataFrame:
    """Return runs of constant depth, split at tile boundaries.

    Each block contributes +1 at its start and -1 after its end. These deltas are summed per position before the
    shuffle, so the running sum over a tile has at most one row per position, regardless of depth.
    """
    deltas = (
        split_at_tile_boundaries(
            aligned_blocks(records.filter(IS_USABLE), []), tile_bits
        )
        .selectExpr(
            "contig", "tile", "stack(2, start_pos, 1L, end_pos + 1, -1L) AS (pos, step)"
        )
        .groupBy("contig", "tile", "pos")
        .agg(*named_columns(step="sum(step)"))
        .filter("step != 0")
    )
    tile_window = "OVER (PARTITION BY contig, tile ORDER BY pos)"
    return deltas.selectExpr(
        "contig",
        "tile",
        "pos AS start_pos",
        f"lead(pos) {tile_window} - 1 AS end_pos",
        f"sum(step) {tile_window} AS depth",
    ).filter("depth > 0")


def equal_depth_runs(records: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Return maximal runs of constant, non-zero depth, counting the aligned bases of usable records."""
    tile_runs = derive_columns(_depth_runs_by_tile(records, tile_bits), members="1L")
    return merge_across_tiles(tile_runs, ["contig", "depth"], 1, tile_bits).select(
        "contig", "start_pos", "end_pos", "depth"
    )


def compute_target_depth(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute depth statistics over all positions of each target.

    Targets are split at bin boundaries and the segments are deduplicated before the join with the depth runs. The
    number of distinct segments per bin is bounded, so heavily overlapping targets can't cause a join explosion.
    """
    segment_key = ["contig", "start_pos", "end_pos"]
    segments = with_salt(
        split_at_tile_boundaries(targets, SITE_BIN_BITS).drop("tile"), "target_id"
    )
    runs = _depth_runs_by_tile(records, TILE_BITS).drop("tile")
    depth_bounds = {"low": "min(depth)", "high": "max(depth)"}
    segment_stats = (
        overlap_join(
            segments.groupBy(*segment_key).agg(*named_columns(salts=SEEN_SALTS)),
            runs,
            bin_bits=SITE_BIN_BITS,
        )
        .groupBy(*segment_key, "salts")
        .agg(
            *named_columns(
                covered=f"sum({OVERLAP_BASES})",
                area=f"sum({OVERLAP_BASES} * depth)",
                **depth_bounds,
            )
        )
    )
    segment_length = "end_pos - start_pos + 1"
    aggregates = named_columns(
        target_bases=f"sum({segment_length})",
        covered_bases="coalesce(sum(covered), 0L)",
        mean_depth=f"coalesce(sum(area), 0L) / sum({segment_length})",
        min_depth=f"min(IF(covered = {segment_length}, low, 0L))",
        max_depth="coalesce(max(high), 0L)",
    )
    return (
        join_salted(segments, segment_stats, segment_key, "left")
        .groupBy("target_id")
        .agg(*aggregates)
    )


def on_target_by_library(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Count usable records and their aligned bases per library, both in total and on target.

    Records with the same position and CIGAR are collapsed before the join. Targets are merged to avoid double counting.
    """
    alignments = (
        records.filter(IS_USABLE)
        .groupBy("lib", "contig", "pos", "cigar")
        .agg(*named_columns(copies="count(*)"))
    )
    blocks = aligned_blocks(
        alignments, ["lib", "pos", "cigar", "copies"], keep_all=True
    )
    overlaps = overlap_join(
        blocks,
        merge_intervals(targets, ["contig"]),
        keep_left=True,
        right_is_smaller=True,
    )
    overlap_totals = overlaps.groupBy(*alignments.columns).agg(
        *named_columns(bases=f"sum({OVERLAP_BASES})")
    )
    libraries = overlap_totals.groupBy("lib").agg(
        *named_columns(
            records="sum(copies)",
            on_target_records="sum(IF(bases > 0, copies, 0L))",
            aligned_bases=f"sum(copies * {total_length(ALIGNED_OPS)})",
            on_target_bases="sum(copies * bases)",
        )
    )
    return derive_columns(
        libraries, on_target_share="try_divide(on_target_bases, aligned_bases)"
    )


def count_alleles(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the usable records that support each base or a deletion at each distinct site position."""
    positions = (
        sites.filter("pos IS NOT NULL")
        .selectExpr("contig", "pos AS start_pos", "pos AS end_pos")
        .distinct()
    )
    blocks = aligned_blocks(
        records.filter(f"{IS_USABLE} AND {SEQ_FITS_CIGAR}"),
        [],
        cut=["seq"],
        kinds=f"{ALIGNED_OPS}D",
    )
    pileup = overlap_join(
        blocks, positions, bin_bits=SITE_BIN_BITS, right_is_smaller=True
    ).selectExpr(
        "contig",
        "other_start AS pos",
        "substr(seq, other_start - start_pos + 1, 1) AS letter",
    )
    # Add a null row per site so that uncovered sites get zero counts. Deletions appear as empty strings.
    padded_pileup = pileup.union(positions.selectExpr("contig", "start_pos", "NULL"))
    base_counts = {
        f"{base.lower()}_count": f"count_if(letter IN ('{base}', '{base.lower()}'))"
        for base in "ACGT"
    }
    return padded_pileup.groupBy("contig", "pos").agg(
        *named_columns(
            **base_counts,
            other_count="count_if(NOT contains('ACGTacgt', letter))",
            deletion_count="count_if(letter = '')",
        )
    )
