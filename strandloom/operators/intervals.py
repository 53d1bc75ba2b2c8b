"""Join and merge genomic intervals. Intervals are closed, from ``start_pos`` to ``end_pos``, and non-empty.

Work is partitioned by fixed-size genomic bins, never by contig or region alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.bounded import broadcast_if_small
from strandloom.functions import derive_columns, named_columns

BIN_BITS = 10
TILE_BITS = 20


def stretches(bits: int, start: str = "start_pos", end: str = "end_pos") -> str:
    """Return SQL that explodes an interval into the indices of its ``2 ** bits``-wide bins, or null for null bounds."""
    return f"explode_outer(sequence(shiftright({start}, {bits}), shiftright({end}, {bits})))"


def split_at_tile_boundaries(intervals: DataFrame, bits: int) -> DataFrame:
    """Split intervals so that each segment lies within one ``tile`` of ``2 ** bits`` positions."""
    return derive_columns(
        derive_columns(intervals, tile=stretches(bits)),
        start_pos=f"greatest(start_pos, shiftleft(tile, {bits}))",
        end_pos=f"least(end_pos, shiftleft(tile + 1, {bits}) - 1)",
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = ("contig",),
    keep_left: bool = False,
    bin_bits: int = BIN_BITS,
    right_is_smaller: bool = False,
) -> DataFrame:
    """Return one row per pair of overlapping intervals, with the right bounds as ``other_start`` and ``other_end``.

    Both sides are binned and equi-joined, so either may be large, and Spark can split a hot bin like any other
    skewed key. To avoid duplicates, a pair is emitted only in the bin where its overlap starts. With ``keep_left``,
    a left row with null bounds, or with no match in its first bin, yields one row whose right columns are null.
    With ``right_is_smaller``, the right side is computed eagerly and broadcast if it is small enough.
    """
    join_keys = [*on, "bin"]
    right_keys = {key: f"other_{key}" for key in join_keys}
    left = derive_columns(left, bin=stretches(bin_bits))
    right = derive_columns(right, bin=stretches(bin_bits))
    right = right.withColumnsRenamed(
        {**right_keys, "start_pos": "other_start", "end_pos": "other_end"}
    )
    if right_is_smaller:
        right = broadcast_if_small(right)
    starts_in_bin = f"shiftright(greatest(start_pos, other_start), {bin_bits}) = bin"
    same_bin = " AND ".join(f"{key} = {right_keys[key]}" for key in join_keys)
    condition = F.expr(
        f"{same_bin} AND start_pos <= other_end AND other_start <= end_pos AND {starts_in_bin}"
    )
    if keep_left:
        joined = left.join(right, condition, "left").filter(
            f"bin IS NULL OR {starts_in_bin}"
        )
    else:
        joined = left.join(right, condition)
    return joined.drop("bin", *right_keys.values())


# Expressions over the output of ``overlap_join``.
OVERLAP_START = "greatest(start_pos, other_start)"
OVERLAP_END = "least(end_pos, other_end)"
OVERLAP_BASES = f"IF(other_start IS NULL, 0L, {OVERLAP_END} - {OVERLAP_START} + 1)"

_MERGE_AGGREGATES = {
    "start_pos": "min(start_pos)",
    "end_pos": "max(end_pos)",
    "members": "sum(members)",
}


def _sweep_merge(intervals: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """Merge intervals per ``keys`` in a single pass ordered by start. Each group must be of bounded size."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY start_pos ROWS BETWEEN UNBOUNDED PRECEDING AND"
    with_max_end = derive_columns(
        intervals, end_so_far=f"max(end_pos) OVER ({window} 1 PRECEDING)"
    )
    merged_start = f"max(IF(start_pos <= end_so_far + {reach}, NULL, start_pos)) OVER ({window} CURRENT ROW)"
    return (
        derive_columns(with_max_end, opener=merged_start)
        .groupBy(*keys, "opener")
        .agg(*named_columns(**_MERGE_AGGREGATES))
        .drop("opener")
    )


def merge_across_tiles(
    intervals: DataFrame, keys: Sequence[str], reach: int, tile_bits: int
) -> DataFrame:
    """Merge intervals at ``tile`` boundaries with those of other tiles; interior intervals are already final.

    Each tile has at most two boundary intervals, so the only multi-row group stays small.
    """
    is_interior = f"shiftright(start_pos - 1, {tile_bits}) = tile AND shiftright(end_pos + {reach}, {tile_bits}) = tile"
    return _sweep_merge(
        derive_columns(intervals, lane=f"IF({is_interior}, start_pos, NULL)"),
        [*keys, "lane"],
        reach,
    ).drop("lane")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    reach: int = 0,
    weight: str = "1L",
    tile_bits: int = TILE_BITS,
) -> DataFrame:
    """Per ``keys``, merge intervals that start at most ``reach`` positions after the running maximum end.

    Returns the keys, ``start_pos``, ``end_pos`` and ``members``, the total ``weight`` of the merged intervals.
    Intervals that start within ``reach`` of each other always merge, so they are pre-aggregated before the
    shuffle. This bounds a tile's row count by its width, regardless of coverage depth.
    """
    tiled = intervals.selectExpr(
        *keys,
        "start_pos",
        "end_pos",
        f"{weight} AS weight",
        f"{stretches(tile_bits, end=f'end_pos + {reach}')} AS tile",
    )
    starts_in_tile = f"shiftright(start_pos, {tile_bits}) = tile"
    cells = derive_columns(
        tiled,
        cell=f"IF({starts_in_tile}, start_pos - pmod(start_pos, {reach + 1}), NULL)",
        members=f"IF({starts_in_tile}, weight, 0L)",
    )
    preaggregated = cells.groupBy(*keys, "tile", "cell").agg(
        *named_columns(**_MERGE_AGGREGATES)
    )
    return merge_across_tiles(
        _sweep_merge(preaggregated, [*keys, "tile"], reach), keys, reach, tile_bits
    )


def gaps_between(
    intervals: DataFrame, keys: Sequence[str], tile_bits: int = TILE_BITS
) -> DataFrame:
    """Per ``keys``, return the uncovered ranges that have an interval on both sides."""
    partition_keys = ", ".join(keys)
    tile_window = f"OVER (PARTITION BY {partition_keys}, shiftright(start_pos, {tile_bits}) ORDER BY start_pos)"
    merged = merge_intervals(intervals, keys, reach=1, tile_bits=tile_bits)
    with_neighbours = derive_columns(
        merged,
        previous=f"lag(start_pos) {tile_window}",
        following=f"lead(start_pos) {tile_window}",
    )
    # Put the first and last intervals of all tiles in one window partition to find successors across tiles.
    interior_key = "IF(previous IS NULL OR following IS NULL, NULL, start_pos)"
    next_start = f"coalesce(following, lead(start_pos) OVER (PARTITION BY {partition_keys}, {interior_key} ORDER BY start_pos))"
    return (
        derive_columns(with_neighbours, following=next_start)
        .filter("following IS NOT NULL")
        .selectExpr(*keys, "end_pos + 1 AS start_pos", "following - 1 AS end_pos")
    )
