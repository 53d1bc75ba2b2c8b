"""Low-cost estimates of the load on each region, using sketches that are built per task and merged by Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.bounded import broadcast_lookup_table
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.cigar import UNCLIPPED_FIVE_PRIME_POS, IS_PLACED
from strandloom.functions.flags import (
    IS_PRIMARY,
    IS_REVERSE,
    MATE_UNMAPPED,
    PAIRED,
    PROPER_PAIR,
    UNMAPPED,
    has,
    has_none,
)
from strandloom.operators.contigs import with_contig_idx

# A quantile's rank error is at most the row count divided by the accuracy.
CUT_ACCURACY = 20_000
INSERT_SIZE_ACCURACY = 4_000
# A single task merges all sketches, so cap their number regardless of input size.
MAX_SKETCHES = 4_000
# 2 ** 13 registers give distinct counts with a standard error near 1%.
DISTINCT_SKETCH_BITS = 13


def compute_balanced_boundaries(
    records: DataFrame, contigs: DataFrame, num_regions: int
) -> DataFrame:
    """Return ``cut_no``, ``contig`` and ``pos`` of the boundaries that split the mapped records into balanced regions."""
    coordinates = with_contig_idx(records.filter(IS_PLACED), contigs).selectExpr(
        "shiftleft(bigint(contig_idx), 32) + pos AS coordinate"
    )
    probabilities = ", ".join(f"{i / num_regions}D" for i in range(num_regions))
    quantiles = f"percentile_approx(coordinate, array({probabilities}), {CUT_ACCURACY})"
    boundaries = coordinates.coalesce(MAX_SKETCHES).agg(*named_columns(cuts=quantiles))
    return (
        boundaries.selectExpr("posexplode(cuts) AS (cut_no, coordinate)")
        .filter("cut_no > 0")
        .selectExpr(
            "cut_no",
            "int(shiftright(coordinate, 32)) AS contig_idx",
            f"coordinate % {2**32} AS pos",
        )
        .join(contigs, "contig_idx")
        .select("cut_no", "contig", "pos")
    )


def insert_size_quantiles(records: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate ``insert_size`` percentiles per library, using the leftmost mate of each proper pair."""
    is_proper_pair = f"{has(PAIRED | PROPER_PAIR)} AND {has_none(UNMAPPED | MATE_UNMAPPED)} AND {IS_PRIMARY} AND tlen > 0"
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        records.filter(is_proper_pair)
        .coalesce(MAX_SKETCHES)
        .groupBy("lib")
        .agg(
            *named_columns(
                records="count(*)",
                sizes=f"percentile_approx(tlen, array({probabilities}), {INSERT_SIZE_ACCURACY})",
            )
        )
        .selectExpr("lib", "records", "posexplode(sizes) AS (place, insert_size)")
        .selectExpr(
            "lib",
            f"array({', '.join(map(str, percentiles))})[place] AS pct",
            "records",
            "insert_size",
        )
    )


def find_hot_positions(records: DataFrame, min_fraction: float) -> DataFrame:
    """Return the start positions that account for at least ``min_fraction`` of the mapped records, with exact counts.

    A frequent-items sketch yields at most ``2 / min_fraction`` candidates with no false negatives; a second pass
    counts only those. The billions of other positions are never shuffled.
    """
    starts = records.filter(IS_PLACED).select("contig", "pos")
    items = starts.selectExpr("concat(pos, ' ', contig) AS start")
    sketch = items.coalesce(MAX_SKETCHES).freqItems(["start"], min_fraction / 2)
    candidates = sketch.selectExpr("explode(start_freqItems) AS start").selectExpr(
        "split(start, ' ', 2)[1] AS contig",
        "bigint(substring_index(start, ' ', 1)) AS pos",
        "true AS is_suspect",
    )
    counts = (
        starts.join(broadcast_lookup_table(candidates), ["contig", "pos"], "left")
        .groupBy(
            *named_columns(
                contig="IF(is_suspect, contig, NULL)", pos="IF(is_suspect, pos, NULL)"
            )
        )
        .agg(*named_columns(records="count(*)"))
    )
    return derive_columns(counts, total_records="sum(records) OVER ()").filter(
        f"contig IS NOT NULL AND records >= {min_fraction} * total_records"
    )


def region_complexity(routed_records: DataFrame) -> DataFrame:
    """Count mapped primary records per home region and estimate their distinct read names and start positions."""

    def approx_distinct(*columns: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(xxhash64({', '.join(columns)}), {DISTINCT_SKETCH_BITS}))"

    return (
        routed_records.filter(f"is_home AND {IS_PRIMARY} AND {IS_PLACED}")
        .groupBy("region_id")
        .agg(
            *named_columns(
                records="count(*)",
                fragments=approx_distinct("read_name"),
                start_points=approx_distinct(
                    "contig", UNCLIPPED_FIVE_PRIME_POS, IS_REVERSE
                ),
            )
        )
    )
