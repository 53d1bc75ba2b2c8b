"""Partition the genome into regions that are processed and output independently."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.bounded import coalesce_if_small, broadcast_lookup_table
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.text import ascii_upper
from strandloom.operators.intervals import stretches
from strandloom.operators.numbering import with_exclusive_prefix_sums

# Sizing: 86 GiB of reads corresponds to 50x coverage, with 25.2 regions per unit of coverage.
DEFAULT_COVERAGE = 50.0
GIB_AT_DEFAULT_COVERAGE = 86
REGIONS_PER_COVERAGE = 25.2
# Short contigs are packed into one region until their total length exceeds the region length divided by this value.
SHORT_PACK_PARTS = 5
# Number of bases by which a region from a BED file overlaps the previous one.
BED_OVERLAP = 100_000

_LOOKUP_BIN_BITS = 22


def estimate_coverage(input_bytes: int) -> float:
    """Estimate coverage from the size of the FASTQ text, with a minimum of 1."""
    return max(1.0, DEFAULT_COVERAGE * (input_bytes / 2**30) / GIB_AT_DEFAULT_COVERAGE)


def wanted_regions(coverage: float) -> int:
    """Return the target number of regions for the given coverage."""
    return max(1, int(coverage * REGIONS_PER_COVERAGE))


class Regions(ABC):
    """A set of regions: ``table`` lists their closed intervals, and ``locate`` maps positions to regions."""

    table: DataFrame

    @abstractmethod
    def locate(self, rows: DataFrame, contig: str, **positions: str) -> DataFrame:
        """Add one column per keyword with the region id of its position expression, or null if no region matches.

        ``contig`` is the name of the column that holds the positions' contig.
        """


class EvenRegions(Regions):
    """Regions of similar length: short contigs are packed together and long ones are split into equal pieces.

    Three numbers define a contig's pieces, so a position lookup is arithmetic on a table with one row per contig.
    """

    def __init__(self, contigs: DataFrame, coverage: float = DEFAULT_COVERAGE):
        self.layout = broadcast_lookup_table(
            _compute_region_layout(contigs, wanted_regions(coverage))
        )

    @cached_property
    def table(self) -> DataFrame:
        """One row per contig piece, with ``contig``, ``start_pos``, ``end_pos`` and ``region_id``."""
        return self.layout.selectExpr(
            "*", "explode(sequence(0, pieces - 1)) AS piece"
        ).selectExpr(
            "layout_contig AS contig",
            "piece * stride AS start_pos",
            "(piece + 1) * stride - 1 AS end_pos",
            "first_region + piece AS region_id",
        )

    def locate(self, rows: DataFrame, contig: str, **positions: str) -> DataFrame:
        region_id_exprs = {
            name: f"IF({pos} >= 0 AND {pos} < pieces * stride, int(first_region + ({pos}) div stride), NULL)"
            for name, pos in positions.items()
        }
        joined = rows.join(self.layout, F.expr(f"{contig} = layout_contig"), "left")
        return derive_columns(joined, **region_id_exprs).drop(*self.layout.columns)


def _pack_short_contigs(short_contigs: DataFrame, region_length: int) -> DataFrame:
    """Pack short contigs into regions, setting ``closes`` to 1 for the last contig of each region and 0 otherwise."""
    # Packing resets a running sum, which a window function can't do, so a fold collects the last contig of each region.
    closing_indices_expr = f"""aggregate(entries, struct(0L AS open_size, CAST(array() AS array<int>) AS closers),
        (pack, entry) -> IF(
            (pack.open_size + entry.contig_length) * {SHORT_PACK_PARTS} > {region_length},
            struct(0L AS open_size, array_append(pack.closers, entry.contig_idx) AS closers),
            struct(pack.open_size + entry.contig_length AS open_size, pack.closers AS closers)),
        pack -> IF(pack.open_size > 0, array_append(pack.closers, array_max(entries.contig_idx)), pack.closers))"""
    entries = short_contigs.coalesce(1).agg(
        *named_columns(
            entries="sort_array(collect_list(struct(contig_idx, contig_length)))"
        )
    )
    closing_contigs = entries.selectExpr(
        f"explode({closing_indices_expr}) AS contig_idx", "1 AS closes"
    )
    return short_contigs.join(closing_contigs, "contig_idx", "left").fillna(
        0, ["closes"]
    )


def _compute_region_layout(contigs: DataFrame, target_regions: int) -> DataFrame:
    """Compute each contig's ``first_region``, its number of ``pieces`` and the ``stride`` between pieces.

    Only the lengths of the short contigs are aggregated in a single task.
    """
    region_length = contigs.selectExpr(
        f"greatest(sum(contig_length) div {target_regions}, 1L)"
    ).first()[0]
    with_pieces = derive_columns(
        contigs,
        pieces=f"int(greatest((contig_length + {region_length - 1}) div {region_length}, 1))",
    )
    is_long = f"contig_length >= {region_length}"
    all_contigs = _pack_short_contigs(
        with_pieces.filter(f"NOT {is_long}"), region_length
    ).unionByName(derive_columns(with_pieces.filter(is_long), closes="pieces"))
    short_first_order = f"contig_idx + IF({is_long}, {1 << 31}L, 0L)"
    return with_exclusive_prefix_sums(
        coalesce_if_small(all_contigs), short_first_order, first_region="closes"
    ).selectExpr(
        "contig AS layout_contig",
        "int(first_region) AS first_region",
        "pieces",
        "contig_length div pieces + 2 AS stride",
    )


class ListedRegions(Regions):
    """Regions from an arbitrary table of intervals, which may overlap, be unsorted or leave gaps.

    A position is checked only against the lowest-numbered region of its contig that doesn't end before it. Each region
    is therefore trimmed to start after all lower-numbered ones end. The trimmed intervals are disjoint and are looked
    up with a binned range join.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        preceding_window = "PARTITION BY contig ORDER BY region_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        disjoint_intervals = table.selectExpr(
            "contig AS owned_contig",
            f"greatest(start_pos, max(end_pos) OVER ({preceding_window}) + 1) AS owned_start",
            "end_pos AS owned_end",
            "region_id AS owner",
        ).filter("owned_start <= owned_end")
        self._parts = broadcast_lookup_table(
            derive_columns(
                disjoint_intervals,
                owned_bin=stretches(_LOOKUP_BIN_BITS, "owned_start", "owned_end"),
            )
        )

    def locate(self, rows: DataFrame, contig: str, **positions: str) -> DataFrame:
        for name, pos in positions.items():
            join_condition = f"""{contig} = owned_contig AND shiftright({pos}, {_LOOKUP_BIN_BITS}) = owned_bin
                AND ({pos}) >= owned_start AND ({pos}) <= owned_end"""
            rows = rows.join(
                self._parts, F.expr(join_condition), "left"
            ).withColumnRenamed("owner", name)
            rows = rows.drop(*self._parts.columns)
        return rows


def regions_from_bed(bed: DataFrame, contigs: DataFrame) -> DataFrame:
    """Build one region per valid BED line on a known contig, from the previous line's end to its own end.

    Consecutive lines on the same contig form a run, which is extended to cover the whole contig.
    """
    lines = coalesce_if_small(
        bed.select(
            "line_no",
            "contig",
            "bed_end",
            *named_columns(run_name=ascii_upper("contig")),
        )
    )
    numbered = with_exclusive_prefix_sums(lines, "line_no", place="1").selectExpr(
        "place", "struct(*) AS line"
    )
    offsets = {"earlier": 1, "own": 0, "later": -1}
    grouped = derive_columns(numbered, step="explode(sequence(-1, 1))").groupBy(
        F.expr("place + step")
    )
    neighbours = grouped.agg(
        *named_columns(
            **{
                name: f"max(line) FILTER (WHERE step = {offset})"
                for name, offset in offsets.items()
            }
        )
    )
    matched_lines = neighbours.select("own.*", "earlier", "later").join(
        contigs, "contig"
    )
    return with_exclusive_prefix_sums(
        matched_lines, "line_no", region_id="1"
    ).selectExpr(
        "int(region_id) AS region_id",
        "line_no",
        "contig",
        f"IF(earlier.run_name = run_name, earlier.bed_end + 1 - {BED_OVERLAP}, 0L) AS start_pos",
        "IF(later.run_name = run_name, bed_end + 1, contig_length) AS end_pos",
    )
