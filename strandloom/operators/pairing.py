"""Paired-end read alignment.

The insert size distribution is estimated from pairs whose mates both map uniquely. A proper pair (inward-facing mates
within the maximum insert size) gets a score bonus, which places a repetitive read near its mate. Reads too divergent
to have an anchor go through mate rescue: a base-level search near each mate alignment that could affect the result.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.extension import Scores
from strandloom.operators.genome_index import Genome
from strandloom.operators.local_alignment import (
    MAX_BAND_DIAGONALS,
    PLACEMENT_COLUMNS,
    AlignmentSearch,
)
from strandloom.options import option

# Insert sizes are truncated to this many significant bits, so exact quartiles need only a small histogram.
_INSERT_SIZE_BITS = 11
_INSERT_SIZE = "greatest(forward.end_pos, reverse.end_pos) - forward.pos + 1"
_PLACEMENT_STRUCT = f"struct(read_id, draw, {', '.join(PLACEMENT_COLUMNS)})"


@dataclass(frozen=True)
class PairingOptions:
    """Options for identifying and scoring proper pairs."""

    pair_bonus: int = option("what a proper pair earns on top of its mates' scores", 17)
    insert_spread: float = option(
        "the limit on fragments, in interquartile ranges above the third quartile", 3.0
    )
    min_pairs: int = option(
        "the uniquely placed pairs that are needed to learn that limit", 20
    )
    default_insert: int = option("the limit if there are fewer", 1000)

    def __post_init__(self) -> None:
        if (
            min(self.pair_bonus, self.insert_spread) < 0
            or min(self.min_pairs, self.default_insert) < 1
        ):
            raise ValueError(
                "bonus and spread can't be negative, and min_pairs and default_insert must be at least 1"
            )


class InsertSizeStats(NamedTuple):
    """Insert size statistics estimated from uniquely mapped ``pairs``."""

    pairs: int
    quartiles: list[float] | None
    max_insert: int


def estimate_insert_sizes(
    placements: DataFrame, pairing: PairingOptions
) -> InsertSizeStats:
    """Estimate insert sizes from all uniquely mapped, inward-facing pairs in the output of ``best_places``."""
    strand_filters = {"forward": "NOT is_reverse", "reverse": "is_reverse"}
    mate_aggs = {
        name: f"max(struct(contig, pos, end_pos)) FILTER (WHERE {predicate})"
        for name, predicate in strand_filters.items()
    }
    pairs = (
        placements.filter("mapq > 0")
        .groupBy(*named_columns(pair="read_id div 2"))
        .agg(*named_columns(**mate_aggs))
    )
    insert_sizes = derive_columns(
        pairs.filter("forward.contig = reverse.contig AND forward.pos <= reverse.pos"),
        size=_INSERT_SIZE,
    )
    quantized_size = f"size - size % shiftleft(1L, greatest(int(log2(size)) + 1 - {_INSERT_SIZE_BITS}, 0))"
    count, quartiles = insert_sizes.selectExpr(
        "count(*)", f"percentile({quantized_size}, array(0.25, 0.5, 0.75))"
    ).first()
    if count < pairing.min_pairs:
        return InsertSizeStats(count, quartiles, pairing.default_insert)
    return InsertSizeStats(
        count,
        quartiles,
        round(quartiles[2] + pairing.insert_spread * (quartiles[2] - quartiles[0])),
    )


def _find_proper_pairs(
    search: AlignmentSearch, alignments: DataFrame, max_insert: int, bonus: int
) -> DataFrame:
    """Return the ``forward`` and ``reverse`` alignments and the ``total`` score of every proper pair.

    The join key includes a position bin of width ``max_insert`` to avoid a cross product of multi-mapping mates.
    """
    forward_alignments = alignments.filter("NOT is_reverse").selectExpr(
        "read_id ^ 1 AS read_id",
        "contig",
        f"explode(array(pos div {max_insert}, pos div {max_insert} + 1)) AS bin",
        f"{_PLACEMENT_STRUCT} AS forward",
    )
    reverse_alignments = alignments.filter("is_reverse").selectExpr(
        "read_id",
        "contig",
        f"pos div {max_insert} AS bin",
        f"{_PLACEMENT_STRUCT} AS reverse",
    )
    pairs = forward_alignments.join(
        search.join_side(reverse_alignments), ["read_id", "contig", "bin"]
    )
    proper_pairs = pairs.filter(
        f"forward.pos <= reverse.pos AND {_INSERT_SIZE} <= {max_insert}"
    )
    return proper_pairs.selectExpr(
        "read_id",
        "forward",
        "reverse",
        f"forward.score + reverse.score + {bonus} AS total",
    )


def _with_unpaired_total(alignments: DataFrame) -> DataFrame:
    """Add ``total``: the alignment's score plus its mate's best score, which is 0 for an unmapped mate."""
    mate1_best, mate2_best = (
        f"max(IF(read_id % 2 = {mate}, score, 0)) OVER (PARTITION BY read_id div 2)"
        for mate in (0, 1)
    )
    return derive_columns(
        alignments, total=f"score + IF(read_id % 2 = 0, {mate2_best}, {mate1_best})"
    )


def _rescue_bands(
    search: AlignmentSearch, anchored: DataFrame, max_insert: int, bonus: int
) -> DataFrame:
    """Return the diagonal bands in which a read would form a proper pair with one of its mate's alignments.

    An alignment missed by anchoring has no long exact match, which gives an upper bound on its score. A band is needed
    only if that bound could bring the pair close to its current best total, so most pairs need none.
    """
    scores = search.scores
    paired_totals = _find_proper_pairs(search, anchored, max_insert, bonus).select(
        "read_id", "total"
    )
    totals = _with_unpaired_total(anchored).unionByName(
        paired_totals, allowMissingColumns=True
    )
    total_threshold = (
        f"max(total) OVER (PARTITION BY read_id div 2) - {search.sure_lead}"
    )
    with_min_score = derive_columns(
        totals,
        floor=f"greatest({total_threshold} - score - {bonus} + 1, {scores.min_score})",
    )
    mates = derive_columns(
        with_min_score.filter("score IS NOT NULL").drop("size"), read_id="read_id ^ 1"
    )
    with_read_length = mates.join(
        search.join_side(search.reads.selectExpr("read_id", "length(seq) AS size")),
        "read_id",
    )
    windows = with_read_length.filter(
        f"{scores.ceiling('size', str(scores.min_match - 1))} >= floor"
    ).selectExpr(
        "read_id",
        "NOT is_reverse AS is_reverse",
        "contig",
        "size",
        "floor",
        f"IF(is_reverse, end_pos - {max_insert} + 1, pos) - size + 1 AS first",
        f"IF(is_reverse, pos, pos + {max_insert} - 1) AS last",
    )
    bands = derive_columns(
        windows.filter("first <= last"),
        low=f"explode(sequence(first, last, {MAX_BAND_DIAGONALS}))",
    )
    return derive_columns(
        bands, high=f"least(low + {MAX_BAND_DIAGONALS - 1}, last)"
    ).drop("first", "last")


def align_read_pairs(
    reads: DataFrame,
    genome: Genome,
    scores: Scores = Scores(),
    pairing: PairingOptions = PairingOptions(),
) -> tuple[DataFrame, InsertSizeStats]:
    """Align reads like ``align_locally``, choosing the two placements that maximize each pair's total score.

    A read's mapping quality is derived from the margin over the best total that would place it elsewhere.
    """
    search = AlignmentSearch(reads, genome, scores)
    bonus = pairing.pair_bonus
    anchored = search.anchored(bonus)
    insert_stats = estimate_insert_sizes(search.best_places(anchored), pairing)
    rescue_bands = _rescue_bands(search, anchored, insert_stats.max_insert, bonus)
    alignments = anchored.union(
        search.solve_bands(rescue_bands, bonus + search.sure_lead, spread=True)
    )

    # Both mates must rank proper pairs identically so that they select the same one.
    rank = "struct(1 AS kind, -forward.clipped - reverse.clipped AS fit, xxhash64(forward.draw, reverse.draw) AS draw)"
    paired = _find_proper_pairs(
        search, alignments, insert_stats.max_insert, bonus
    ).selectExpr("inline(array(forward, reverse))", "total", f"{rank} AS rank")
    unpaired = derive_columns(
        _with_unpaired_total(alignments),
        rank="struct(0 AS kind, 0L AS fit, 0L AS draw)",
    ).select(*paired.columns)
    return (
        search.placed_reads(
            search.best_places(paired.union(unpaired), "total", "rank")
        ),
        insert_stats,
    )
