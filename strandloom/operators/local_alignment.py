"""Local alignment: align any segment of a read, with any number of gaps, and clip the rest.

A read's exact matches on nearby diagonals are chained into bands, and each band is extended by dynamic programming.
Sequences are fetched only for bands, and a band's matches give an upper bound on its score. Each read's top bands are
extended first, and the rest are pruned unless they can come close to that score. Pruning loses no relevant alignment.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.bases import reverse_complement
from strandloom.functions.extension import (
    ALIGNMENT_FIELDS,
    SEARCH_COLUMNS,
    Scores,
    extend,
)
from strandloom.operators.genome import with_genome_text
from strandloom.operators.genome_index import Genome
from strandloom.operators.matches import TRACK_KEY, MatchSearch, chain_by_diagonal
from strandloom.session import get_shuffle_partitions
from strandloom.storage import stage

MAX_MAPQ = 60
# Longer chains, such as those in satellite repeats, are split into several bands with overlapping margins.
MAX_BAND_DIAGONALS = 1024
# The columns that describe a read's placement.
PLACEMENT_COLUMNS = (
    "contig",
    "pos",
    "end_pos",
    "is_reverse",
    "cigar",
    "score",
    "mismatches",
    "clipped",
)
STRAND_BASES = f"IF(is_reverse, {reverse_complement()}, seq)"

# A score margin of this many matching bases over every other locus gives the maximum mapping quality.
_CONFIDENT_MARGIN_BASES = 10


class AlignmentSearch(MatchSearch):
    """Extends diagonal bands into alignments using ``scores`` and selects one placement per read."""

    def __init__(self, reads: DataFrame, genome: Genome, scores: Scores):
        super().__init__(reads, genome, scores.min_match)
        self.scores = scores
        self.sure_lead = _CONFIDENT_MARGIN_BASES * scores.match

    def with_texts(self, bands: DataFrame) -> DataFrame:
        """Add the ``genome`` window, at ``start_pos``, that a read of ``size`` can span on diagonals ``low`` to ``high``."""
        padding = self.scores.max_gaps
        windows = derive_columns(
            bands, start_pos=f"low - {padding}", end_pos=f"high + size - 1 + {padding}"
        )
        if self.index.broadcasts_tiles:
            return with_genome_text(self.by_read(windows), self.index.tiles)
        return with_genome_text(windows, self.index.tiles, self.by_read)

    def solve(self, searches: DataFrame, slack: int, spread: bool = False) -> DataFrame:
        """Run ``extend`` on rows with ``TRACK_KEY``, ``size``, ``floor`` and ``bands``, and return the alignments.

        Each alignment gets a tie-breaking hash, ``draw``. It depends only on the read's sequence and the placement, so
        reads are distributed across the copies of a repeat while duplicates map together. Set ``spread`` to repartition
        across all tasks when searches are few but wide, or when there are many per read.
        """
        with_sequences = self.with_seq(searches)
        inputs = with_sequences.selectExpr(
            *TRACK_KEY,
            "size",
            "xxhash64(seq) AS draw",
            f"{STRAND_BASES} AS bases",
            "bands",
            "floor",
        )
        schema = f"{inputs.drop(*SEARCH_COLUMNS).schema.toNullable().toDDL()}, {ALIGNMENT_FIELDS}"
        if spread:
            inputs = inputs.repartition(
                get_shuffle_partitions(inputs.sparkSession),
                *TRACK_KEY,
                inputs["bands.low"],
            )
        alignments = inputs.mapInArrow(
            partial(extend, scores=self.scores, slack=slack), schema
        )
        return derive_columns(
            alignments, draw="xxhash64(draw, contig, pos, is_reverse, cigar)"
        )

    def solve_bands(
        self, bands: DataFrame, slack: int, spread: bool = False
    ) -> DataFrame:
        """Run ``solve`` with one search per band and stage the result."""
        searches = derive_columns(
            self.with_texts(bands), bands="array(struct(low, high, start_pos, genome))"
        )
        return stage(self.solve(searches, slack, spread), "alignments")

    def best_places(
        self, candidates: DataFrame, total: str = "score", rank: str = "0"
    ) -> DataFrame:
        """Select each read's top alignment by ``total``, then ``rank``; derive ``mapq`` from its margin over other loci."""
        best = f"max(struct(total, {rank} AS rank, -clipped, draw, {', '.join(PLACEMENT_COLUMNS)})) OVER (PARTITION BY read_id)"
        is_other_locus = (
            "contig != best.contig OR pos > best.end_pos OR end_pos < best.pos"
        )
        margin = f"best.total - max(total) FILTER (WHERE {is_other_locus})"
        grouped = derive_columns(
            derive_columns(candidates, total=total), best=best
        ).groupBy("read_id", "best")
        with_mapq = grouped.agg(
            *named_columns(
                mapq=f"int(least(ceil({MAX_MAPQ} * ({margin}) / {self.sure_lead}), {MAX_MAPQ}))"
            )
        )
        return with_mapq.select(
            "read_id", *(f"best.{column}" for column in PLACEMENT_COLUMNS), "mapq"
        )

    def placed_reads(self, placements: DataFrame) -> DataFrame:
        """Left-join all reads to ``placements``, leaving nulls for unmapped reads.

        The join key is the read pair, so mates are co-located and can be compared without another shuffle.
        """
        columns = [name for name in placements.columns if name != "read_id"]
        keyed = self.with_read_key(placements).selectExpr(
            "file_name AS place_file", "read_no AS place_no", *columns
        )
        is_same_read = F.expr(
            "file_name = place_file AND read_no div 2 = place_no div 2 AND read_no - place_no = 0"
        )
        return self.reads.join(self.join_side(keyed), is_same_read, "left").drop(
            "place_file", "place_no"
        )

    def bands(self) -> DataFrame:
        """Chain exact matches into bands with a score upper bound, ``ceiling``; flag each read's best as ``leading``."""
        diagonals = (
            self.matches()
            .groupBy(*TRACK_KEY, "size", "diagonal")
            .agg(*named_columns(covered="sum(length)"))
        )
        chains = chain_by_diagonal(
            diagonals, "chain", "diagonal", 2 * self.scores.max_gaps
        )
        with_coverage = derive_columns(
            chains,
            covered=f"sum(covered) OVER (PARTITION BY {', '.join(TRACK_KEY)}, chain)",
        )
        segments = derive_columns(
            with_coverage, piece=f"diagonal - (diagonal - chain) % {MAX_BAND_DIAGONALS}"
        )
        bands = segments.groupBy(*TRACK_KEY, "size", "covered", "piece")
        return bands.agg(
            *named_columns(low="min(diagonal)", high="max(diagonal)")
        ).selectExpr(
            *TRACK_KEY,
            "size",
            "low",
            "high",
            f"{self.scores.ceiling('size', 'covered')} AS ceiling",
            "covered = max(covered) OVER (PARTITION BY read_id) AS leading",
        )

    def anchored(self, pair_bonus: int | None = None) -> DataFrame:
        """Return the alignments anchored on exact matches that can affect a read's placement or mapping quality.

        With a ``pair_bonus``, a lower-scoring alignment can still be selected thanks to the bonus and any score its
        mate gains by aligning nearby.
        """
        scores = self.scores
        bands = stage(self.bands(), "bands")
        slack = self.sure_lead if pair_bonus is None else 1 << 40
        top_alignments = self.solve_bands(
            derive_columns(bands.filter("leading"), floor=str(scores.min_score)), slack
        )
        max_gain = f"greatest({scores.ceiling('max(size)', str(scores.min_match - 1))} - max(score), 0)"
        thresholds = top_alignments.groupBy("read_id").agg(
            *named_columns(needed=f"max(score) - {self.sure_lead}", lack=max_gain)
        )
        if pair_bonus is not None:
            over_pair = "(lack) OVER (PARTITION BY read_id div 2 ORDER BY read_id)"
            thresholds = derive_columns(
                thresholds,
                needed=f"needed - {pair_bonus} - coalesce(lead{over_pair}, lag{over_pair})",
            )
        remaining = bands.filter("NOT leading").join(
            self.join_side(thresholds), "read_id", "left"
        )
        candidates = derive_columns(
            remaining, floor=f"greatest(needed, {scores.min_score})"
        ).filter("ceiling >= floor")
        return top_alignments.union(self.solve_bands(candidates, slack, spread=True))


def align_locally(
    reads: DataFrame, genome: Genome, scores: Scores = Scores()
) -> DataFrame:
    """Upper-case ``seq`` and add the ``PLACEMENT_COLUMNS`` and ``mapq`` of each read's best alignment, or nulls.

    The result scores at least as high as any alignment with ``min_match`` consecutive matches and at most ``max_gaps``
    gap bases. Ties between loci are broken by hash and get a mapping quality of 0. ``reads`` is scanned many times.
    """
    search = AlignmentSearch(reads, genome, scores)
    return search.placed_reads(search.best_places(search.anchored()))
