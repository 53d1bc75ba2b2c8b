"""RNA alignment as a path search in each read's splice graph.

The graph's nodes are the candidate diagonals for the read's exons: those of its exact matches, and those transitively
reachable from them through known junctions. Any edge to a later diagonal is an intron, with a low penalty if it follows
a known junction. The first pass discovers novel junctions from reads with matches in two exons. The second pass also
uses these junctions, so that reads with only a short overhang into an exon are spliced too.
"""

from functools import reduce

from pyspark.sql import DataFrame

from strandloom.bounded import (
    broadcast_if_small,
    hint_shuffle_join,
    max_reused_broadcast_bytes,
)
from strandloom.counters import counted
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.cigar import operations
from strandloom.functions.extension import SpliceScores
from strandloom.operators.genome import with_genome_text
from strandloom.operators.genome_index import Genome
from strandloom.operators.intervals import overlap_join
from strandloom.operators.junctions import JUNCTION_KEY
from strandloom.operators.local_alignment import STRAND_BASES, AlignmentSearch
from strandloom.operators.matches import TRACK_KEY, chain_by_diagonal
from strandloom.storage import stage

# Minimum length of a poly(A) tail. A shorter trailing run of A, or leading run of T, is attributed to chance.
_MIN_TAIL = 8
_NODE = (*TRACK_KEY, "size", "diagonal")
_TRACK_WINDOW = f"PARTITION BY {', '.join(TRACK_KEY)}"


class SplicedSearch(AlignmentSearch):
    """A spliced alignment search that finds exact matches once and reuses them in passes with different junctions."""

    def __init__(
        self, reads: DataFrame, genome: Genome, scores: SpliceScores = SpliceScores()
    ):
        super().__init__(reads, genome, scores)
        self._anchors = stage(self.matches().select(*_NODE).distinct(), "anchors")

    def gates(self, junctions: DataFrame) -> DataFrame:
        """Return both splice sites of each junction, with the flanking bases ``before`` and ``behind`` the intron.

        The flank length is independent of the read length.
        """
        anchor_length = self.scores.min_anchor
        cost = f"{self.scores.known_intron} + bigint(is_new)"
        flanks = junctions.selectExpr(
            "contig",
            "start_pos AS intron_pos",
            "end_pos - start_pos + 1 AS skip",
            f"{cost} AS cost",
            f"explode(array(start_pos - {anchor_length}, end_pos + 1)) AS start_pos",
        )
        flank_seqs = with_genome_text(
            derive_columns(flanks, end_pos=f"start_pos + {anchor_length - 1}"),
            self.index.tiles,
        )
        junction_flanks = flank_seqs.groupBy(
            "contig", "intron_pos", "skip", "cost"
        ).agg(
            *named_columns(
                before="max(genome) FILTER (WHERE start_pos < intron_pos)",
                behind="max(genome) FILTER (WHERE start_pos > intron_pos)",
            )
        )
        splice_sites = derive_columns(
            junction_flanks.dropna(),
            start_pos="explode(array(intron_pos, intron_pos + skip))",
        )
        return broadcast_if_small(
            derive_columns(splice_sites, end_pos="start_pos"),
            max_reused_broadcast_bytes(),
        )

    def _crossings(self, nodes: DataFrame, splice_sites: DataFrame) -> DataFrame:
        """Find junctions with a splice site on a node, where the read matches each flank with at most one mismatch."""
        anchor_length = self.scores.min_anchor
        spans = derive_columns(
            nodes,
            start_pos=f"diagonal + {anchor_length}",
            end_pos=f"diagonal + size - {anchor_length}",
        )
        overlaps = overlap_join(
            hint_shuffle_join(spans.filter("start_pos <= end_pos")), splice_sites
        )
        candidates = derive_columns(overlaps, offset="other_start - diagonal")
        read_flanks_expr = f"substr(seq, IF(is_reverse, size - offset, offset) - {anchor_length - 1}, {2 * anchor_length})"
        with_read_flanks = derive_columns(
            derive_columns(self.with_seq(candidates), seq=read_flanks_expr),
            word=STRAND_BASES,
        )
        flanks_match = f"greatest(levenshtein(left(word, {anchor_length}), before), levenshtein(right(word, {anchor_length}), behind)) <= 1"
        edge_expr = "struct(offset, intron_pos - offset AS source, intron_pos - offset + skip AS target, cost)"
        return with_read_flanks.filter(flanks_match).selectExpr(
            *TRACK_KEY, "size", f"{edge_expr} AS crossing"
        )

    def _graph(self, anchors: DataFrame, junctions: DataFrame) -> DataFrame:
        """Return the splice graph's nodes, some with an incoming edge in ``crossing``.

        The search is breadth-first: each iteration extends the frontier by one exon.
        """
        splice_sites = self.gates(junctions)
        levels = []
        frontier = anchors
        endpoints_expr = "stack(2, crossing.source, NULL, crossing.target, crossing) AS (diagonal, crossing)"
        while True:
            endpoints, metrics = counted(
                self._crossings(frontier, splice_sites).selectExpr(
                    *TRACK_KEY, "size", endpoints_expr
                ),
                rows="count(*)",
            )
            visited = reduce(
                lambda acc, level: acc.unionByName(level, allowMissingColumns=True),
                levels,
                anchors,
            )
            levels.append(stage(endpoints, "crossings"))
            if not metrics.get["rows"]:
                return visited.unionByName(levels[-1], allowMissingColumns=True)
            reached = levels[-1].select(*_NODE).distinct()
            frontier = reached.join(
                self.join_side(visited.select(*_NODE)), list(_NODE), "left_anti"
            )

    def _loci(self, bands: DataFrame) -> DataFrame:
        """Group bands so that any two within ``max_introns`` share a ``locus``, and no locus spans twice that limit."""
        max_distance = self.scores.max_introns
        chains = derive_columns(
            chain_by_diagonal(bands, "chain", "low", max_distance),
            stretch=f"(low - chain) div {max_distance}",
        )
        with_last_bin = derive_columns(
            chains, last=f"greatest(max(stretch) OVER ({_TRACK_WINDOW}, chain) - 1, 0)"
        )
        binned = derive_columns(
            with_last_bin,
            stretch="explode(sequence(greatest(stretch - 1, 0), least(stretch, last)))",
        )
        return derive_columns(binned, locus=f"chain + stretch * {max_distance}").drop(
            "chain", "stretch", "last"
        )

    def _best_paths(self, anchors: DataFrame, junctions: DataFrame) -> DataFrame:
        """Return the alignment of each read that has a unique best path across all its graphs."""
        nodes = chain_by_diagonal(
            self.by_read(self._graph(anchors, junctions)),
            "low",
            "diagonal",
            2 * self.scores.max_gaps,
        )
        bands = nodes.groupBy(*TRACK_KEY, "size", "low").agg(
            *named_columns(
                high="max(diagonal)", crossings="sort_array(collect_set(crossing))"
            )
        )
        loci = self.with_texts(self._loci(bands)).groupBy(*TRACK_KEY, "size", "locus")
        sorted_bands_expr = (
            "sort_array(collect_list(struct(low, high, start_pos, genome, crossings)))"
        )
        searches = loci.agg(
            *named_columns(bands=sorted_bands_expr, floor=str(self.scores.min_score))
        )
        return self.best_places(self.solve(searches, slack=0)).filter("mapq > 0")

    def _mostly_aligned(self, alignments: DataFrame) -> DataFrame:
        tail_length = (
            "length(seq) - least(length(rtrim('A', seq)), length(ltrim('T', seq)))"
        )
        min_aligned_bases = f"{self.scores.min_aligned} * (length(seq) - IF({tail_length} >= {_MIN_TAIL}, {tail_length}, 0))"
        clip_limits = self.reads.selectExpr(
            "read_id", f"length(seq) - {min_aligned_bases} AS max_clipped"
        )
        return (
            alignments.join(self.join_side(clip_limits), "read_id")
            .filter("clipped <= max_clipped")
            .drop("max_clipped")
        )

    def with_new_junctions(self, known_junctions: DataFrame) -> DataFrame:
        """Run the first pass: return ``known_junctions`` plus all others on a read's best path, flagged ``is_new``."""
        known_junctions = derive_columns(
            known_junctions.select(*JUNCTION_KEY).distinct(), is_new="false"
        )
        split_reads = derive_columns(
            self._anchors, diagonals=f"count(*) OVER ({_TRACK_WINDOW})"
        ).filter("diagonals > 1")
        anchors = self._anchors.join(
            self.join_side(split_reads), "read_id", "left_semi"
        )
        paths = self._best_paths(stage(anchors, "split-reads"), known_junctions)
        spliced = self._mostly_aligned(paths.filter("contains(cigar, 'N')"))
        introns = spliced.selectExpr("contig", f"inline({operations('N')})")
        discovered_junctions = introns.selectExpr(
            "contig", "start_pos", "start_pos + size - 1 AS end_pos", "true AS is_new"
        )
        return (
            known_junctions.union(discovered_junctions)
            .groupBy(*JUNCTION_KEY)
            .agg(*named_columns(is_new="min(is_new)"))
        )

    def place(self, junctions: DataFrame) -> DataFrame:
        """Run the second pass: return all reads as ``align_locally`` does, with an N in ``cigar`` for every intron.

        A read stays unmapped if two alignments tie for best, or if too much of it would be clipped.
        """
        return self.placed_reads(
            self._mostly_aligned(self._best_paths(self._anchors, junctions))
        )
