"""Read alignment as a chain of joins.

By the pigeonhole principle, a placement of cost ``c`` matches at least one of a read's ``c + 1`` parts exactly, so an
equi-join of the parts with the genome finds it. Each part is looked up by its rarest seed. Join fan-out from repeats
is reduced without losing candidates: identical reads are deduplicated, loci with identical sequence are collapsed into
one candidate with a count, and repetitive reads are searched whole, then in halves, and only then in shorter parts.
"""

from functools import reduce

from pyspark.sql import DataFrame

from strandloom.bounded import broadcast_if_small
from strandloom.counters import counted
from strandloom.functions import derive_columns, derive_columns_once, named_columns
from strandloom.functions.fitting import UNGAPPED, Scoring, best_fit, fit_to_cigar
from strandloom.operators.genome import with_genome_text
from strandloom.operators.genome_index import Genome
from strandloom.operators.salting import join_salted
from strandloom.operators.seeds import STRAND_KEY, SeedSearch
from strandloom.storage import stage, staged_result

# Seeds with up to this many genome hits are treated as equally rare.
_RARITY_THRESHOLD = 8
# Cost limits tried first for repetitive reads, i.e. reads with a part that has no rare seed.
_INITIAL_COST_LIMITS = (0, 1)
# Reads with up to this many parts share the lookup of a common frequent seed; longer reads are queried individually.
_MAX_SHARED_PARTS = 8
# The query ID, the read length, and the bounds of the part that the reference sequence must match exactly.
_QUERY_COLUMNS = ("asker", "size", "part_start", "part_size")
_SHIFTS = ("fit.shift", "fit.last_shift")


def _parts(search: SeedSearch, seeds: DataFrame, max_cost: str) -> DataFrame:
    """Split every strand into ``max_cost + 1`` parts, each with the ``offset`` and ``hits`` of its rarest ``seed``."""
    part_index = f"(offset div {search.spacing}) * ({max_cost} + 1) div (size div {search.spacing})"
    extent_aggs = {
        "part_start": "min(offset)",
        "part_size": f"count(*) * {search.spacing}",
    }
    seeds_by_part = seeds.groupBy(*STRAND_KEY, "size", *named_columns(part=part_index))
    rarest_seeds = seeds_by_part.agg(
        *named_columns(rarest="min(struct(hits, offset, seed))", **extent_aggs)
    )
    return rarest_seeds.selectExpr(
        *STRAND_KEY,
        "size",
        "part",
        f"{max_cost} >= {_MAX_SHARED_PARTS} AS is_long",
        *extent_aggs,
        "rarest.*",
    )


def candidates(
    search: SeedSearch, parts: DataFrame, hits: DataFrame, margin: int
) -> DataFrame:
    """Join each strand to every ``genome`` sequence matching one of its parts, with that sequence's ``copies`` and ``place``.

    Hits of a read's rare seeds, and all hits of a long read, are deduplicated by locus before any reference sequence
    is fetched. This avoids shuffling the sequence once per part and keeps the work for a long read linear.
    """
    queries = derive_columns(
        derive_columns(
            parts, is_alone=f"is_long OR coalesce(hits, 0) <= {_RARITY_THRESHOLD}"
        ),
        asker=f"IF(is_alone, xxhash64({', '.join(STRAND_KEY)}), xxhash64(seed, offset))",
        **{
            column: f"IF(is_alone, 0, {column})"
            for column in ("part_start", "part_size")
        },
    )
    per_read, shared = (
        queries.filter(predicate).select(*_QUERY_COLUMNS, "seed", "offset")
        for predicate in ("is_alone", "NOT is_alone")
    )
    windows = search.at_hits(per_read.union(shared.distinct()), hits).selectExpr(
        *_QUERY_COLUMNS,
        "contig",
        f"seed_pos - offset - {margin} AS start_pos",
        f"seed_pos - offset + size - 1 + {margin} AS end_pos",
    )
    ref_sequences = (
        with_genome_text(windows.distinct(), search.index.tiles)
        .groupBy(*_QUERY_COLUMNS, "genome")
        .agg(*named_columns(copies="count(*)", place="min(struct(contig, start_pos))"))
    )
    ref_sequences = derive_columns(
        ref_sequences,
        part_hash=f"xxhash64(substr(genome, {margin} + part_start + 1, part_size))",
    )
    strands = (
        queries.select(*STRAND_KEY, *_QUERY_COLUMNS)
        .distinct()
        .join(search.strands, list(STRAND_KEY))
    )
    strands = derive_columns(
        strands, part_hash="xxhash64(substr(bases, part_start + 1, part_size))"
    )
    return strands.join(ref_sequences, [*_QUERY_COLUMNS, "part_hash"]).select(
        *STRAND_KEY, "salts", "bases", "genome", "copies", "place"
    )


def _best(pairs: DataFrame, scoring: Scoring, max_cost: str) -> DataFrame:
    """Return each sequence's best alignment within ``max_cost``, if any; ``is_sole`` marks it as unique."""
    scored = derive_columns_once(
        pairs.withColumn("found", best_fit("bases", "genome", scoring)), fit="found"
    )
    alignments = derive_columns(scored, size="length(bases)").filter(
        f"fit.cost <= {max_cost}"
    )
    first_locus, last_locus = map(
        "struct(place.contig, place.start_pos + {} AS pos, is_reverse)".format, _SHIFTS
    )
    alignment_fields = f"""{fit_to_cigar("fit", "bases")} AS cigar,
        int(fit.cost - IF(fit.gap = 0, 0, {scoring.gap_cost})) AS mismatches, salts"""
    # Among the best alignments, the first and last loci are equal only if the placement is unique.
    bounds = named_columns(
        low=f"min(struct(fit.cost, fit.gap_size, {first_locus} AS place, fit.head, -fit.gap, {alignment_fields}))",
        high=f"max(struct(-fit.cost, -fit.gap_size, {last_locus} AS place, copies))",
    )
    is_unique = "low.place = high.place AND high.copies = 1 AS is_sole"
    return (
        alignments.groupBy("seq_key")
        .agg(*bounds)
        .selectExpr(
            "seq_key",
            "low.salts",
            "low.place.*",
            "low.cigar",
            "low.mismatches",
            is_unique,
        )
    )


@staged_result
def _placements(reads: DataFrame, genome: Genome, scoring: Scoring) -> DataFrame:
    search = SeedSearch(reads, genome, scoring.bases_per_cost, scoring.min_length)
    seeds = search.seeds()
    hits = search.hits(seeds)
    frequent_seeds = broadcast_if_small(
        hits.groupBy("seed")
        .agg(*named_columns(hits="count(*)"))
        .filter(f"hits > {_RARITY_THRESHOLD}")
    )
    seeds = seeds.join(frequent_seeds, "seed", "left")
    allowed_cost = scoring.allowed_cost("size")

    def find_best_alignments(max_cost: str, parts: DataFrame) -> DataFrame:
        return _best(
            candidates(search, parts, hits, scoring.max_gap), scoring, max_cost
        )

    # The initial passes are worthwhile only if repeats would produce more candidates than all rare seeds can.
    parts, observation = counted(
        _parts(search, seeds, allowed_cost),
        crowded=f"coalesce(sum(hits), 0) > {_RARITY_THRESHOLD} * count(*)",
    )
    parts, resolved = stage(parts, "parts"), []
    for cost_limit in _INITIAL_COST_LIMITS if observation.get["crowded"] else ():
        max_cost = f"least({cost_limit}, {allowed_cost})"
        repeat_read_seeds = seeds.join(
            parts.filter(f"hits > {_RARITY_THRESHOLD}"), "seq_key", "left_semi"
        )
        resolved.append(
            stage(
                find_best_alignments(
                    max_cost,
                    stage(_parts(search, repeat_read_seeds, max_cost), "long-parts"),
                ),
                "settled",
            )
        )
        parts = parts.join(resolved[-1], "seq_key", "left_anti")
    return (
        reduce(DataFrame.union, resolved, find_best_alignments(allowed_cost, parts))
        .filter("is_sole")
        .drop("is_sole")
    )


def place_reads(
    reads: DataFrame, genome: Genome, scoring: Scoring = UNGAPPED
) -> DataFrame:
    """Upper-case ``seq`` and add ``contig``, ``pos``, ``is_reverse``, ``cigar`` and ``mismatches`` (null if unmapped).

    A read is mapped if all its best alignments under ``scoring`` start at the same position on the same strand. The
    search is exhaustive for reads of any length. ``reads`` is scanned twice.
    """
    return join_salted(
        SeedSearch.keyed(reads),
        _placements(reads, genome, scoring),
        ["seq_key"],
        "left",
    )
