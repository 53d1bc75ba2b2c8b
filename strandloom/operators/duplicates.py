"""Detect duplicate reads and pairs that originate from the same molecule.

The best record of a duplicate set is selected with ``min``, which allows partial aggregation before the shuffle and
avoids buffering a whole set in a window. This matters at positions shared by millions of reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.cigar import UNCLIPPED_FIVE_PRIME_POS, IS_PLACED
from strandloom.functions.flags import (
    DUPLICATE,
    IS_MAPPED,
    IS_PRIMARY,
    IS_REVERSE,
    with_bit,
)
from strandloom.functions.quality import read_score
from strandloom.operators.mates import gather_mates
from strandloom.operators.salting import with_group_aggregates
from strandloom.storage import stage

IS_CANDIDATE = f"({IS_PRIMARY} AND {IS_PLACED})"
# Requires a ``wins`` column that is true for the best record of each duplicate set.
IS_DUPLICATE = f"(wins IS NOT TRUE AND {IS_CANDIDATE})"
SET_KEY = ("lib", "contig", "five_prime", "is_reverse", "mate_contig", "mate_pos")

_SOLVER_STEPS = 80


def group_duplicate_sets(
    candidates: DataFrame, id_columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Group candidates by ``within`` and ``SET_KEY``, returning each set's ``set_size`` and ``best`` record.

    ``best`` is the minimum struct of ``rank`` (the negated score), ``read_name`` and ``id_columns``.
    """
    scored = derive_columns(
        candidates, five_prime=UNCLIPPED_FIVE_PRIME_POS, is_reverse=IS_REVERSE
    ).withColumn("score", read_score())
    best = f"min(struct(-score AS rank, read_name, {', '.join(id_columns)}))"
    return scored.groupBy(*within, *SET_KEY).agg(
        *named_columns(set_size="count(*)", best=best)
    )


def duplicate_sets(records: DataFrame) -> DataFrame:
    """Apply ``group_duplicate_sets`` to the placed primary records, identified by ``rec_id``."""
    return group_duplicate_sets(records.filter(IS_CANDIDATE), ["rec_id"])


def merge_sets(sets: DataFrame) -> DataFrame:
    """Merge partial ``duplicate_sets`` results computed on separate parts of the input."""
    return sets.groupBy(*SET_KEY).agg(
        *named_columns(set_size="sum(set_size)", best="min(best)")
    )


def flag_duplicates(records: DataFrame) -> DataFrame:
    """Set the duplicate bit and ``is_duplicate`` on all but the best candidate of each set, and clear them elsewhere.

    The best records are joined back on ``rec_id``, which, unlike the set key, can't be skewed.
    """
    best_records = duplicate_sets(records).selectExpr("best.rec_id", "true AS wins")
    flagged = derive_columns(
        records.join(best_records, "rec_id", "left"), is_duplicate=IS_DUPLICATE
    )
    return derive_columns(flagged, flag=with_bit(DUPLICATE, "is_duplicate")).drop(
        "wins"
    )


def library_metrics(records: DataFrame) -> DataFrame:
    """Compute duplication metrics per library. Each set keeps one read, so only set sizes are needed, not scores."""
    annotated = derive_columns(
        records,
        is_candidate=IS_CANDIDATE,
        five_prime=UNCLIPPED_FIVE_PRIME_POS,
        is_reverse=IS_REVERSE,
    )
    set_key = named_columns(
        **{
            column: f"IF(is_candidate, {column}, NULL)"
            for column in SET_KEY
            if column != "lib"
        }
    )
    sets = annotated.groupBy("lib", "is_candidate", *set_key).agg(
        *named_columns(size="count(*)", unmapped=f"count_if(NOT {IS_MAPPED})")
    )
    libraries = derive_columns(sets, set_size="IF(is_candidate, size, 0L)").groupBy(
        "lib"
    )
    aggregates = named_columns(
        records="sum(size)",
        unmapped="sum(unmapped)",
        candidates="sum(set_size)",
        duplicates="sum(greatest(set_size - 1, 0L))",
        duplicate_sets="count_if(set_size > 1)",
        largest_set="max(set_size)",
    )
    return derive_columns(
        libraries.agg(*aggregates), duplicate_share="try_divide(duplicates, candidates)"
    )


def pair_ends(records: DataFrame, *fields: Column) -> DataFrame:
    """Return one row per pair of placed mates, with ``lib`` and ``ends`` as its deduplication key.

    ``ends`` holds the unclipped 5' ends of both mates in sorted order. ``fields`` are added to ``mate1`` and ``mate2``.
    """
    outer_end = f"IF({IS_PLACED}, struct(contig, {UNCLIPPED_FIVE_PRIME_POS} AS five_prime, {IS_REVERSE} AS is_reverse), NULL)"
    pairs = gather_mates(
        records, *named_columns(lib="lib", outer_end=outer_end), *fields
    )
    mate_ends = "mate1.outer_end, mate2.outer_end"
    return derive_columns(
        pairs.filter("mate1.outer_end IS NOT NULL AND mate2.outer_end IS NOT NULL"),
        lib="mate1.lib",
        ends=f"struct(least({mate_ends}) AS low, greatest({mate_ends}) AS high)",
    )


def judge_pairs(records: DataFrame) -> DataFrame:
    """Return one row per pair with its ``score``, its set's ``kept_name`` and ``set_size``, and ``is_duplicate``."""
    pairs = pair_ends(records, read_score().alias("score")).selectExpr(
        "read_name", "lib", "ends", "mate1.score + mate2.score AS score"
    )
    aggregates = {
        "kept_name": "min(struct(-score, read_name)).read_name",
        "set_size": "count(*)",
    }
    annotated = with_group_aggregates(
        stage(pairs, "pairs"), ["lib", "ends"], "read_name", **aggregates
    )
    return annotated.selectExpr(
        "read_name",
        "lib",
        "score",
        "kept_name",
        "set_size",
        "read_name != kept_name AS is_duplicate",
    )


def estimate_library_sizes(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct molecules per library from its duplication (the Lander-Waterman model)."""
    sets = (
        pair_ends(records).groupBy("lib", "ends").agg(*named_columns(size="count(*)"))
    )
    libraries = sets.groupBy("lib").agg(
        *named_columns(pairs="sum(size)", distinct_pairs="count(*)")
    )

    def expected_distinct_expr(molecules: str, draws: str) -> str:
        return f"-{molecules} * expm1(-{draws} / {molecules})"

    # Bisection on a logarithmic scale. The upper bound follows from exp(-t) <= 1 - t + t * t / 2.
    midpoint = "sqrt(bounds[0] * bounds[1])"
    solution = f"""aggregate(
        sequence(1, {_SOLVER_STEPS}),
        array(double(distinct_pairs), try_divide(double(pairs) * pairs, 2 * (pairs - distinct_pairs))),
        (bounds, step) -> IF({expected_distinct_expr(midpoint, "pairs")} < distinct_pairs,
            array({midpoint}, bounds[1]), array(bounds[0], {midpoint})),
        bounds -> {midpoint})"""
    estimates = derive_columns(
        libraries, library_size=f"IF(distinct_pairs < pairs, {solution}, NULL)"
    )
    return derive_columns(
        estimates,
        distinct_if_doubled=expected_distinct_expr("library_size", "2 * pairs"),
    )
