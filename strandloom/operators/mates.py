"""Pair the two mates of each fragment by read name."""

from pyspark.sql import Column, DataFrame

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.cigar import END_POS, IS_PLACED
from strandloom.functions.flags import FIRST_MATE, IS_PRIMARY, PAIRED, SECOND_MATE, has

_IS_MATE = f"{IS_PRIMARY} AND {has(PAIRED)} AND {has(FIRST_MATE)} != {has(SECOND_MATE)}"


def gather_mates(records: DataFrame, *fields: Column) -> DataFrame:
    """Return one row per read name with ``mate1``, ``mate2`` and the number of ``records`` flagged as a mate.

    Each mate is a struct of ``rec_id`` and ``fields``, or null if missing; duplicates resolve to the lowest
    ``rec_id``. This uses an aggregation rather than a self-join, so heavily repeated names add no extra cost.
    """
    mates = records.filter(_IS_MATE).select(
        "read_name", *named_columns(is_first=has(FIRST_MATE)), "rec_id", *fields
    )
    mate_agg = f"min(struct({', '.join(mates.columns[2:])}))"
    return mates.groupBy("read_name").agg(
        *named_columns(
            mate1=f"{mate_agg} FILTER (WHERE is_first)",
            mate2=f"{mate_agg} FILTER (WHERE NOT is_first)",
            records="count(*)",
        )
    )


def merge_gathered(fragments: DataFrame) -> DataFrame:
    """Merge partial ``gather_mates`` results from separate parts of the input."""
    return fragments.groupBy("read_name").agg(
        *named_columns(mate1="min(mate1)", mate2="min(mate2)", records="sum(records)")
    )


def gather_extents(records: DataFrame) -> DataFrame:
    """Pair mates, keeping their ``contig``, ``pos``, ``mapq`` and ``end_pos``, which is null for an unmapped mate."""
    extent_fields = named_columns(
        contig="contig",
        pos="pos",
        mapq="mapq",
        end_pos=f"IF({IS_PLACED}, {END_POS}, NULL)",
    )
    return gather_mates(records, *extent_fields)


def describe_pairs(extents: DataFrame) -> DataFrame:
    """Add both record ids, ``status``, ``insert_size`` and ``repeats`` to the output of ``gather_extents``."""
    status = """CASE
        WHEN mate1 IS NULL OR mate2 IS NULL THEN 'orphan'
        WHEN mate1.end_pos IS NULL OR mate2.end_pos IS NULL THEN 'unplaced'
        WHEN mate1.contig != mate2.contig THEN 'split'
        ELSE 'same_contig' END"""
    outer_distance = (
        "greatest(mate1.end_pos, mate2.end_pos) - least(mate1.pos, mate2.pos) + 1"
    )
    return derive_columns(
        derive_columns(extents, status=status),
        first_rec_id="mate1.rec_id",
        second_rec_id="mate2.rec_id",
        insert_size=f"IF(status = 'same_contig', {outer_distance}, NULL)",
        repeats="records - IF(status = 'orphan', 1, 2)",
    )
