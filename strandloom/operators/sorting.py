"""Distributed global sorting.

Rows are range-partitioned on the full sort key, including the record id, so a skewed region or position is spread
across as many tasks as it needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions import derive_columns
from strandloom.session import get_shuffle_partitions


def sort_globally(
    rows: DataFrame, sort_exprs: Sequence[str], by: str | None = None
) -> DataFrame:
    """Sort ``rows`` across partitions by the column ``by``, if given, and then by ``sort_exprs``."""
    keys = [F.expr(key) for key in ([by, *sort_exprs] if by else sort_exprs)]
    if by is None:
        return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # File creation is much of the cost of a partitioned write, so stop Spark from coalescing small partitions.
    return rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys)


def sort_with_membership_flag(
    rows: DataFrame, member_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Sort ``rows`` by the columns of ``member_keys``, which identify a row, and flag the matches in ``flag_col``.

    The keys go through the same sort as marker rows and end up next to their matches, avoiding a shuffle for a join.
    """
    by, *sort_exprs = keys = member_keys.columns
    combined = derive_columns(rows, is_mark="false").unionByName(
        derive_columns(member_keys, is_mark="true"), allowMissingColumns=True
    )
    flagged = derive_columns(
        sort_globally(combined, sort_exprs, by),
        **{flag_col: f"max(is_mark) OVER (PARTITION BY {', '.join(keys)})"},
    )
    return flagged.filter("NOT is_mark").drop("is_mark").sortWithinPartitions(*keys)
