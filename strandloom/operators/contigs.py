"""Sequence dictionary lookups and the sort orders based on them."""

from pyspark.sql import DataFrame

_LAST = 2**31 - 1

# Dictionary contigs sort first, then unknown contigs, then records without a contig; null positions sort first.
CONTIG_ORDER = (
    f"coalesce(contig_idx, IF(contig IS NULL, {_LAST}, {_LAST - 1}))",
    "contig",
)
COORDINATE_ORDER = (*CONTIG_ORDER, "pos")
# Within a region, records without a contig (routed there only by their mate's position) sort first.
REGION_ORDER = (
    f"coalesce(contig_idx, IF(contig IS NULL, -1, {_LAST}))",
    "contig",
    "pos",
)


def with_contigs(df: DataFrame, contigs: DataFrame) -> DataFrame:
    """Add ``contig_idx`` and ``contig_length``, which are null for contigs not in the sequence dictionary."""
    return df.join(contigs, "contig", "left")


def with_contig_idx(
    df: DataFrame, contigs: DataFrame, column: str = "contig"
) -> DataFrame:
    """Add the sequence dictionary index of ``column`` as ``<column>_idx``."""
    return df.join(
        contigs.selectExpr(f"contig AS {column}", f"contig_idx AS {column}_idx"),
        column,
        "left",
    )
