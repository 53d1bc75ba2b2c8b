"""Route each record to the regions that need it."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns
from strandloom.functions.cigar import READ_LENGTH
from strandloom.operators.filters import PairMode
from strandloom.operators.regions import Regions


def with_region_ids(
    records: DataFrame, regions: Regions, mode: PairMode = PairMode.KEEP_SPLIT
) -> DataFrame:
    """Add ``region_ids``, the regions where the record and its mate start and end, and ``home_id``, the first of them.

    An entry is null if its position matches no region or if it duplicates an earlier entry. The mate's length isn't
    stored, so it is assumed to equal the record's read length.
    """
    pos_cols = (
        {"contig": "pos"}
        if mode is PairMode.SINGLE_END
        else {"contig": "pos", "mate_contig": "mate_pos"}
    )
    located, region_cols = derive_columns(records, read_length=READ_LENGTH), []
    for contig, pos in pos_cols.items():
        start = f"coalesce({pos}, 0L)"
        positions = {
            f"{pos}_region": start,
            f"{pos}_end_region": f"{start} + read_length",
        }
        located = regions.locate(located, contig, **positions)
        region_cols += positions
    dedup_exprs = (
        f"IF({name} IN ({', '.join(region_cols[:i])}), NULL, {name})"
        for i, name in enumerate(region_cols[1:], 1)
    )
    with_ids = derive_columns(
        located,
        region_ids=f"array({region_cols[0]}, {', '.join(dedup_exprs)})",
        home_id=f"coalesce({', '.join(region_cols)})",
    )
    return with_ids.drop("read_length", *region_cols)


def route(
    records: DataFrame, regions: Regions, mode: PairMode = PairMode.KEEP_SPLIT
) -> DataFrame:
    """Filter records by ``mode`` and return one row per record and ``region_id``, without a shuffle.

    ``is_home`` marks each record's first region.
    """
    located = with_region_ids(records.filter(mode.keeps), regions, mode)
    exploded = derive_columns(located, region_id="explode_outer(region_ids)").filter(
        "region_id IS NOT NULL"
    )
    return derive_columns(exploded, is_home="region_id = home_id").drop(
        "region_ids", "home_id"
    )
