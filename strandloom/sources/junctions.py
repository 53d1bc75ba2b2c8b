"""Parse the splice junction tables produced by a spliced aligner's first pass."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, derive_columns_once
from strandloom.functions.text import TAB_FIELDS, parse_integer

# Zero-based index of each numeric field to extract from a line.
_NUMERIC_FIELD_INDEXES = {
    "start_pos": 1,
    "end_pos": 2,
    "unique_reads": 6,
    "multi_reads": 7,
    "overhang": 8,
}


def parse_junctions(lines: DataFrame) -> DataFrame:
    """Parse each line into ``contig``, inclusive intron coordinates, read support and an ``is_valid`` flag."""
    parsed = derive_columns_once(
        derive_columns(lines, fields=TAB_FIELDS),
        contig="fields[0]",
        **{
            name: parse_integer(f"get(fields, {index})")
            for name, index in _NUMERIC_FIELD_INDEXES.items()
        },
    )
    not_null_expr = " AND ".join(
        f"{name} IS NOT NULL" for name in _NUMERIC_FIELD_INDEXES
    )
    return derive_columns(
        parsed, is_valid=f"contig != '' AND {not_null_expr} AND start_pos <= end_pos"
    ).drop("fields")
