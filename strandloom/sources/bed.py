"""Parse BED files, which use 0-based, half-open intervals."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, derive_columns_once
from strandloom.functions.text import TAB_FIELDS, parse_integer


def parse_bed(lines: DataFrame) -> DataFrame:
    """Parse each line into ``contig``, ``bed_start``, ``bed_end`` and ``name``, with an ``is_valid`` flag."""
    parsed = derive_columns_once(
        derive_columns(lines, fields=TAB_FIELDS),
        contig="fields[0]",
        bed_start=parse_integer("get(fields, 1)"),
        bed_end=parse_integer("get(fields, 2)"),
        name="get(fields, 3)",
    )
    is_valid = "contig != '' AND NOT startswith(contig, '#') AND bed_start IS NOT NULL AND bed_end IS NOT NULL"
    return derive_columns(parsed, is_valid=is_valid).drop("fields")


def targets_from_bed(lines: DataFrame) -> DataFrame:
    """Convert the valid lines of one BED file to capture targets, using the line number as the target ID."""
    return (
        parse_bed(lines)
        .filter("is_valid")
        .selectExpr(
            "line_no AS target_id",
            "contig",
            "bed_start AS start_pos",
            "bed_end AS end_pos",
            "name AS target_name",
        )
    )


def target_intervals(targets: DataFrame) -> DataFrame:
    """Convert non-empty targets to the 1-based, closed intervals used throughout the library."""
    return targets.filter(
        "contig IS NOT NULL AND 0 <= start_pos AND start_pos < end_pos"
    ).selectExpr("target_id", "contig", "start_pos + 1 AS start_pos", "end_pos")
