"""Parse the sequence dictionary: the names, lengths and order of the genome's contigs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.bounded import coalesce_if_small
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.text import parse_integer
from strandloom.operators.numbering import with_exclusive_prefix_sums


def _after_colon(field: str) -> str:
    return f"substr({field}, instr({field}, ':') + 1)"


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """Parse the lines of a ``.dict`` file into ``contig_idx``, ``contig`` and ``contig_length``.

    The first line (the header) and lines with fewer than three fields are skipped. Contigs are deduplicated by name,
    keeping the first occurrence. An unparseable length defaults to 0.
    """
    lines = coalesce_if_small(lines)
    data_lines = lines.filter(F.col("line_no") > lines.agg(F.min("line_no")).scalar())
    entries = derive_columns(
        data_lines, fields=r"regexp_extract_all(line_text, '[^ \t]+', 0)"
    ).filter("size(fields) >= 3")
    length_expr = f"coalesce({parse_integer(_after_colon('fields[2]'))}, 0L)"
    unique_contigs = entries.groupBy(
        *named_columns(contig=_after_colon("fields[1]"))
    ).agg(
        *named_columns(
            first_line="min(line_no)", contig_length=f"min_by({length_expr}, line_no)"
        )
    )
    indexed_contigs = with_exclusive_prefix_sums(
        unique_contigs, "first_line", contig_idx="1"
    )
    return indexed_contigs.selectExpr(
        "int(contig_idx) AS contig_idx", "contig", "contig_length"
    )
