"""Parse tab-separated gene count files, with the gene ID in the first column and the count in the last."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns_once
from strandloom.functions.text import parse_integer


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse each line into ``gene_id`` and ``gene_count``. The count is null for headers and other non-integers."""
    last_field = r"substring_index(trim(TRAILING '\t' FROM line_text), '\t', -1)"
    return derive_columns_once(
        lines,
        gene_id=r"substring_index(line_text, '\t', 1)",
        gene_count=parse_integer(last_field, signed=True),
    )
