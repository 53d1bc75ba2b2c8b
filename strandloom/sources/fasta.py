"""Parse FASTA genome sequences into blocks that can be joined by position."""

from pyspark.sql import DataFrame

from strandloom.functions import named_columns
from strandloom.operators.intervals import overlap_join
from strandloom.storage import stage

_LINES_PER_BLOCK = 128
_IS_HEADER = "startswith(line_text, '>')"


def _get_contig_line_ranges(lines: DataFrame) -> DataFrame:
    """Return each contig's line range within its file, starting at its header line."""
    boundaries = lines.groupBy(
        "file_name", *named_columns(title_no=f"IF({_IS_HEADER}, line_no, NULL)")
    ).agg(
        *named_columns(
            name=rf"max(regexp_extract(line_text, r'^>(\S*)')) FILTER (WHERE {_IS_HEADER})",
            last_no="max(line_no)",
        )
    )
    return boundaries.selectExpr(
        "file_name",
        "name",
        "title_no AS start_pos",
        """coalesce(lead(title_no) OVER (PARTITION BY file_name ORDER BY title_no) - 1,
            max(last_no) OVER (PARTITION BY file_name)) AS end_pos""",
    ).filter("start_pos IS NOT NULL")


def parse_fasta(lines: DataFrame) -> DataFrame:
    """Return consecutive sequence blocks with ``contig``, ``start_pos`` and ``bases``. Line widths may vary."""
    sequence_lines = lines.filter(f"NOT {_IS_HEADER} AND line_text != ''").selectExpr(
        "file_name", "line_no AS start_pos", "line_no AS end_pos", "line_text"
    )
    blocks = stage(
        overlap_join(
            sequence_lines,
            _get_contig_line_ranges(lines),
            on=["file_name"],
            bin_bits=12,
        )
        .groupBy(
            "file_name",
            "other_start",
            "name",
            *named_columns(block_no=f"start_pos div {_LINES_PER_BLOCK}"),
        )
        .agg(
            *named_columns(
                bases="array_join(sort_array(collect_list(struct(start_pos, line_text))).line_text, '')"
            )
        ),
        "fasta",
    )
    block_starts = blocks.selectExpr(
        "file_name", "other_start", "block_no", "length(bases) AS size"
    ).selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY file_name, other_start ORDER BY block_no) - size + 1 AS start_pos",
    )
    return blocks.join(
        block_starts, ["file_name", "other_start", "block_no"]
    ).selectExpr("name AS contig", "start_pos", "bases")
