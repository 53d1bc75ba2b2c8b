"""Parse interleaved FASTQ, which has four lines per read and adjacent mates.

Lines are classified by line number alone, since a quality line can also start with '@'. They are grouped
by read or pair, never by file, so one large file parallelizes as well as many small ones.
"""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, derive_columns_once
from strandloom.functions.quality import is_printable
from strandloom.functions.text import matches
from strandloom.sources.line_groups import Text, read_line_groups

READ_LINES = ("header", "seq", "separator", "qual")


def _read_name_expr(header: str) -> str:
    return rf"regexp_extract({header}, r'^@([^ \t]*?)(?:/[12])?(?:[ \t]|\z)')"


def _status_expr(
    read_name: str, header: str, seq: str, separator: str, qual: str
) -> str:
    return f"""CASE
        WHEN {header} IS NULL OR {seq} IS NULL OR {separator} IS NULL OR {qual} IS NULL THEN 'incomplete'
        WHEN {read_name} = '' THEN 'bad_header'
        WHEN NOT {matches(seq, "[A-Za-z]++")} THEN 'bad_bases'
        WHEN NOT startswith({separator}, '+') THEN 'bad_separator'
        WHEN length({qual}) != length({seq}) OR NOT {is_printable(qual)} THEN 'bad_quality'
        ELSE 'ok' END"""


def _mate_lines(mate: int) -> list[str]:
    return [f"{column}{mate}" for column in READ_LINES]


def assemble_reads(text: Text) -> DataFrame:
    """Return one row per read with ``file_name``, ``read_no``, ``mate``, ``status`` and the read's fields.

    Reads with status 'ok' have ``read_name``, ``seq`` and ``qual``; invalid reads keep their ``raw_lines`` instead.
    """
    reads = derive_columns(
        read_line_groups(text, READ_LINES),
        read_no="group_no",
        read_name=_read_name_expr("header"),
    )
    return derive_columns_once(
        reads, status=_status_expr("read_name", *READ_LINES)
    ).selectExpr(
        "file_name",
        "read_no",
        "int(read_no % 2 + 1) AS mate",
        "status",
        *(
            f"IF(status = 'ok', {column}, NULL) AS {column}"
            for column in ("read_name", "seq", "qual")
        ),
        f"IF(status = 'ok', NULL, array({', '.join(READ_LINES)})) AS raw_lines",
    )


def get_invalid_read_lines(reads: DataFrame) -> DataFrame:
    """Return the original input lines of reads whose status isn't 'ok'."""
    return (
        reads.selectExpr(
            "file_name", "read_no", "posexplode(raw_lines) AS (place, line_text)"
        )
        .filter("line_text IS NOT NULL")
        .selectExpr("file_name", "read_no * 4 + place AS line_no", "line_text")
    )


def assemble_pairs(text: Text) -> DataFrame:
    """Return one row per read pair with ``file_name``, ``pair_no``, ``status`` and the fields of both mates.

    ``status`` is 'ok', the status of the first invalid mate, or 'names_differ'. Valid pairs have ``read_name``,
    ``seq1``, ``qual1``, ``seq2`` and ``qual2``; invalid pairs keep their ``raw_lines`` instead.
    """
    mate1_columns = _mate_lines(1)
    mate2_columns = _mate_lines(2)
    pairs = derive_columns(
        read_line_groups(text, mate1_columns + mate2_columns),
        read_name=_read_name_expr("header1"),
        name2=_read_name_expr("header2"),
    )
    status_expr = f"""coalesce(
        nullif({_status_expr("read_name", *mate1_columns)}, 'ok'),
        nullif({_status_expr("name2", *mate2_columns)}, 'ok'),
        IF(read_name = name2, 'ok', 'names_differ'))"""
    data_columns = ("read_name", "seq1", "qual1", "seq2", "qual2")
    return derive_columns_once(pairs, status=status_expr).selectExpr(
        "file_name",
        "group_no AS pair_no",
        "status",
        *(f"IF(status = 'ok', {column}, NULL) AS {column}" for column in data_columns),
        f"IF(status = 'ok', NULL, array({', '.join(mate1_columns + mate2_columns)})) AS raw_lines",
    )


def parse_valid_reads(text: Text) -> DataFrame:
    """Return only the reads with status 'ok'."""
    return assemble_reads(text).filter("status = 'ok'").drop("status", "raw_lines")


def parse_valid_pairs(text: Text) -> DataFrame:
    """Return only the pairs whose mates are both valid and have the same read name."""
    return assemble_pairs(text).filter("status = 'ok'").drop("status", "raw_lines")


def explode_pairs(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows with the same columns as ``parse_valid_reads``."""
    mates = pairs.selectExpr(
        "*", "stack(2, 1, seq1, qual1, 2, seq2, qual2) AS (mate, seq, qual)"
    )
    return mates.selectExpr(
        "file_name",
        "pair_no * 2 + mate - 1 AS read_no",
        "mate",
        "read_name",
        "seq",
        "qual",
    )
