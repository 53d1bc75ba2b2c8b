"""Parse header lines and alignment records from SAM text."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, derive_columns_once
from strandloom.functions.cigar import is_well_formed
from strandloom.functions.text import parse_integer

IS_HEADER = "startswith(line_text, '@')"

_IS_VALID = f"""coalesce(
    size(fields) >= 11 AND NOT array_contains(slice(fields, 1, 11), '')
    AND flag <= 65535 AND mapq <= 255 AND pos IS NOT NULL AND mate_pos IS NOT NULL AND tlen IS NOT NULL
    AND (get(fields, 5) = '*' OR {is_well_formed("get(fields, 5)")})
    AND (get(fields, 10) = '*' OR (get(fields, 9) != '*' AND length(get(fields, 9)) = length(get(fields, 10)))),
    false)"""

_FIELD_EXPRS = {
    "read_name": "get(fields, 0)",
    "flag": "int(flag)",
    "contig": "nullif(get(fields, 2), '*')",
    "pos": "nullif(pos, 0)",
    "mapq": "int(mapq)",
    "cigar": "nullif(get(fields, 5), '*')",
    "mate_contig": "nullif(get(fields, IF(get(fields, 6) = '=', 2, 6)), '*')",
    "mate_pos": "nullif(mate_pos, 0)",
    "tlen": "tlen",
    "seq": "nullif(get(fields, 9), '*')",
    "qual": "nullif(get(fields, 10), '*')",
    "tags": "get(fields, 11)",
}


def parse_sam(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into the eleven mandatory fields, the raw ``tags`` text and an ``is_valid`` flag.

    Malformed lines have null fields and keep their ``line_text``; they never fail the job.
    """
    parsed = derive_columns(
        derive_columns(
            lines.filter(f"NOT {IS_HEADER}"), fields=r"split(line_text, '\t', 12)"
        ),
        flag=parse_integer("get(fields, 1)"),
        pos=parse_integer("get(fields, 3)"),
        mapq=parse_integer("get(fields, 4)"),
        mate_pos=parse_integer("get(fields, 7)"),
        tlen=parse_integer("get(fields, 8)", signed=True),
    )
    return derive_columns_once(parsed, is_valid=_IS_VALID).selectExpr(
        *(column for column in lines.columns if column != "line_text"),
        "is_valid",
        *(
            f"IF(is_valid, {expr}, NULL) AS {name}"
            for name, expr in _FIELD_EXPRS.items()
        ),
        "IF(is_valid, NULL, line_text) AS line_text",
    )


def sam_records(parsed: DataFrame) -> DataFrame:
    """Convert valid ``parse_sam`` rows to alignment records with ``read_group`` and an array of the other ``tags``."""
    return derive_columns(
        parsed.filter("is_valid").drop("is_valid", "line_text"),
        read_group=r"nullif(regexp_extract(tags, r'(?:^|\t)RG:Z:([^\t]*)'), '')",
        lib="CAST(NULL AS string)",
        tags=r"regexp_extract_all(coalesce(tags, ''), r'(?:^|\t)(?!RG:)([^\t]+)')",
    )


def parse_sam_headers(lines: DataFrame) -> DataFrame:
    """Return one row per header field with ``record_type``, ``field_no``, ``tag`` and ``tag_value``."""
    headers = derive_columns(
        lines.filter(IS_HEADER),
        fields=r"split(substr(line_text, 2), '\t', IF(startswith(line_text, '@CO\t'), 2, -1))",
    )
    fields = headers.selectExpr(
        "file_name",
        "line_no",
        "fields[0] AS record_type",
        "posexplode(fields) AS (field_no, field)",
    )
    return derive_columns(
        fields.filter("field_no > 0"),
        colon="IF(record_type = 'CO', 0, instr(field, ':'))",
    ).selectExpr(
        "file_name",
        "line_no",
        "field_no",
        "record_type",
        "IF(colon > 0, left(field, colon - 1), NULL) AS tag",
        "substr(field, colon + 1) AS tag_value",
    )
