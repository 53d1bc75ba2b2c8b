"""Parse GTF gene annotations into features with attributes and 1-based, inclusive coordinates."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, derive_columns_once
from strandloom.functions.text import TAB_FIELDS, parse_integer

IS_COMMENT = "startswith(line_text, '#')"


def _attribute_expr(key: str) -> str:
    return rf"""nullif(regexp_extract(get(fields, 8), r'(?:^|;) *{key} +"([^";]+)" *(?:;|\z)'), '') AS {key}"""


def parse_features(lines: DataFrame) -> DataFrame:
    """Parse non-comment lines into fields and an ``is_valid`` flag. Malformed lines keep their ``line_text``."""
    parsed = derive_columns_once(
        derive_columns(lines.filter(f"NOT {IS_COMMENT}"), fields=TAB_FIELDS),
        is_complete="size(fields) >= 9",
        contig="fields[0]",
        feature_type="get(fields, 2)",
        start_pos=parse_integer("get(fields, 3)"),
        end_pos=parse_integer("get(fields, 4)"),
    )
    is_valid_expr = "coalesce(is_complete AND contig != '' AND 1 <= start_pos AND start_pos <= end_pos, false)"
    return derive_columns(parsed, is_valid=is_valid_expr).selectExpr(
        "file_name",
        "line_no",
        "contig",
        "feature_type",
        "start_pos",
        "end_pos",
        "get(fields, 6) AS strand",
        _attribute_expr("gene_id"),
        _attribute_expr("transcript_id"),
        _attribute_expr("gene_name"),
        "is_valid",
        "IF(is_valid, NULL, line_text) AS line_text",
    )


def parse_exons(lines: DataFrame) -> DataFrame:
    """Return valid features of type 'exon'. Lines are pre-filtered by substring before being split into fields."""
    features = parse_features(lines.filter(r"contains(line_text, '\texon\t')"))
    return features.filter("is_valid AND feature_type = 'exon'").drop(
        "is_valid", "line_text", "feature_type"
    )
