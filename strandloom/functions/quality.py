"""Base quality helpers: detect legacy Phred+64 encoding, convert it to Phred+33, and score reads."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strandloom.functions.arrays import code_points, sum_per_text, text_lengths
from strandloom.functions.text import literal, matches

# ASCII offset of each encoding, and the highest score considered plausible for Sanger encoding.
SANGER_OFFSET = 33
ILLUMINA_OFFSET = 64
HIGHEST_SANGER_SCORE = 60
# Bases below this quality do not contribute to a read's score in duplicate marking.
MIN_COUNTED_SCORE = 15

_OFFSET_DIFFERENCE = ILLUMINA_OFFSET - SANGER_OFFSET


def is_printable(qual: str = "qual") -> str:
    """Return a SQL predicate that checks whether every character is in the ASCII range 33 to 126."""
    return matches(qual, "[!-~]*+")


LOOKS_ILLUMINA = rf"(qual RLIKE r'[^\x00-\x{SANGER_OFFSET + HIGHEST_SANGER_SCORE:x}]')"
IS_UNFIXABLE = rf"(qual RLIKE r'[\x00-\x{ILLUMINA_OFFSET - 1:x}]')"


def encoding_name(is_illumina: str) -> str:
    """Return SQL that evaluates to 'ILLUMINA' where the condition is true and 'SANGER' otherwise."""
    return f"IF({is_illumina}, 'ILLUMINA', 'SANGER')"


def _char_range_literal(start: int, stop: int) -> str:
    return literal("".join(map(chr, range(start, stop))))


# Converts ``qual`` from Phred+64 to Phred+33. Non-ASCII text falls back to a slower per-character conversion.
AS_SANGER = f"""IF(octet_length(qual) = length(qual),
    translate(qual, {_char_range_literal(ILLUMINA_OFFSET, 0x80)}, {_char_range_literal(SANGER_OFFSET, 0x80 - _OFFSET_DIFFERENCE)}),
    array_join(transform(regexp_extract_all(qual, '(?s).', 0),
        letter -> decode(unhex(lpad(hex(ascii(letter) - {_OFFSET_DIFFERENCE}), 8, '0')), 'UTF-32')), ''))"""


def _read_scores(quals: pa.Array) -> pa.Array:
    codes = code_points(quals)
    counted_scores = (codes - SANGER_OFFSET) * (
        codes >= SANGER_OFFSET + MIN_COUNTED_SCORE
    )
    return pa.array(sum_per_text(counted_scores, text_lengths(quals)))


def read_score(qual: str = "qual") -> Column:
    """Return the sum of a read's base qualities that are at least 15, or 0 if it has no qualities.

    Spark can only sum over characters by splitting the string, which costs about ten times as much as this Arrow UDF.
    """
    return F.arrow_udf(_read_scores, LongType())(qual)
