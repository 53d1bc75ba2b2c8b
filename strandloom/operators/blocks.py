"""Split alignments into ungapped blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns
from strandloom.functions.cigar import (
    ALIGNED_OPS,
    IS_SINGLE_MATCH,
    IS_PLACED,
    READ_CONSUMING_OPS,
    SINGLE_MATCH_LENGTH,
    operations,
    total_length,
)
from strandloom.functions.flags import (
    CONFIDENT_MAPQ,
    DUPLICATE,
    FAILED_CHECKS,
    IS_PRIMARY,
    has_none,
)

# Predicates for confidently mapped records, and for the subset that also counts toward depth.
IS_CONFIDENT = f"(mapq >= {CONFIDENT_MAPQ} AND {IS_PRIMARY} AND {IS_PLACED})"
IS_USABLE = f"({has_none(FAILED_CHECKS | DUPLICATE)} AND {IS_CONFIDENT})"

SEQ_FITS_CIGAR = f"(length(seq) = {total_length(READ_CONSUMING_OPS)})"
QUAL_FITS_SEQ = "(length(qual) = length(seq))"


def aligned_blocks(
    records: DataFrame,
    keep_cols: Sequence[str],
    cut: Sequence[str] = (),
    kinds: str = ALIGNED_OPS,
    keep_all: bool = False,
) -> DataFrame:
    """Explode mapped records into one row per CIGAR operation in ``kinds``, as an interval on ``contig``.

    Each row has ``keep_cols``, the operation's ``kind`` and ``read_pos``, and its slice of the per-base string
    columns in ``cut``. Slicing happens before exploding, so a long read isn't copied for every operation. With
    ``keep_all``, a record with no matching operation produces one row with null coordinates.
    """
    fields = [
        "op.kind",
        "op.start_pos",
        "op.start_pos + op.size - 1 AS end_pos",
        "op.read_pos",
    ]
    fields += [
        f"IF(op.kind IN ('D', 'N'), '', substr({column}, op.read_pos, op.size)) AS {column}"
        for column in cut
    ]
    single_match_fields = [
        "'M' AS kind",
        "pos AS start_pos",
        f"pos + {SINGLE_MATCH_LENGTH} - 1 AS end_pos",
        "1L AS read_pos",
        *cut,
    ]
    blocks_expr = f"""IF({IS_SINGLE_MATCH}, array(struct({", ".join(single_match_fields)})),
        transform({operations(kinds)}, op -> struct({", ".join(fields)})))"""
    # inline_outer stops Catalyst from evaluating the array a second time just to check whether it is empty.
    blocks = derive_columns(records, blocks=blocks_expr).selectExpr(
        *keep_cols, "contig", "inline_outer(blocks)"
    )
    return blocks if keep_all else blocks.filter(f"contains('{kinds}', kind)")
