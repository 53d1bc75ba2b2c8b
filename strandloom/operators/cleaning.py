"""Clean alignments so that they are consistent with the sequence dictionary."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns
from strandloom.functions.cigar import (
    ALIGNED_OPS,
    END_POS,
    IS_PLACED,
    READ_CONSUMING_OPS,
    operations,
    total_length,
)
from strandloom.functions.flags import IS_MAPPED

_LAST_IN_BOUNDS_OP = f"""array_max(transform(overhanging, (op, place) ->
    IF(contains('{ALIGNED_OPS}', op.kind) AND op.size > 0 AND op.start_pos <= contig_length,
       struct(place, op.kind, op.read_pos, least(op.size, contig_length - op.start_pos + 1) AS size), NULL)))"""

_CLIPPED_CIGAR = rf"""concat_ws('',
    slice(regexp_extract_all(cigar, '[0-9]+.', 0), 1, last_inside.place),
    concat(last_inside.size, last_inside.kind),
    concat(nullif({total_length(READ_CONSUMING_OPS)} - (last_inside.read_pos + last_inside.size - 1), 0), 'S'),
    regexp_extract(cigar, r'[0-9]+H\z', 0))"""


def clean(records: DataFrame) -> DataFrame:
    """Soft-clip bases past ``contig_length``, set ``mapq`` to 0 for unmapped records, and add a ``clipped`` flag.

    The CIGAR is truncated after its last aligned base on the contig. The remaining read bases become one soft clip,
    and a trailing hard clip is preserved. Records with no aligned base on the contig are not clipped.
    """
    overhanging_ops = (
        f"IF({END_POS} > contig_length AND {IS_PLACED}, {operations(min_size=0)}, NULL)"
    )
    annotated = derive_columns(
        derive_columns(records, overhanging=overhanging_ops),
        last_inside=_LAST_IN_BOUNDS_OP,
    )
    return derive_columns(
        annotated,
        mapq=f"IF({IS_MAPPED}, mapq, 0)",
        cigar=f"IF(last_inside IS NULL, cigar, {_CLIPPED_CIGAR})",
        clipped="last_inside IS NOT NULL",
    ).drop("overhanging", "last_inside")
