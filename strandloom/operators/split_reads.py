"""Align split reads, whose parts map to different locations, for example across a rearrangement.

A read's best alignment is its primary alignment. The clipped ends are iteratively realigned as separate reads until no
remaining fragment could reach the minimum score. A read's *segments* therefore never overlap, and only clipped bases
are searched after the first iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, flags, named_columns
from strandloom.functions.bases import orient_to_strand
from strandloom.functions.cigar import total_length
from strandloom.functions.extension import Scores
from strandloom.operators.genome_index import Genome, indexed
from strandloom.operators.local_alignment import align_locally
from strandloom.storage import stage

_ROWS_PER_TASK = 1 << 33
_SEGMENT = f"""struct(turn > 0 AS is_further, start, stop, contig, pos, is_reverse, mapq, score, mismatches,
    regexp_replace(cigar, '[0-9]+S', '') AS core, mismatches + {total_length("ID")} AS edits)"""


def _with_read_interval(alignments: DataFrame) -> DataFrame:
    """Add the 0-based ``start`` and ``stop`` of the aligned bases within the full read, in sequencing orientation."""
    left_clip, right_clip = map(
        "coalesce(try_cast(regexp_extract(cigar, '{}') AS int), 0)".format,
        ("^([0-9]+)S", "([0-9]+)S$"),
    )
    return derive_columns(
        alignments,
        start=f"offset + IF(is_reverse, {right_clip}, {left_clip})",
        stop=f"offset + length(seq) - IF(is_reverse, {left_clip}, {right_clip})",
    )


def _extract_clipped_ends(segments: DataFrame, scores: Scores) -> DataFrame:
    """Return the clipped ends that are long enough to align, as new reads with surrogate keys."""
    clipped_ends_expr = "stack(2, offset, left(seq, start - offset), stop, substr(seq, stop - offset + 1)) AS (offset, seq)"
    alignable_ends = segments.selectExpr("owner", clipped_ends_expr).filter(
        f"length(seq) * {scores.match} >= {scores.min_score}"
    )
    surrogate_key = {
        "file_name": "string(spark_partition_id())",
        "read_no": f"monotonically_increasing_id() % {_ROWS_PER_TASK}",
    }
    return stage(derive_columns(alignable_ends, **surrogate_key), "leftovers")


def align_in_segments(
    reads: DataFrame, genome: Genome, scores: Scores = Scores()
) -> tuple[DataFrame, DataFrame]:
    """Return all reads as ``align_locally`` does, and the ``segments`` of the reads that have more than one.

    The primary segment comes first, followed by the others in read order. Each scores at least as high as any anchored
    alignment of the fragment left by the better segments, and its ``mapq`` is based on that fragment alone.
    """
    index = indexed(genome, scores.min_match)
    alignments = []
    fragments = derive_columns(reads, owner="struct(file_name, read_no)", offset="0")
    for iteration in count():
        alignments.append(
            stage(
                derive_columns(
                    _with_read_interval(align_locally(fragments, index, scores)),
                    turn=str(iteration),
                ),
                "segments",
            )
        )
        fragments = _extract_clipped_ends(alignments[-1].filter("clipped > 0"), scores)
        if fragments.isEmpty():
            break
    segments = (
        rows.filter("clipped + turn > 0").selectExpr(
            "owner.*", f"{_SEGMENT} AS segment"
        )
        for rows in alignments
    )
    segments_by_read = reduce(DataFrame.union, segments).groupBy("file_name", "read_no")
    return alignments[0], segments_by_read.agg(
        *named_columns(segments="sort_array(collect_list(segment))")
    ).filter("size(segments) > 1")


def _segment_cigar_expr(segment: str, clip_op: str) -> str:
    """Build the SQL expression for a segment's CIGAR, clipping the rest of the ``size``-base read with ``clip_op``."""
    clip_lengths = (f"{segment}.start", f"size - {segment}.stop")
    head, tail = (
        f"IF({length} > 0, concat({length}, '{clip_op}'), '')"
        for length in clip_lengths
    )
    return f"IF({segment}.is_reverse, concat({tail}, {segment}.core, {head}), concat({head}, {segment}.core, {tail}))"


def with_supplementary(
    records: DataFrame, split_reads: DataFrame, tags: str
) -> DataFrame:
    """Add a supplementary record to the primary ``records`` for each non-primary segment in ``split_reads``.

    A supplementary record has the supplementary flag, the primary's mate fields, a ``tlen`` of 0, and ``tags`` computed
    from its own alignment metrics. It is hard-clipped to its own bases, so a read's storage doesn't grow with its
    number of records. ``part`` numbers a read's records, and each one lists the others in its SA tag.
    """
    joined = derive_columns(
        records.join(split_reads, ["file_name", "read_no"], "left"), size="length(seq)"
    )
    exploded = derive_columns(
        joined.selectExpr("*", "posexplode_outer(segments) AS (part, own)"),
        part="coalesce(part, 0)",
    )
    segment_start = f"IF({flags.IS_REVERSE}, size - own.stop, own.start) + 1"
    supplementary_fields = {
        "flag": f"({flags.with_bit(flags.REVERSE, 'own.is_reverse')}) | {flags.SUPPLEMENTARY}",
        "cigar": _segment_cigar_expr("own", "H"),
        "tlen": "0L",
        **{name: f"own.{name}" for name in ("contig", "pos")},
        **{name: f"int(own.{name})" for name in ("mapq", "score", "mismatches")},
        **{
            name: f"substr({name}, {segment_start}, own.stop - own.start)"
            for name in ("seq", "qual")
        },
    }
    overrides = {
        name: f"IF(part > 0, {value}, {name})"
        for name, value in supplementary_fields.items()
    }
    rewritten = derive_columns(
        exploded,
        turns=f"part > 0 AND own.is_reverse != {flags.IS_REVERSE}",
        **overrides,
    )

    sa_entry = f"one.contig, one.pos, IF(one.is_reverse, '-', '+'), {_segment_cigar_expr('one', 'S')}, one.mapq, one.edits"
    sa_entries = f"transform(filter(segments, (one, i) -> i != part), one -> concat_ws(',', {sa_entry}) || ';')"
    tags_expr = f"IF(segments IS NULL, tags, array_append({tags}, 'SA:Z:' || array_join({sa_entries}, '')))"
    return derive_columns(
        rewritten, tags=tags_expr, **orient_to_strand("turns")
    ).select(*records.columns, "part")
