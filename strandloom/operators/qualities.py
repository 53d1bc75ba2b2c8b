"""Detect and convert legacy quality encodings, and profile quality scores."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.bounded import broadcast_lookup_table
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.arrays import code_points, places, tally, text_lengths
from strandloom.functions.quality import (
    AS_SANGER,
    HIGHEST_SANGER_SCORE,
    ILLUMINA_OFFSET,
    IS_UNFIXABLE,
    LOOKS_ILLUMINA,
    SANGER_OFFSET,
    encoding_name,
)


def infer_encodings(
    records: DataFrame, group_column: str, order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Infer ``is_illumina`` from each group's first record with qualities; count ``records`` and repair ``failures``.

    The first record is selected with ``min``, which allows partial aggregation before the shuffle. ``extra_aggs``
    are computed in the same pass.
    """
    first_record = f"min(struct({', '.join(order)}, {LOOKS_ILLUMINA} AS looks_illumina)) FILTER (WHERE qual != '')"
    group_stats = records.groupBy(group_column).agg(
        *named_columns(
            is_illumina=f"coalesce(({first_record}).looks_illumina, false)",
            records="count(*)",
            unfixable=f"count_if({IS_UNFIXABLE})",
            **extra_aggs,
        )
    )
    return group_stats.selectExpr(
        group_column,
        "is_illumina",
        "records",
        "IF(is_illumina, unfixable, 0L) AS failures",
        *extra_aggs,
    )


def mark_failures(records: DataFrame) -> DataFrame:
    """Add ``failed``, which is true for ``is_illumina`` records whose conversion would produce a negative score."""
    return derive_columns(
        records, failed=f"is_illumina AND coalesce({IS_UNFIXABLE}, false)"
    )


def repair(records: DataFrame) -> DataFrame:
    """Convert Illumina ``qual`` to Sanger encoding in the output of ``mark_failures``, skipping ``failed`` rows."""
    return derive_columns(
        records, qual=f"IF(is_illumina AND NOT failed, {AS_SANGER}, qual)"
    )


def _score_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = code_points(batch["qual"])
        lengths = text_lengths(batch["qual"])
        ranges = batch.drop_columns("qual")
        for name, ufunc in (("lowest", np.minimum), ("highest", np.maximum)):
            code = ufunc.reduceat(codes, np.cumsum(lengths) - lengths).astype(np.int32)
            ranges = ranges.append_column(name, pa.array(code - SANGER_OFFSET))
        yield ranges


def encoding_by_file(records: DataFrame) -> DataFrame:
    """Infer each file's encoding from its first record, and summarize how consistent its records are with it."""
    ranges = (
        records.filter("qual != ''")
        .select("file_name", "rec_id", "qual")
        .mapInArrow(
            _score_ranges, "file_name string, rec_id bigint, lowest int, highest int"
        )
    )
    return ranges.groupBy("file_name").agg(
        *named_columns(
            encoding=encoding_name(f"min_by(highest, rec_id) > {HIGHEST_SANGER_SCORE}"),
            records="count(*)",
            illumina_records=f"count_if(highest > {HIGHEST_SANGER_SCORE})",
            unfixable_records=f"count_if(lowest < {ILLUMINA_OFFSET - SANGER_OFFSET})",
            min_score="min(lowest)",
            max_score="max(highest)",
        )
    )


def _count_bases_by_cycle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = text_lengths(batch["qual"])
        offsets, mates = (
            np.repeat(batch[name].to_numpy().astype(np.uint8), lengths)
            for name in ("offset", "mate")
        )
        is_uncalled = np.isin(code_points(batch["seq"]), list(b"Nn"))
        keys, base_counts, uncalled_counts = tally(
            is_uncalled, places(lengths), code_points(batch["qual"]), mates, offsets
        )
        yield pa.record_batch(
            [*keys, base_counts, uncalled_counts],
            ["place", "code", "mate", "offset", "bases", "uncalled"],
        )


def profile_cycles(reads: DataFrame) -> DataFrame:
    """Compute quality score statistics and uncalled base counts per encoding, mate and cycle.

    Each file's encoding is inferred from its first read. Bases are pre-aggregated within each task to avoid
    exploding to one row per base.
    """
    offset_expr = (
        f"IF(min_by({LOOKS_ILLUMINA}, read_no), {ILLUMINA_OFFSET}, {SANGER_OFFSET})"
    )
    offsets = broadcast_lookup_table(
        reads.groupBy("file_name").agg(*named_columns(offset=offset_expr))
    )
    schema = "place bigint, code bigint, mate bigint, offset bigint, bases bigint, uncalled bigint"
    partial_counts = (
        reads.join(offsets, "file_name")
        .select("offset", "mate", "seq", "qual")
        .mapInArrow(_count_bases_by_cycle, schema)
    )
    group_keys = named_columns(
        encoding=encoding_name(f"offset = {ILLUMINA_OFFSET}"),
        mate="int(mate)",
        cycle="int(place + 1)",
    )
    return partial_counts.groupBy(*group_keys).agg(
        *named_columns(
            bases="sum(bases)",
            mean_score="sum((code - offset) * bases) / sum(bases)",
            min_score="int(min(code - offset))",
            max_score="int(max(code - offset))",
            uncalled="sum(uncalled)",
        )
    )
