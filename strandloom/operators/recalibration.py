"""Base quality score recalibration (BQSR): compare reported qualities with empirical mismatch rates."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.bounded import broadcast_if_small, collect_metadata
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.arrays import (
    UNKNOWN_BASE_CODE,
    to_base_codes,
    code_points,
    places,
    tally,
    text_lengths,
)
from strandloom.functions.flags import IS_REVERSE
from strandloom.functions.quality import SANGER_OFFSET, is_printable
from strandloom.operators.blocks import (
    IS_USABLE,
    QUAL_FITS_SEQ,
    SEQ_FITS_CIGAR,
    aligned_blocks,
)
from strandloom.operators.genome import genome_tiles, with_genome_pieces

COVARIATES = ("read_group", "score", "cycle")
EMPIRICAL_SCORE = "-10 * log10((mismatches + 1) / (observations + 2))"

# Error probability bounds: at most that of a random base call (3/4), and never zero.
_WORST, _BEST = 0.75, 1e-9
_REPORTED_ERROR_PROBABILITY = f"least(pow(10, -score / 10), {_WORST})"
# Bins of ten cycles, then one bin per power of two for long reads.
_CYCLE_BIN = "IF(cycle < 256, (cycle - 1) div 10, 17 + length(bin(cycle)))"
_CYCLE_BIN_STARTS = (*range(1, 256, 10), *(1 << bits for bits in range(8, 31)))
_PRINTABLE_SCORES = 94
# The quality lookup table sent to every task takes 5 kB per read group.
_MAX_GROUPS = 50_000
# The model's corrections in fitting order: the covariates, and the regularization weight that shrinks the factor to 1.
_CORRECTIONS = (
    ("read_group", 0.01),
    ("read_group, score", 5.0),
    (_CYCLE_BIN, 20.0),
    (f"read_group, {_CYCLE_BIN}", 20.0),
    # Regularizing the finer corrections biases a read group's total, which this final correction restores.
    ("read_group", 1.0),
)


def _count_mismatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = text_lengths(batch["genome"])
        strata = batch["stratum"].dictionary_encode()
        stratum, cycle, step = (
            np.repeat(values.to_numpy(), lengths)
            for values in (strata.indices, batch["cycle"], batch["step"])
        )
        read_bases = to_base_codes(batch["seq"])
        ref_bases = to_base_codes(batch["genome"])
        is_valid = (read_bases != UNKNOWN_BASE_CODE) & (ref_bases != UNKNOWN_BASE_CODE)
        keys = (stratum, code_points(batch["qual"]), cycle + step * places(lengths))
        (stratum, code, cycle), observations, mismatches = tally(
            (read_bases != ref_bases)[is_valid], *(key[is_valid] for key in keys)
        )
        yield pa.record_batch(
            [strata.dictionary.take(stratum), code, cycle, observations, mismatches],
            ["stratum", "code", "cycle", "observations", "mismatches"],
        )


def count_errors(
    records: DataFrame,
    genome: DataFrame,
    known_sites: DataFrame,
    held_out: str = "false",
) -> DataFrame:
    """Count ``observations`` and ``mismatches``, grouped by ``COVARIATES`` and the record predicate ``held_out``.

    Known sites are masked in the genome up front, so aligned blocks need only one join. Bases are pre-aggregated
    within each task, so per-base rows are never materialized or shuffled.
    """
    usable_records = derive_columns(
        records.filter(f"{IS_USABLE} AND {QUAL_FITS_SEQ} AND {SEQ_FITS_CIGAR}"),
        stratum=f"concat_ws(':', string({held_out}), read_group)",
        step=f"IF({IS_REVERSE}, -1Y, 1Y)",
        first_cycle=f"IF({IS_REVERSE}, length(seq), 1)",
    )
    blocks = aligned_blocks(
        usable_records, ["stratum", "step", "first_cycle"], cut=["seq", "qual"]
    )
    segments = with_genome_pieces(
        blocks,
        broadcast_if_small(genome_tiles(genome, masked=known_sites)),
        cut=["seq", "qual"],
    )
    cycle_expr = (
        "int(first_cycle + step * (read_pos - 1 + piece_start - start_pos)) AS cycle"
    )
    partial_counts = segments.selectExpr(
        "stratum", cycle_expr, "step", "seq", "qual", "genome"
    ).mapInArrow(
        _count_mismatches,
        "stratum string, code bigint, cycle bigint, observations bigint, mismatches bigint",
    )
    group_keys = named_columns(
        held_out="startswith(stratum, 'true')",
        read_group="get(split(stratum, ':', 2), 1)",
        score=f"int(code - {SANGER_OFFSET})",
        cycle="int(cycle)",
    )
    return partial_counts.groupBy(*group_keys).agg(
        *named_columns(observations="sum(observations)", mismatches="sum(mismatches)")
    )


def _correction_key(level: int) -> str:
    return f"to_json(struct({level}, {_CORRECTIONS[level][0]}))"


def fit_error_model(counts: DataFrame) -> DataFrame:
    """Fit one ``factor`` per ``correction``; a base's error probability is the reported one times its factors.

    Each factor is the ratio of observed mismatches to those predicted by the preceding factors, shrunk towards 1
    where data is sparse. Counts are aggregated to one row per read group, score and cycle bin before fitting.
    """
    keys = {f"key{level}": _correction_key(level) for level in range(len(_CORRECTIONS))}
    stats = counts.groupBy(*named_columns(**keys)).agg(
        *named_columns(
            seen="sum(mismatches)",
            expected=f"sum(observations * {_REPORTED_ERROR_PROBABILITY})",
        )
    )
    for key, (_, weight) in zip(keys, _CORRECTIONS):
        observed, expected = (
            f"(sum({column}) OVER (PARTITION BY {key}) + {weight}D)"
            for column in ("seen", "expected")
        )
        stats = derive_columns(
            derive_columns(stats, **{f"{key}_factor": f"{observed} / {expected}"}),
            expected=f"expected * {key}_factor",
        )
    stack_args = ", ".join(f"{key}, {key}_factor" for key in keys)
    unpivoted = stats.selectExpr(
        f"stack({len(keys)}, {stack_args}) AS (correction, factor)"
    )
    return unpivoted.groupBy("correction").agg(*named_columns(factor="max(factor)"))


def predict_errors(covariates: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``error_probability`` to rows with the ``COVARIATES`` columns; factors missing from the model default to 1."""

    def apply_correction(df: DataFrame, level: int) -> DataFrame:
        joined = derive_columns(df, correction=_correction_key(level)).join(
            model, "correction", "left"
        )
        return derive_columns(
            joined, error_probability="error_probability * coalesce(factor, 1)"
        ).drop(*model.columns)

    predictions = reduce(
        apply_correction,
        range(len(_CORRECTIONS)),
        derive_columns(covariates, error_probability=_REPORTED_ERROR_PROBABILITY),
    )
    return derive_columns(
        predictions,
        error_probability=f"least(greatest(error_probability, {_BEST}), {_WORST})",
    )


def _build_quality_lookup(
    records: DataFrame, model: DataFrame
) -> tuple[pa.Array, np.ndarray]:
    """Return the read groups in ``records`` and recalibrated quality codes indexed by read group, score and cycle bin."""
    grid = derive_columns(
        records.select("read_group").distinct(),
        score=f"explode(sequence(0, {_PRINTABLE_SCORES - 1}))",
    )
    predictions = predict_errors(
        derive_columns(grid, cycle=f"explode(array{_CYCLE_BIN_STARTS})"), model
    )
    qual_char = (
        f"char({SANGER_OFFSET} + int(rint(-10 * log10(error_probability)))) AS letter"
    )
    qual_chars = f"array_join(sort_array(collect_list(struct(score, cycle, {qual_char}))).letter, '')"
    table = collect_metadata(
        predictions.groupBy("read_group").agg(*named_columns(letters=qual_chars)),
        "read groups",
        _MAX_GROUPS,
    )
    codes = code_points(table["letters"].combine_chunks())
    return table["read_group"].combine_chunks(), codes.reshape(
        -1, _PRINTABLE_SCORES, len(_CYCLE_BIN_STARTS)
    )


def recalibrate(records: DataFrame, model: DataFrame) -> DataFrame:
    """Replace the scores in each printable ``qual`` with the model's, and mark those records as ``recalibrated``."""
    group_names, quality_lookup = _build_quality_lookup(records, model)

    @F.arrow_udf("string")
    def recalibrate_quals(
        quals: pa.Array, read_groups: pa.Array, is_reverse: pa.Array
    ) -> pa.Array:
        lengths = text_lengths(quals)
        base_index = places(lengths)
        reverse_mask = np.repeat(is_reverse.to_numpy(zero_copy_only=False), lengths)
        cycle = np.where(
            reverse_mask, np.repeat(lengths, lengths) - base_index, base_index + 1
        )
        bin_by_cycle = (
            np.searchsorted(
                _CYCLE_BIN_STARTS, np.arange(lengths.max(initial=0) + 1), side="right"
            )
            - 1
        )
        group_index = np.repeat(
            pc.index_in(read_groups, group_names).to_numpy(), lengths
        )
        codes = quality_lookup[
            group_index, code_points(quals) - SANGER_OFFSET, bin_by_cycle[cycle]
        ]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(lengths), pa.py_buffer(offsets), pa.py_buffer(codes)
        )

    flagged_records = derive_columns(
        records, recalibrated=f"coalesce({is_printable()}, false)"
    )
    new_qual = recalibrate_quals(
        F.expr("IF(recalibrated, qual, '')"), "read_group", F.expr(IS_REVERSE)
    )
    return flagged_records.withColumn(
        "qual", F.when(F.col("recalibrated"), new_qual).otherwise(F.col("qual"))
    )
