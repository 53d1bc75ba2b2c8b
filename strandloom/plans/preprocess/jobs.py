"""Validate, filter, repair and tag alignment records."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.bounded import broadcast_lookup_table
from strandloom.counters import counted
from strandloom.functions import cigar, derive_columns, named_columns
from strandloom.functions.flags import IS_PRIMARY
from strandloom.functions.quality import encoding_name
from strandloom.functions.text import literal
from strandloom.operators.cleaning import clean
from strandloom.operators.contigs import REGION_ORDER, with_contig_idx, with_contigs
from strandloom.operators.filters import (
    VALIDATION_CHECKS,
    PairMode,
    with_read_and_mate_contigs,
    with_validation_errors,
)
from strandloom.operators.mates import describe_pairs, gather_extents
from strandloom.operators.qualities import infer_encodings, mark_failures, repair
from strandloom.operators.read_groups import TAGS_TEXT, ReadGroup, replace_read_group
from strandloom.plans.regions.options import DEFAULT_ROUTING, Routing
from strandloom.session import run_concurrently
from strandloom.sinks.output import HEADER, Output
from strandloom.sinks.sam import Header
from strandloom.sources.inputs import Inputs, Source


def alignment_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each record's read length, reference span, end position and unclipped 5-prime position."""
    return derive_columns(
        Inputs(spark, source).alignments_once(),
        is_placed=cigar.IS_PLACED,
        span=cigar.REFERENCE_SPAN,
    ).selectExpr(
        "rec_id",
        f"{cigar.READ_LENGTH} AS read_length",
        "span",
        f"{IS_PRIMARY} AS is_primary",
        "is_placed",
        "IF(is_placed, pos + span - 1, NULL) AS end_pos",
        f"IF(is_placed, {cigar.UNCLIPPED_FIVE_PRIME_POS}, NULL) AS five_prime",
    )


def validate_alignments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate records against the SAM format and sequence dictionary, and return one row per validation error.

    Valid records are written to ``sound`` and invalid records to ``faulty``.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    records = inputs.alignments_once()
    validated, counters = counted(
        with_validation_errors(
            with_read_and_mate_contigs(records, inputs.contigs)
        ).select(*records.columns, "problems"),
        records="count(*)",
        **{
            check_name: f"count_if(array_contains(problems, '{check_name}'))"
            for check_name in VALIDATION_CHECKS
        },
    )
    _, invalid_records = out.sift(
        validated, "sound", "size(problems) = 0", rejects="faulty"
    )
    out.report(**counters.get)
    return invalid_records.selectExpr("rec_id", "explode(problems) AS problem")


def filter_alignments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    mode: PairMode = PairMode.KEEP_SPLIT,
) -> DataFrame:
    """Return each record's filter result for all three modes, and write records that pass ``mode`` to ``kept``."""
    records = Inputs(spark, source).alignments
    out = Output.create(spark, output)
    out.table(records.filter(PairMode(mode).keeps), "kept")
    return records.select(
        "rec_id",
        *named_columns(
            **{pair_mode.value: pair_mode.verdict for pair_mode in PairMode}
        ),
    )


def repair_qualities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Convert base qualities to Phred+33 in each region whose first read uses Phred+64.

    A record whose scores would become negative is flagged as ``failed`` and goes to ``quarantine`` unchanged;
    all others go to ``records``.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    routed = routing.alignments(inputs)
    encodings = infer_encodings(
        with_contig_idx(routed, inputs.contigs), "region_id", [*REGION_ORDER, "rec_id"]
    )
    flagged = mark_failures(
        routed.join(
            broadcast_lookup_table(encodings.select("region_id", "is_illumina")),
            "region_id",
        )
    )
    valid_records, failed_records = out.sift(repair(flagged), "records", "NOT failed")
    encoding_expr = f"{encoding_name('is_illumina')} AS encoding"
    return valid_records.union(failed_records).selectExpr(
        "region_id", "rec_id", encoding_expr, "failed", "qual"
    )


def clean_alignments(spark: SparkSession, source: Source) -> DataFrame:
    """Soft-clip alignments that run past their contig's end, and zero the mapping quality of unmapped reads."""
    inputs = Inputs(spark, source)
    return clean(with_contigs(inputs.alignments_once(), inputs.contigs)).select(
        "rec_id", "mapq", "cigar", "clipped"
    )


def set_read_group(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    read_group: str = "",
) -> DataFrame:
    """Assign all records to one read group, given as ``key:value`` options, and write them with a matching header."""
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    group = ReadGroup.parse(read_group)
    tagged = replace_read_group(
        derive_columns(inputs.alignments_once(), old_read_group="read_group"), group
    )

    def write_header() -> None:
        contigs = inputs.contigs if inputs.has("dictionary", "dict_lines") else None
        out.note(HEADER, Header.of(contigs, [group.header_line], "unsorted").text)

    written, _ = run_concurrently(
        spark, lambda: out.table(tagged, "records"), write_header
    )
    group_fields = {
        "platform": group.platform,
        "platform_unit": group.platform_unit,
        "sample_name": group.sample,
    }
    return written.select(
        "rec_id",
        "old_read_group",
        "read_group",
        "lib",
        *named_columns(
            **{name: literal(value) for name, value in group_fields.items()},
            tags=TAGS_TEXT,
        ),
    )


def pair_mates(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each fragment's mates across input files and report the pair's status and insert size."""
    pairs = describe_pairs(gather_extents(Inputs(spark, source).alignments_once()))
    return pairs.select(
        "read_name", "first_rec_id", "second_rec_id", "status", "insert_size", "repeats"
    )
