"""Shared ingestion for multi-step jobs: parse text once, quarantine invalid records, and collect counters."""

from pyspark.sql import DataFrame

from strandloom.counters import counted
from strandloom.sinks.output import QUARANTINE, Output
from strandloom.sources import fastq
from strandloom.sources.line_groups import Text
from strandloom.sources.sam import parse_sam, sam_records
from strandloom.storage import publish_once, stage


def _quarantine(df: DataFrame, out: Output, category: str) -> None:
    publish_once(out.spark, out / f"{QUARANTINE}/{category}", df.write.parquet)


def ingest_fastq_text(
    text: Text, out: Output, paired: bool
) -> tuple[DataFrame, dict[str, int]]:
    """Parse FASTQ text and return the valid reads (as pairs if ``paired``) and counters; quarantine the rest."""
    parsed = (fastq.assemble_pairs if paired else fastq.assemble_reads)(text)
    invalid_count_expr = "coalesce(sum((size(array_compact(coalesce(raw_lines, array()))) + 3) div 4), 0L)"
    valid_count_expr = f"count_if(status = 'ok') * {2 if paired else 1}"
    parsed, counters = counted(
        parsed,
        reads_in=f"{valid_count_expr} + {invalid_count_expr}",
        quarantined_reads=invalid_count_expr,
    )
    staged = stage(parsed, "fastq")
    _quarantine(staged.filter("status != 'ok'"), out, "bad_reads")
    return staged.filter("status = 'ok'").drop("status", "raw_lines"), counters.get


def ingest_sam_lines(lines: DataFrame, out: Output) -> tuple[DataFrame, dict[str, int]]:
    """Parse SAM lines and return the valid records and counters; quarantine malformed lines."""
    parsed, counters = counted(
        parse_sam(lines), lines_in="count(*)", malformed="count_if(NOT is_valid)"
    )
    staged = stage(parsed, "sam")
    _quarantine(
        staged.filter("NOT is_valid").select(*lines.columns), out, "malformed_lines"
    )
    return sam_records(staged), counters.get
