"""Jobs that collect splice junctions from an aligner's first pass or from aligned reads."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions import derive_columns
from strandloom.operators import junctions
from strandloom.operators.contigs import with_contig_idx
from strandloom.session import run_concurrently
from strandloom.sinks.ordered import write_lines, write_numbered
from strandloom.sinks.output import Output
from strandloom.sources.gtf import parse_exons
from strandloom.sources.inputs import Inputs, Source
from strandloom.sources.junctions import parse_junctions
from strandloom.sources.schemas import LAYOUT


def junction_first_pass(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge per-task junction lines and compute the read overhang, for rebuilding a spliced aligner's index.

    The lines are written unchanged to ``junctions``, grouped by contig in sequence dictionary order.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    lines = inputs.junction_lines
    indexed = with_contig_idx(
        derive_columns(lines, contig=r"substring_index(line_text, '\t', 1)"),
        inputs.contigs,
    )
    indexed = indexed.selectExpr(
        *lines.columns, "coalesce(contig_idx, -1) AS contig_idx"
    )
    sort_keys = ["contig_idx", "file_name", "line_no"]
    numbered, overhang, line_count, _ = run_concurrently(
        spark,
        lambda: write_numbered(indexed, out / "table", sort_keys),
        lambda: junctions.longest_overhang(inputs.fastq_lines),
        lines.count,
        lambda: write_lines(indexed, out / "junctions", sort_keys, "line_text", ".tab"),
    )
    out.report(junction_lines=line_count, overhang=overhang)
    return numbered.selectExpr(
        "file_name",
        "line_no",
        "sort_no",
        "contig_idx",
        "line_text",
        f"{overhang} AS overhang",
    )


def junction_support(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Sum each junction's read support across tasks and classify its intron as annotated or novel."""
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    parsed = parse_junctions(inputs.junction_lines)
    out.report(
        malformed=out.set_aside(
            parsed.filter("NOT is_valid").select(*inputs.junction_lines.columns)
        )
    )
    return junctions.sum_support(
        parsed.filter("is_valid"), parse_exons(inputs.gtf_lines)
    )


def spliced_read_junctions(spark: SparkSession, source: Source) -> DataFrame:
    """Extract junctions from the CIGAR N operations of aligned reads, for use when no first-pass output exists."""
    return junctions.extract_junctions(
        Inputs(spark, source).alignments_once("read_name", *LAYOUT)
    )
