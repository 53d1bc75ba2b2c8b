"""Extract and aggregate splice junctions, the introns that reads skip."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.cigar import ALIGNED_OPS, IS_PLACED, operations, total_length
from strandloom.functions.flags import CONFIDENT_MAPQ, IS_PRIMARY
from strandloom.operators.intervals import gaps_between

JUNCTION_KEY = ("contig", "start_pos", "end_pos")


def longest_overhang(fastq_lines: DataFrame) -> int:
    """Return the maximum possible junction overhang: the length of the longest sequence or quality line minus one."""
    return (
        fastq_lines.filter("line_no % 2 = 1")
        .selectExpr("greatest(max(length(line_text)) - 1, 0)")
        .first()[0]
    )


def sum_support(junctions: DataFrame, exons: DataFrame) -> DataFrame:
    """Aggregate read support per junction, setting ``is_annotated`` if it matches an intron of any transcript."""
    per_file = junctions.groupBy(*JUNCTION_KEY, "file_name").agg(
        *named_columns(
            unique_reads="sum(unique_reads)",
            multi_reads="sum(multi_reads)",
            overhang="max(overhang)",
        )
    )
    support = per_file.groupBy(*JUNCTION_KEY).agg(
        *named_columns(
            files="count(*)",
            unique_reads="sum(unique_reads)",
            multi_reads="sum(multi_reads)",
            max_overhang="max(overhang)",
        )
    )
    exon_gaps = gaps_between(
        exons.filter("transcript_id IS NOT NULL"), ["contig", "transcript_id"]
    )
    introns = exon_gaps.selectExpr(*JUNCTION_KEY, "true AS is_annotated").distinct()
    return derive_columns(
        support.join(introns, list(JUNCTION_KEY), "left"),
        is_annotated="coalesce(is_annotated, false)",
    )


def extract_junctions(records: DataFrame) -> DataFrame:
    """Return one row per junction (CIGAR N operation) in the mapped primary records, with its read support."""
    spliced = records.filter(f"contains(cigar, 'N') AND {IS_PRIMARY} AND {IS_PLACED}")
    skip_ops = derive_columns(spliced, aligned=total_length(ALIGNED_OPS)).selectExpr(
        "contig", "read_name", "mapq", "aligned", f"inline({operations('N')})"
    )
    per_fragment = (
        derive_columns(skip_ops, end_pos="start_pos + size - 1")
        .groupBy(*JUNCTION_KEY, "read_name")
        .agg(
            *named_columns(
                records="count(*)",
                confident=f"count_if(mapq >= {CONFIDENT_MAPQ})",
                overhang="max(least(aligned_before, aligned - aligned_before))",
            )
        )
    )
    return per_fragment.groupBy(*JUNCTION_KEY).agg(
        *named_columns(
            records="sum(records)",
            fragments="count(*)",
            confident_records="sum(confident)",
            max_overhang="max(overhang)",
        )
    )
