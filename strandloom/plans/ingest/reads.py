"""Read FASTQ and SAM text."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom import storage
from strandloom.counters import counted
from strandloom.functions import named_columns
from strandloom.functions.text import LINE_BYTES
from strandloom.operators.numbering import with_exclusive_prefix_sums
from strandloom.session import run_concurrently
from strandloom.sinks.block_text import write_block_files
from strandloom.sinks.fastq import FIRST_MATE_TEXT, NUMBERED_PAIR_TEXT, SECOND_MATE_TEXT
from strandloom.sinks.ordered import write_parallel_lines
from strandloom.sinks.output import Output
from strandloom.sources import fastq, sam
from strandloom.sources.inputs import Inputs, Paths, Source
from strandloom.sources.lines import aggregate_lines_by_file


def read_fastq(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse interleaved FASTQ into one row per read, with its mate number and validation status.

    Valid reads go to ``reads``; invalid reads go to ``quarantine`` with their raw lines.
    """
    out = Output.create(spark, output)
    reads, counters = counted(
        fastq.assemble_reads(Inputs(spark, source).fastq),
        reads_in="count(*)",
        bad_reads="count_if(status != 'ok')",
    )
    valid_reads, invalid_reads = out.sift(reads, "reads", "status = 'ok'")
    out.report(**counters.get)
    return valid_reads.union(invalid_reads).drop("raw_lines")


def split_mates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deinterleave FASTQ into ``mate1`` and ``mate2`` for aligners that require two files, and return the pairs.

    Part files with the same name contain the same pairs in the same order. An invalid read, missing mate or name
    mismatch sends only the affected pair to ``quarantine`` and never shifts subsequent pairs.
    """
    out = Output.create(spark, output)
    parsed, counters = counted(
        fastq.assemble_pairs(Inputs(spark, source).fastq),
        pairs="count_if(status = 'ok')",
        broken_pairs="count_if(status != 'ok')",
    )
    pairs = out.sift(parsed, "pairs", "status = 'ok'")[0].drop("status", "raw_lines")
    write_parallel_lines(
        pairs,
        out.path,
        ["file_name", "pair_no"],
        ".fq",
        mate1=FIRST_MATE_TEXT,
        mate2=SECOND_MATE_TEXT,
    )
    out.report(**counters.get)
    return pairs


def chunk_bgzf_fastq(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    chunk_bases: int = 50_000,
) -> DataFrame:
    """Split FASTQ files into gzipped ``chunks`` of about ``chunk_bases`` bases, keeping pairs intact.

    Each BGZF or uncompressed file is read by multiple tasks without being copied. A pair is assigned to a chunk by
    the cumulative base count of the preceding pairs in its file. Reads not in a valid pair go to ``quarantine``.
    Returns the pairs read back from the written chunks.
    """
    if chunk_bases < 1:
        raise ValueError("chunk_bases must be at least 1")
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    parsed = fastq.assemble_pairs(inputs.fastq)
    pairs = parsed.filter("status = 'ok'").drop("status", "raw_lines")
    pairs_with_offsets = with_exclusive_prefix_sums(
        pairs, "pair_no", ["file_name"], bases="length(seq1) + length(seq2)"
    )
    file_name_expr = f"format_string('chunk-%s-%09d.fq.gz', url_encode(file_name), bases div {chunk_bases})"
    chunk_count, quarantined_count = run_concurrently(
        spark,
        lambda: write_block_files(
            pairs_with_offsets,
            out / "chunks",
            file_name_expr,
            ["pair_no"],
            NUMBERED_PAIR_TEXT,
        ),
        lambda: out.set_aside(parsed.filter("status != 'ok'")),
    )
    out.report(chunks=chunk_count, broken_pairs=quarantined_count)
    source_file, chunk_no = (
        f"regexp_extract(file_name, '^chunk-(.*)-([0-9]+)', {group})"
        for group in (1, 2)
    )
    chunk_columns = named_columns(
        file_name=f"url_decode({source_file})",
        chunk_no=f"bigint({chunk_no})",
        sort_no="pair_no + 1",
    )
    written = fastq.parse_valid_pairs(Inputs(spark, Paths(fastq=out / "chunks")).fastq)
    return written.select(*chunk_columns, "read_name", "seq1", "qual1", "seq2", "qual2")


def read_sam(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse SAM text into typed records, one row per non-header line.

    Valid records go to ``records``. Malformed lines are flagged and go to ``quarantine`` instead of failing the job.
    """
    out = Output.create(spark, output)
    parsed, counters = counted(
        sam.parse_sam(Inputs(spark, source).sam_lines),
        lines_in="count(*)",
        malformed="count_if(NOT is_valid)",
    )
    valid, malformed = out.sift(parsed, "records", "is_valid")
    out.report(**counters.get)
    return valid.union(malformed).drop("line_text")


def read_sam_headers(spark: SparkSession, source: Source) -> DataFrame:
    """List all SAM header fields; ``is_job_header`` flags those from the first file in name order."""
    lines = Inputs(spark, source).sam_lines
    first_file = lines.agg(F.min("file_name")).scalar()
    return sam.parse_sam_headers(lines).withColumn(
        "is_job_header", F.col("file_name") == first_file
    )


def _file_sizes(
    inputs: Inputs, file_kind: str, table_count_expr: str, file_count_expr: str
) -> DataFrame:
    """Count lines, bytes and records per file. Only ``table_count_expr`` can use line numbers to count records."""
    size_aggs = {"line_count": "count(*)", "size_bytes": f"sum({LINE_BYTES})"}
    if path := getattr(inputs.paths, file_kind):
        sizes = aggregate_lines_by_file(
            inputs.spark,
            storage.list_files(inputs.spark, path),
            **size_aggs,
            records=file_count_expr,
        )
    else:
        sizes = (
            getattr(inputs, f"{file_kind}_lines")
            .groupBy("file_name")
            .agg(*named_columns(**size_aggs, records=table_count_expr))
        )
    return sizes.selectExpr(
        f"'{file_kind}' AS file_kind", "*", "records = 0 AS is_empty"
    )


def input_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List FASTQ and SAM inputs with their line count, uncompressed size and record count, and flag empty files."""
    inputs, file_stats = Inputs(spark, source), []
    paths = inputs.paths
    if paths.fastq or paths.tables:
        file_stats.append(
            _file_sizes(
                inputs, "fastq", "count_if(line_no % 4 = 0)", "(count(*) + 3) div 4"
            )
        )
    if paths.sam or paths.tables:
        record_count_expr = f"count_if(NOT {sam.IS_HEADER})"
        file_stats.append(
            _file_sizes(inputs, "sam", record_count_expr, record_count_expr)
        )
    if not file_stats:
        raise ValueError(
            "this job needs the input 'fastq' or 'sam', or a folder of tables"
        )
    return reduce(DataFrame.union, file_stats)
