"""Streaming jobs for line-based text formats: FASTQ, VCF and gene counts."""

from pyspark.sql import DataFrame, SparkSession

from strandloom import storage
from strandloom.functions import named_columns
from strandloom.operators.genes import max_counts_by_gene
from strandloom.operators.variants import best_calls
from strandloom.session import run_concurrently
from strandloom.sinks.output import QUARANTINE
from strandloom.sources import fastq, vcf
from strandloom.sources.counts import parse_counts
from strandloom.sources.inputs import Source
from strandloom.streaming.arrivals import arriving_lines, open_stream

_ALLELES = ("ref_allele", "alt_allele")


def stream_count_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert incoming count files into a table of the maximum count per gene."""
    inputs, out = open_stream(spark, source, output)

    def merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("gene_id").agg(
            *named_columns(max_count="max(max_count)", valid_lines="sum(valid_lines)")
        )

    stream = arriving_lines(out, inputs.paths.counts, lambda: inputs.count_lines)
    return stream.publish(
        stream.upsert_all(
            "counts", lambda lines: max_counts_by_gene(parse_counts(lines)), merge
        )
    )


def stream_best_variants(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert each completed task's variant calls into a table of the best call per position.

    Malformed lines and calls on unknown contigs are written to ``quarantine``.
    """
    inputs, out = open_stream(spark, source, output)
    stream = arriving_lines(out, inputs.paths.vcf, lambda: inputs.vcf_lines)

    def select_best_calls(lines: DataFrame) -> DataFrame:
        return best_calls(vcf.parse_vcf(lines, inputs.contigs), _ALLELES)

    table = stream.table(
        "best_calls",
        select_best_calls,
        lambda calls: best_calls(calls, _ALLELES, weight="calls"),
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        rejected_lines = vcf.unusable_lines(vcf.parse_vcf(lines, inputs.contigs))
        run_concurrently(
            lines.sparkSession,
            lambda: table.upsert(select_best_calls(lines), batch_id),
            lambda: storage.publish_once(
                spark,
                out / f"{QUARANTINE}/batch={batch_id}",
                rejected_lines.write.parquet,
            ),
        )

    stream.for_each_batch(process_batch)
    return stream.publish(
        table.read().select(
            "contig", "pos", *_ALLELES, "qual", "file_name", "line_no", "calls"
        )
    )


def _aggregate_read_counts(reads: DataFrame) -> DataFrame:
    return reads.groupBy("file_name", "status").agg(
        *named_columns(read_count="count(*)", bases="coalesce(sum(length(seq)), 0L)")
    )


def _merge_read_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("file_name", "status").agg(
        *named_columns(read_count="sum(read_count)", bases="sum(bases)")
    )


def stream_fastq_intake(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assemble and validate reads from FASTQ lines that may arrive out of order, and count them by file and status.

    Valid reads are appended to ``reads`` and invalid ones to ``quarantine``. Reads with missing lines are buffered
    in ``incomplete`` and retried in the next batch; until then they are counted as incomplete.
    """
    inputs, out = open_stream(spark, source, output)
    stream = arriving_lines(out, inputs.paths.fastq, lambda: inputs.fastq_lines)
    table = stream.table(
        "tally",
        lambda lines: _aggregate_read_counts(fastq.assemble_reads(lines)),
        _merge_read_counts,
    )
    schema = fastq.assemble_reads(stream.no_rows).schema
    target_expr = f"CASE status WHEN 'ok' THEN 'reads' WHEN 'incomplete' THEN 'incomplete' ELSE '{QUARANTINE}' END"

    def load_batch(batch_id: int, *datasets: str) -> DataFrame:
        return storage.read_table(
            spark,
            schema,
            *(out / f"{name}/batch={batch_id}" for name in datasets if batch_id >= 0),
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        reads = fastq.assemble_reads(
            lines.union(
                fastq.get_invalid_read_lines(load_batch(batch_id - 1, "incomplete"))
            )
        )
        targets = {
            name: out / f"{name}/batch={batch_id}"
            for name in ("reads", QUARANTINE, "incomplete")
        }
        storage.publish_parts(reads, target_expr, targets)
        table.upsert(
            _aggregate_read_counts(load_batch(batch_id, "reads", QUARANTINE)), batch_id
        )

    stream.for_each_batch(process_batch)
    return stream.publish(
        table.read().union(
            _aggregate_read_counts(load_batch(table.batch_count() - 1, "incomplete"))
        )
    )
