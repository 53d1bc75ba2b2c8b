"""Sort, index and convert alignment records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom import storage
from strandloom.bounded import collect_metadata
from strandloom.counters import counted
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.bases import orient_to_strand
from strandloom.functions.cigar import END_POS, IS_PLACED
from strandloom.functions.flags import IS_REVERSE
from strandloom.operators.contigs import COORDINATE_ORDER, with_contig_idx
from strandloom.operators.filters import with_read_and_mate_contigs
from strandloom.operators.intervals import stretches
from strandloom.operators.mates import gather_mates
from strandloom.operators.sorting import sort_globally
from strandloom.session import run_concurrently
from strandloom.sinks.bam import (
    COMPRESSION_LEVEL,
    FILE_PER_TASK,
    split_for_bam,
    write_bam,
    write_indexed_bam,
)
from strandloom.sinks.fastq import PAIR_TEXT
from strandloom.sinks.ordered import read_written_lines, write_lines, write_numbered
from strandloom.sinks.output import HEADER, Output
from strandloom.sinks.sam import SAM_LINE, Header
from strandloom.sources.bam import read_bam
from strandloom.sources.inputs import Inputs, Source
from strandloom.sources.schemas import ALIGNMENTS, SAM_FIELDS

# An index window is 16,384 bases wide, as in the linear index of a BAM file.
WINDOW_BITS = 14

_ORDER = (*COORDINATE_ORDER, "rec_id")


def _build_header(inputs: Inputs) -> Header:
    return Header.of(
        *run_concurrently(
            inputs.spark, lambda: inputs.contigs, lambda: inputs.read_group_lines
        )
    )


def _write_sorted(inputs: Inputs, out: Output) -> DataFrame:
    records = with_contig_idx(inputs.alignments, inputs.contigs)
    written, _ = run_concurrently(
        inputs.spark,
        lambda: write_numbered(records, out / "records", _ORDER),
        lambda: out.note(HEADER, _build_header(inputs).text),
    )
    return written


def coordinate_sort(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Globally sort records from all input files by coordinate and write them with a header declaring that order."""
    written = _write_sorted(Inputs(spark, source), Output.create(spark, output))
    return written.select("rec_id", "sort_no", "contig_idx", "contig", "pos")


def alignment_index(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write sorted records and an ``index`` that maps each genomic window to its range of overlapping records."""
    out = Output.create(spark, output)
    mapped = _write_sorted(Inputs(spark, source), out).filter(
        f"contig_idx IS NOT NULL AND {IS_PLACED}"
    )
    index = (
        derive_columns(
            derive_columns(mapped, end_pos=END_POS),
            window_no=stretches(WINDOW_BITS, "pos - 1", "end_pos - 1"),
        )
        .groupBy("contig", "window_no")
        .agg(
            *named_columns(
                records="count(*)",
                starting_records=f"count_if(shiftright(pos - 1, {WINDOW_BITS}) = window_no)",
                first_sort_no="min(sort_no)",
                last_sort_no="max(sort_no)",
                parts="collect_set(part)",
            )
        )
    )
    return out.table(index, "index").drop("parts")


def read_locus(
    spark: SparkSession, folder: str, contig: str, start: int, end: int
) -> DataFrame:
    """Read records overlapping a closed interval from ``alignment_index`` output, using the index to prune files."""
    windows = spark.read.parquet(f"{folder}/index").filter(
        (F.col("contig") == contig)
        & F.col("window_no").between(
            (start - 1) >> WINDOW_BITS, (end - 1) >> WINDOW_BITS
        )
    )
    part_files = collect_metadata(
        windows.selectExpr("explode(parts) AS part").distinct(), "files"
    )["part"].to_pylist()
    records = storage.read_table(
        spark,
        ALIGNMENTS,
        *(f"{folder}/records/{part_file}" for part_file in part_files),
    )
    return records.filter(F.col("contig") == contig).filter(
        f"pos <= {end} AND {IS_PLACED} AND {END_POS} >= {start}"
    )


def write_sam(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all records to ``sam`` as coordinate-sorted SAM text and return the non-header lines."""
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    header = _build_header(inputs).text
    write_lines(
        with_contig_idx(inputs.alignments, inputs.contigs),
        out / "sam",
        _ORDER,
        SAM_LINE,
        ".sam",
        header,
    )
    return read_written_lines(spark, out / "sam")


def export_bam(
    inputs: Inputs, out: Output, level: int = COMPRESSION_LEVEL, indexed: bool = False
) -> str:
    """Write BAM files as in ``bam_round_trip`` and return their directory without reading them back."""
    header = _build_header(inputs)
    folder = out / "bam"
    records = with_read_and_mate_contigs(inputs.alignments, inputs.contigs)
    # Validate after sorting so the checks don't run during Spark's range-partition sampling pass.
    valid_records, _ = split_for_bam(sort_globally(records, _ORDER), sound_only=True)
    write = (
        partial(write_indexed_bam, file=FILE_PER_TASK, piece="''")
        if indexed
        else write_bam
    )
    _, quarantined_count = run_concurrently(
        inputs.spark,
        lambda: write(valid_records, header, folder, level=level),
        lambda: out.set_aside(split_for_bam(records, sound_only=True)[1]),
    )
    out.report(left_out=quarantined_count)
    return folder


def bam_round_trip(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    compression_level: int = COMPRESSION_LEVEL,
    indexed: bool = False,
) -> DataFrame:
    """Write coordinate-sorted BAM files to ``bam``, then read them back and return the decoded records.

    Records that are invalid or not representable in BAM go to ``quarantine``. If ``indexed``, each file gets a ``.bai``.
    """
    folder = export_bam(
        Inputs(spark, source), Output.create(spark, output), compression_level, indexed
    )
    files = [
        entry
        for entry in storage.list_files(spark, folder)
        if entry.name.endswith(".bam")
    ]
    return read_bam(spark, files, columns=[*SAM_FIELDS, "read_group"])


def alignments_to_fastq(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export aligned pairs to ``fastq`` as interleaved FASTQ in their original orientation, for realignment.

    Fragments with a missing mate, sequence or quality string go to ``left_out``.
    """
    out = Output.create(spark, output)
    fragments = gather_mates(
        Inputs(spark, source).alignments_once(),
        *named_columns(**orient_to_strand(IS_REVERSE)),
    ).selectExpr(
        "read_name",
        "mate1.seq AS seq1",
        "mate1.qual AS qual1",
        "mate2.seq AS seq2",
        "mate2.qual AS qual2",
    )
    is_complete = "seq1 != '' AND qual1 != '' AND seq2 != '' AND qual2 != ''"
    fragments, counters = counted(
        fragments,
        pairs=f"count_if({is_complete})",
        names_left_out=f"count_if(({is_complete}) IS NOT TRUE)",
    )
    pairs, _ = out.sift(fragments, "pairs", is_complete, rejects="left_out")
    write_lines(pairs, out / "fastq", [], PAIR_TEXT, ".fq")
    out.report(**counters.get)
    return pairs.selectExpr(
        "read_name", "stack(2, 1, seq1, qual1, 2, seq2, qual2) AS (mate, seq, qual)"
    )
