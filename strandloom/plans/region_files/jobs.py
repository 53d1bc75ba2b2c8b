"""Entry points of the region pipeline, one per input type."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from strandloom import storage
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.extension import Scores
from strandloom.functions.fitting import UNGAPPED, Scoring
from strandloom.functions.flags import DUPLICATE, has
from strandloom.operators.aligners import MEASURES, RECORD_KEY, Aligner
from strandloom.operators.contigs import with_contig_idx
from strandloom.operators.filters import PairMode, count_filter_outcomes
from strandloom.operators.read_groups import TAGS_TEXT, ReadGroup, replace_read_group
from strandloom.operators.routing import route
from strandloom.plans.align.options import AlignmentMethod
from strandloom.plans.ingest.intake import ingest_fastq_text, ingest_sam_lines
from strandloom.plans.region_files.bams import write_bams_if_complete
from strandloom.plans.region_files.options import RunLimits
from strandloom.plans.region_files.run import RegionFiles, RegionRun
from strandloom.plans.regions.options import DEFAULT_ROUTING, Routing
from strandloom.session import run_concurrently
from strandloom.sinks.output import REPORT, Output
from strandloom.sources.inputs import Inputs, Source

_SAM_KEY = ("file_name", "line_no")

_BED_ROUTING = Routing(PairMode.DROP_SPLIT, split_by_bed=True)
_SINGLE_END_ROUTING = Routing(PairMode.SINGLE_END)
_DEFAULT_RUN_LIMITS = RunLimits()


def _publish_regions(
    run: RegionRun,
    progress: RunLimits,
    read_group_lines: Sequence[str] | None,
    **counters: int,
) -> RegionFiles:
    files = run.publish(progress, read_group_lines, **counters)
    if progress.bam:
        write_bams_if_complete(files)
    return files


def write_aligned_regions(
    inputs: Inputs,
    output: str | None = None,
    routing: Routing = DEFAULT_ROUTING,
    progress: RunLimits = _DEFAULT_RUN_LIMITS,
) -> RegionFiles:
    """Run the ``aligned_to_region_files`` pipeline without reading the output back."""
    out = progress.open(inputs, output, routing=routing)
    run = RegionRun(
        out,
        inputs.alignments,
        ["rec_id"],
        inputs.contigs,
        routing.regions(inputs, out),
        routing.mode,
    )
    return _publish_regions(
        run, progress, inputs.read_group_lines if inputs.bam_files else None
    )


def aligned_to_region_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    progress: RunLimits = _DEFAULT_RUN_LIMITS,
) -> DataFrame:
    """Convert aligned records into one sorted, analysis-ready output per region.

    Records are filtered and routed to regions. Within each region, base qualities are repaired, overhanging
    alignments are clipped, and duplicates are marked. Read groups are preserved.
    """
    records = write_aligned_regions(
        Inputs(spark, source), output, routing, progress
    ).numbered_records()
    return records.select(
        "region_id",
        "rec_id",
        "sort_no",
        "read_name",
        "flag",
        "contig",
        "pos",
        "mapq",
        "cigar",
        "qual",
        "read_group",
    )


def bed_split_to_region_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = _BED_ROUTING,
    progress: RunLimits = _DEFAULT_RUN_LIMITS,
) -> DataFrame:
    """Run ``aligned_to_region_files`` with regions from a BED file, dropping pairs that span two contigs."""
    return aligned_to_region_files(
        spark, source, output, routing=routing, progress=progress
    )


def single_end_to_region_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = _SINGLE_END_ROUTING,
    progress: RunLimits = _DEFAULT_RUN_LIMITS,
) -> DataFrame:
    """Run ``aligned_to_region_files`` in single-end mode, routing each mapped read only by its own position."""
    return aligned_to_region_files(
        spark, source, output, routing=routing, progress=progress
    )


def region_files_restart(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Simulate a restart: stop ``aligned_to_region_files`` halfway, resume it, and summarise each written region."""
    inputs = Inputs(spark, source)
    partial_files = write_aligned_regions(
        inputs, output, routing, RunLimits(waves=2, stop_after_waves=1)
    )
    complete_files = write_aligned_regions(
        inputs, partial_files.out.path, routing, RunLimits(resume=True)
    )
    aggs = named_columns(
        records="count(*)",
        duplicates=f"count_if({has(DUPLICATE)})",
        first_rec_id="min_by(rec_id, sort_no)",
        last_rec_id="max_by(rec_id, sort_no)",
        published_in_run="max(published_in_run)",
    )
    return complete_files.numbered_records().groupBy("region_id").agg(*aggs)


def _write_regions_from_aligner_output(
    inputs: Inputs,
    out: Output,
    ingest: Callable[[], tuple[DataFrame, dict[str, int]]],
    key: Sequence[str],
    group: ReadGroup,
    routing: Routing,
    progress: RunLimits,
) -> RegionFiles:
    """Run the region pipeline on raw aligner output, assigning all records to one read group and library."""
    (records, counters), regions = run_concurrently(
        inputs.spark, ingest, lambda: routing.regions(inputs, out)
    )
    run = RegionRun(
        out,
        replace_read_group(records, group),
        key,
        inputs.contigs,
        regions,
        routing.mode,
    )
    return _publish_regions(run, progress, [group.header_line], **counters)


def sam_to_region_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    progress: RunLimits = _DEFAULT_RUN_LIMITS,
    read_group: str = "",
) -> DataFrame:
    """Convert an aligner's SAM text into one sorted, analysis-ready output per region, replacing the read group."""
    inputs = Inputs(spark, source)
    group = ReadGroup.parse(read_group)
    out = progress.open(inputs, output, routing=routing, read_group=group)
    files = _write_regions_from_aligner_output(
        inputs,
        out,
        lambda: ingest_sam_lines(inputs.sam_lines, out),
        _SAM_KEY,
        group,
        routing,
        progress,
    )
    return derive_columns(files.numbered_records(), tags=TAGS_TEXT).select(
        "region_id",
        *_SAM_KEY,
        "sort_no",
        "read_name",
        "flag",
        "contig",
        "pos",
        "mapq",
        "cigar",
        "qual",
        "tags",
    )


def _load_or_align(
    inputs: Inputs, out: Output, aligner: Aligner, mode: PairMode
) -> tuple[DataFrame, dict[str, int]]:
    """Return aligned FASTQ reads and ingest counters, checkpointed in ``aligned`` so a resumed run skips alignment."""
    spark = inputs.spark
    aligned_dir = out / "aligned"
    paired = mode is not PairMode.SINGLE_END

    def align_and_write(path: str) -> None:
        with storage.staging_scope():
            reads, counters = ingest_fastq_text(inputs.fastq, out, paired)
            aligner.align(reads, paired).drop(*MEASURES).write.parquet(path)
        storage.write_text(spark, f"{path}/_{REPORT}", json.dumps(counters))

    storage.publish_once(spark, aligned_dir, align_and_write)
    return spark.read.parquet(aligned_dir), json.loads(
        storage.read_text(spark, f"{aligned_dir}/_{REPORT}")
    )


def write_fastq_regions(
    inputs: Inputs,
    out: Output,
    aligner: Aligner,
    group: ReadGroup,
    routing: Routing,
    progress: RunLimits = _DEFAULT_RUN_LIMITS,
) -> RegionFiles:
    """Run the ``fastq_to_region_files`` pipeline without reading the output back."""
    return _write_regions_from_aligner_output(
        inputs,
        out,
        lambda: _load_or_align(inputs, out, aligner, routing.mode),
        RECORD_KEY,
        group,
        routing,
        progress,
    )


def fastq_to_region_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    progress: RunLimits = _DEFAULT_RUN_LIMITS,
    read_group: str = "",
    aligner: Aligner | None = None,
    method: AlignmentMethod = AlignmentMethod.WHOLE,
    scoring: Scoring = UNGAPPED,
    scores: Scores = Scores(),
) -> DataFrame:
    """Align interleaved FASTQ and write one sorted, analysis-ready output per region.

    If ``aligner`` is omitted, use the built-in ``method``, with ``scoring`` for whole-read alignment and ``scores`` otherwise.
    """
    inputs = Inputs(spark, source)
    group = ReadGroup.parse(read_group)
    out = progress.open(
        inputs,
        output,
        routing=routing,
        read_group=group,
        aligning=[method, scoring, scores],
    )
    aligner = aligner or AlignmentMethod(method).aligner(inputs, out, scoring, scores)
    records = write_fastq_regions(
        inputs, out, aligner, group, routing, progress
    ).numbered_records()
    return records.select(
        "region_id",
        *RECORD_KEY,
        "sort_no",
        "read_name",
        "flag",
        "contig",
        "pos",
        "cigar",
        "seq",
        "qual",
        "read_group",
    )


def align_only_output(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    aligner: Aligner | None = None,
) -> DataFrame:
    """Write the alignments that pass filtering with their region keys, without shuffling or preprocessing.

    Records come from the SAM input, or from aligning the FASTQ input if an ``aligner`` is given.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    mode = routing.mode
    (records, counters), regions = run_concurrently(
        spark,
        lambda: (
            _load_or_align(inputs, out, aligner, mode)
            if aligner
            else ingest_sam_lines(inputs.sam_lines, out)
        ),
        lambda: routing.regions(inputs, out),
    )
    routed = with_contig_idx(route(records, regions, mode), inputs.contigs)
    written, filter_counts = run_concurrently(
        spark,
        lambda: out.table(
            derive_columns(routed, contig_idx="coalesce(contig_idx, -1)"), "records"
        ),
        lambda: count_filter_outcomes(records, mode),
    )
    out.report(**counters, **filter_counts)
    key = RECORD_KEY if aligner else _SAM_KEY
    return written.select(
        "region_id", *key, "contig_idx", "pos", "read_name", "flag", "cigar", "qual"
    )
