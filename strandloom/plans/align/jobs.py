"""Align FASTQ reads to a reference genome."""

import json
import shlex

from pyspark.sql import DataFrame, SparkSession

from strandloom.counters import counted
from strandloom.functions import derive_columns
from strandloom.functions.extension import Scores, SpliceScores
from strandloom.functions.fitting import GAPPED, Scoring
from strandloom.functions.flags import PROPER_PAIR, SUPPLEMENTARY, has
from strandloom.functions.text import TAB_FIELDS
from strandloom.operators.aligners import (
    INSERT_SIZES,
    RECORD_KEY,
    Aligner,
    BuiltInAligner,
    ExternalAligner,
    LocalAligner,
    PairAligner,
    SplitAligner,
    TwoPassAligner,
)
from strandloom.operators.genome_index import GenomeIndex
from strandloom.operators.matches import MIN_MATCH, MatchSearch
from strandloom.operators.pairing import PairingOptions
from strandloom.operators.pipe import pipe_text
from strandloom.operators.read_groups import TAGS_TEXT
from strandloom.plans.align.options import IndexingOptions
from strandloom.plans.ingest.intake import ingest_fastq_text, ingest_sam_lines
from strandloom.session import run_concurrently
from strandloom.sinks.fastq import PAIR_TEXT
from strandloom.sinks.output import Output
from strandloom.sources import fastq
from strandloom.sources.inputs import Inputs, Source
from strandloom.sources.line_groups import Text
from strandloom.sources.schemas import SAM_FIELDS
from strandloom.storage import read_text, stage, staging_scope

_PLACEMENT = (*RECORD_KEY, "read_name", "flag", "contig", "pos", "cigar")
_INTRON_COUNT = "regexp_count(cigar, 'N')"


def _write_records(
    text: Text, out: Output, aligner: Aligner, paired: bool, **extra_aggs: str
) -> DataFrame:
    """Align reads, write ``records``, and report the default counters plus ``extra_aggs``."""
    with staging_scope():
        reads, counters = ingest_fastq_text(text, out, paired)
        default_aggs = {
            "mapped": "count(contig)",
            "spliced": "count_if(contains(cigar, 'N'))",
        }
        records, alignment_counters = counted(
            aligner.align(reads, paired), **default_aggs, **extra_aggs
        )
        written = out.table(records, "records")
    out.report(**counters, **alignment_counters.get)
    return written


def build_genome_index(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    indexing: IndexingOptions = IndexingOptions(),
) -> DataFrame:
    """Build a genome index that alignment jobs can reuse, and return the seed count per contig."""
    index = indexing.save(Inputs(spark, source), Output.create(spark, output).path)
    return index.seeds.groupBy("contig").count().withColumnRenamed("count", "seeds")


def genome_index_matches(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    indexing: IndexingOptions = IndexingOptions(),
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Find all maximal exact matches of valid reads on either strand and write them to ``matches``.

    Only the saved genome index is searched. If none is provided, one is first saved to ``index`` in the output.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)

    def load_or_build_index() -> GenomeIndex:
        return (
            inputs.aligner_genome
            if inputs.paths.genome_index
            else indexing.save(inputs, out / "index")
        )

    reads, index = run_concurrently(
        spark,
        lambda: stage(fastq.parse_valid_reads(inputs.fastq), "reads"),
        load_or_build_index,
    )
    search = MatchSearch(reads, index, min_match)
    position_exprs = (
        "start + 1 AS read_start",
        "contig",
        "diagonal + start AS pos",
        "length AS match_length",
    )
    return out.table(
        search.with_read_key(search.matches()).selectExpr(
            *RECORD_KEY, "is_reverse", *position_exprs
        ),
        "matches",
    )


def align_reads_ungapped(spark: SparkSession, source: Source) -> DataFrame:
    """Find the best ungapped alignment for each read in a valid pair, without external tools.

    A read stays unmapped if it has fewer than 60 bases, more than two mismatches, or a tie for the best alignment.
    """
    inputs = Inputs(spark, source)
    records = BuiltInAligner(inputs.aligner_genome).align(
        stage(fastq.parse_valid_pairs(inputs.fastq), "pairs"), paired=True
    )
    return records.select(
        *RECORD_KEY, "read_name", "flag", "contig", "pos", "mismatches"
    )


def align_reads_gapped(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    scoring: Scoring = GAPPED,
    single_end: bool = False,
) -> DataFrame:
    """Align FASTQ reads with at most one short indel each, and write complete ``records`` with mate fields.

    The records can be used as input alignments for the region jobs. Reads not in a valid pair go to ``quarantine``.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    written = _write_records(
        inputs.fastq,
        out,
        BuiltInAligner(inputs.aligner_genome, scoring),
        not single_end,
    )
    return written.select(*_PLACEMENT, "mismatches", "tlen")


def align_reads_local(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    scores: Scores = Scores(),
    max_insert: int = 0,
    single_end: bool = False,
) -> DataFrame:
    """Write each read's best local alignment to ``records``, allowing any number of gaps and clipping unaligned ends.

    Suitable for real reads with trailing adapter sequence. Mates are aligned independently and can be flagged as a
    proper pair only if ``max_insert`` is set. Reads not in a valid pair go to ``quarantine``.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    aligner = LocalAligner(inputs.aligner_genome, scores, max_insert)
    written = _write_records(
        inputs.fastq,
        out,
        aligner,
        not single_end,
        clipped="count_if(contains(cigar, 'S'))",
    )
    return written.select(*_PLACEMENT, "score")


def align_split_reads(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    scores: Scores = Scores(),
    max_insert: int = 0,
    single_end: bool = False,
) -> DataFrame:
    """Align reads locally and realign their clipped segments to map both sides of a rearrangement breakpoint.

    A read's ``part`` 0 is its record from ``align_reads_local``. Each additional segment that reaches the minimum
    score becomes a supplementary record, linked by SA tags. The written ``records`` can be used by the region jobs.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    aligner = SplitAligner(inputs.aligner_genome, scores, max_insert)
    extra_aggs = {
        "split_reads": "count_if(part = 1)",
        "supplementary": f"count_if({has(SUPPLEMENTARY)})",
    }
    written = _write_records(inputs.fastq, out, aligner, not single_end, **extra_aggs)
    return written.select(*_PLACEMENT, "score", "mapq", "part")


def place_mates_together(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    scores: Scores = Scores(),
    pairing: PairingOptions = PairingOptions(),
) -> DataFrame:
    """Align pairs locally, rescue multi-mapping or poorly matching reads near their mates, and assign MAPQ.

    Insert sizes are estimated from the input and reported in ``insert_sizes.json``. The written ``records`` can be
    used as input alignments for the region jobs. Reads not in a valid pair go to ``quarantine``.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    aligner = PairAligner(inputs.aligner_genome, scores, pairing, out)
    written = _write_records(
        inputs.fastq, out, aligner, True, proper=f"count_if({has(PROPER_PAIR)})"
    )
    max_insert = json.loads(read_text(spark, out / INSERT_SIZES))["max_insert"]
    return written.selectExpr(
        *_PLACEMENT, "score", "mapq", "tlen", f"{max_insert}L AS max_insert"
    )


def align_reads_external(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    aligner: ExternalAligner | None = None,
    single_end: bool = False,
) -> DataFrame:
    """Align FASTQ reads across the cluster with an external gapped ``aligner`` (required) and write ``records``.

    Invalid reads and malformed SAM output lines go to ``quarantine``.
    """
    if aligner is None:
        raise ValueError(
            "this job needs an external aligner and its index; align_reads_gapped does without"
        )
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    paired = not single_end
    reads, counters = ingest_fastq_text(inputs.fastq, out, paired)
    records, sam_counters = ingest_sam_lines(aligner.sam_lines(reads, paired), out)
    written = out.table(records.select(*SAM_FIELDS, "read_group", "tags"), "records")
    out.report(aligner=aligner.name, **counters, **sam_counters)
    return written.selectExpr(*SAM_FIELDS, f"{TAGS_TEXT} AS tags")


def _write_spliced(
    inputs: Inputs, text: Text, output: str | None, scores: SpliceScores, paired: bool
) -> DataFrame:
    out = Output.create(inputs.spark, output)
    aligner = TwoPassAligner(inputs.aligner_genome, inputs.junctions, out, scores)
    extra_aggs = {
        "overhang": "greatest(max(length(seq)) - 1, 0)",
        "multi_intron": f"count_if({_INTRON_COUNT} > 1)",
    }
    return _write_records(text, out, aligner, paired, **extra_aggs)


def rna_two_pass_alignment(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    scores: SpliceScores = SpliceScores(),
    single_end: bool = False,
) -> DataFrame:
    """Align RNA reads in two passes, allowing each read to span any number of introns (N in the CIGAR).

    Writes ``records`` and the known and novel ``junctions``. Very short reference skips are reported as deletions.
    """
    inputs = Inputs(spark, source)
    return _write_spliced(inputs, inputs.fastq, output, scores, not single_end).select(
        *_PLACEMENT, "mismatches"
    )


def align_transcript_reads(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    scores: SpliceScores = SpliceScores(min_aligned=0.6),
    single_end: bool = False,
) -> DataFrame:
    """Align spliced transcript reads, including full-length transcripts with tails, and count ``introns`` per read.

    Like ``rna_two_pass_alignment``, but allows more clipping and uses the RNA reads when given a table directory.
    """
    inputs = Inputs(spark, source)
    written = _write_spliced(inputs, inputs.rna_fastq, output, scores, not single_end)
    return written.selectExpr(
        *_PLACEMENT, "score", "mismatches", f"{_INTRON_COUNT} AS introns"
    )


def pipe_reads_through_command(
    spark: SparkSession,
    source: Source,
    *,
    command: str = "paste - - - - - - - -",
    extra_args: str = "",
) -> DataFrame:
    """Pipe complete read pairs as interleaved FASTQ through a command on the executors and parse its output as pairs.

    The command must print each pair's eight lines as one tab-separated line. If it fails, the job fails.
    """
    pairs = fastq.parse_valid_pairs(Inputs(spark, source).fastq)
    lines = pipe_text(pairs, PAIR_TEXT, [*shlex.split(command), *extra_args.split()])
    return derive_columns(lines, fields=TAB_FIELDS).selectExpr(
        "regexp_replace(fields[0], '^@', '') AS read_name",
        "get(fields, 1) AS seq1",
        "get(fields, 3) AS qual1",
        "get(fields, 5) AS seq2",
        "get(fields, 7) AS qual2",
    )
