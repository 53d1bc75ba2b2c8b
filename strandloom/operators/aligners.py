"""Aligners for the FASTQ job. Each converts FASTQ reads or read pairs to alignment records."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, flags
from strandloom.functions.bases import orient_to_strand
from strandloom.functions.cigar import END_POS
from strandloom.functions.extension import Scores, SpliceScores
from strandloom.functions.fitting import UNGAPPED, Scoring
from strandloom.operators.genome_index import Genome
from strandloom.operators.local_alignment import MAX_MAPQ, align_locally
from strandloom.operators.pairing import PairingOptions, align_read_pairs
from strandloom.operators.pipe import pipe_files, pipe_streams
from strandloom.operators.placement import place_reads
from strandloom.operators.splicing import SplicedSearch
from strandloom.operators.split_reads import align_in_segments, with_supplementary
from strandloom.options import option
from strandloom.sinks.fastq import FIRST_MATE_TEXT, SECOND_MATE_TEXT, fastq_text
from strandloom.sinks.output import Output
from strandloom.sources.fastq import explode_pairs
from strandloom.sources.sam import parse_sam, sam_records
from strandloom.sources.schemas import SAM_FIELDS
from strandloom.storage import publish_once, stage

RECORD_KEY = ("file_name", "read_no")
# Alignment metrics reported by the built-in aligners. Each is emitted as both a SAM tag and a column.
MEASURES = {"mismatches": "XM", "score": "AS"}
INSERT_SIZES = "insert_sizes.json"

EXTERNAL_ALIGNERS = ("bwa aln", "bwa mem", "bowtie2", "cushaw2")


class Aligner(Protocol):
    """Interface for the alignment step of a job."""

    def align(self, reads: DataFrame, paired: bool) -> DataFrame:
        """Align valid FASTQ reads (pairs if ``paired``) and return records uniquely keyed by ``RECORD_KEY``."""


def _tags_expr(metrics: Iterable[str]) -> str:
    return "array({})".format(
        ", ".join(f"concat('{MEASURES[name]}:i:', {name})" for name in metrics)
    )


def to_alignment_records(
    aligned: DataFrame, paired: bool, max_insert: int
) -> DataFrame:
    """Convert aligned reads to alignment records. Without a ``mapq`` column, mapped reads get ``MAX_MAPQ``.

    Inward-facing mates on the same contig that span at most ``max_insert`` bases are flagged as a proper pair.
    """
    metrics = [name for name in MEASURES if name in aligned.columns]
    flag_conditions = {flags.UNMAPPED: "contig IS NULL", flags.REVERSE: "is_reverse"}
    mate_expr = "CAST(NULL AS struct<contig: string, pos: bigint, end_pos: bigint>)"
    insert_size_expr = f"IF(contig = other.contig, greatest({END_POS}, other.end_pos) - least(pos, other.pos) + 1, 0L)"
    if paired:
        locus_expr = f"struct(contig, pos, {END_POS} AS end_pos, is_reverse)"
        locus_over_pair = f"({locus_expr}) OVER (PARTITION BY file_name, read_no div 2 ORDER BY read_no)"
        mate_expr = f"coalesce(lead{locus_over_pair}, lag{locus_over_pair})"
        is_inward_facing = "is_reverse != other.is_reverse AND IF(is_reverse, other.pos <= pos, pos <= other.pos)"
        flag_conditions |= {
            flags.PAIRED: "true",
            flags.PROPER_PAIR: f"{is_inward_facing} AND insert_size BETWEEN 1 AND {max_insert}",
            flags.FIRST_MATE: "mate = 1",
            flags.SECOND_MATE: "mate = 2",
            flags.MATE_UNMAPPED: "other.contig IS NULL",
            flags.MATE_REVERSE: "other.is_reverse",
        }
    records = derive_columns(
        derive_columns(
            derive_columns(aligned, other=mate_expr), insert_size=insert_size_expr
        ),
        flag=" + ".join(
            f"IF({condition}, {bit}, 0)" for bit, condition in flag_conditions.items()
        ),
        mapq=f"IF(contig IS NULL, 0, {'mapq' if 'mapq' in aligned.columns else MAX_MAPQ})",
        mate_contig="other.contig",
        mate_pos="other.pos",
        tlen="IF(pos > other.pos OR pos = other.pos AND mate = 2, -insert_size, insert_size)",
        **orient_to_strand("is_reverse"),
        read_group="CAST(NULL AS string)",
        lib="CAST(NULL AS string)",
        tags=f"IF(contig IS NULL, array(), {_tags_expr(metrics)})",
        **{name: f"int({name})" for name in metrics},
    )
    return records.select(
        *RECORD_KEY, *SAM_FIELDS, "read_group", "lib", "tags", *metrics
    )


@dataclass(frozen=True)
class BuiltInAligner:
    """End-to-end aligner that maps each read to its unique best locus under ``scoring``. Needs no external tools."""

    genome: Genome
    scoring: Scoring = UNGAPPED

    def align(self, reads: DataFrame, paired: bool) -> DataFrame:
        """Return one record per read, with its ``mismatches``."""
        aligned = place_reads(
            explode_pairs(reads) if paired else reads, self.genome, self.scoring
        )
        return to_alignment_records(aligned, paired, self.scoring.max_insert)


@dataclass(frozen=True)
class LocalAligner:
    """Built-in local aligner for real sequencing reads. Clips read ends and allows any number of gaps."""

    genome: Genome
    scores: Scores = Scores()
    max_insert: int = PairingOptions.default_insert

    def align(self, reads: DataFrame, paired: bool) -> DataFrame:
        """Return one record per read, with its ``score``. Mates are aligned independently."""
        aligned = align_locally(
            explode_pairs(reads) if paired else reads, self.genome, self.scores
        )
        return to_alignment_records(aligned, paired, self.max_insert)


@dataclass(frozen=True)
class SplitAligner(LocalAligner):
    """``LocalAligner`` that also aligns clipped segments. The key includes ``part``, so region jobs accept its output."""

    def align(self, reads: DataFrame, paired: bool) -> DataFrame:
        """Return the ``LocalAligner`` records as ``part`` 0, plus a supplementary record per additional segment."""
        aligned, segments = align_in_segments(
            explode_pairs(reads) if paired else reads, self.genome, self.scores
        )
        return with_supplementary(
            to_alignment_records(aligned, paired, self.max_insert),
            segments,
            _tags_expr(MEASURES),
        )


@dataclass(frozen=True)
class PairAligner:
    """``LocalAligner`` variant that aligns mates jointly. Writes insert size estimates to ``out``, if given."""

    genome: Genome
    scores: Scores = Scores()
    pairing: PairingOptions = PairingOptions()
    out: Output | None = None

    def align(self, reads: DataFrame, paired: bool) -> DataFrame:
        """Return one record per read, with its ``score``. Single-end reads fall back to ``LocalAligner``."""
        if not paired:
            return LocalAligner(self.genome, self.scores).align(reads, paired)
        aligned, insert_sizes = align_read_pairs(
            explode_pairs(reads), self.genome, self.scores, self.pairing
        )
        if self.out:
            self.out.note(INSERT_SIZES, json.dumps(insert_sizes._asdict()) + "\n")
        return to_alignment_records(aligned, paired, insert_sizes.max_insert)


@dataclass(frozen=True)
class TwoPassAligner:
    """Built-in splice-aware RNA aligner. A read can span any number of introns.

    The ``given`` junctions and those found in the first pass are saved to ``junctions`` under ``out``.
    """

    genome: Genome
    given: DataFrame
    out: Output
    scores: SpliceScores = SpliceScores()
    max_insert: int = PairingOptions.default_insert

    def align(self, reads: DataFrame, paired: bool) -> DataFrame:
        """Return one record per read, with its ``score``. Only reads with a unique best locus are mapped."""
        search = SplicedSearch(
            explode_pairs(reads) if paired else reads, self.genome, self.scores
        )
        junctions_path = self.out / "junctions"
        publish_once(
            self.out.spark,
            junctions_path,
            lambda path: search.with_new_junctions(self.given).write.parquet(path),
        )
        return to_alignment_records(
            search.place(self.out.spark.read.parquet(junctions_path)).drop("mapq"),
            paired,
            self.max_insert,
        )


@dataclass(frozen=True)
class ExternalAligner:
    """Wrapper for one of ``EXTERNAL_ALIGNERS``. The program and its index must be readable on every executor."""

    number: int = option(
        "0 = bwa aln, 1 = bwa mem, 2 = bowtie2, 3 = cushaw2; any other number counts as 0",
        0,
    )
    index: str = option("the program's index of the genome, as executors see it", "")
    bin_dir: str = option("the program's folder, if it isn't on the search path", "")
    threads: int = option("threads per task; should match spark.task.cpus", 1)
    extra_args: str = option(
        "further arguments for the aligning command, split at white space", ""
    )
    pairing_args: str = option(
        "further arguments for the second step that only bwa aln has", ""
    )

    @property
    def name(self) -> str:
        """The program name, including its subcommand if it has one."""
        return EXTERNAL_ALIGNERS[
            self.number if 0 <= self.number < len(EXTERNAL_ALIGNERS) else 0
        ]

    def commands(self, paired: bool) -> list[list[str]]:
        """Build the commands to run in order, with file placeholders in the format ``pipe_files`` expects."""
        program = self.name.split()[0]
        program = f"{self.bin_dir.rstrip('/')}/{program}" if self.bin_dir else program
        threads = str(self.threads)
        extra_args = self.extra_args.split()
        read_files, hit_files = (
            (["{mate1}", "{mate2}"], ["{hits1}", "{hits2}"])
            if paired
            else (["{mate1}"], ["{hits1}"])
        )
        match self.name:
            case "bwa mem":
                return [
                    [
                        program,
                        "mem",
                        "-t",
                        threads,
                        *extra_args,
                        self.index,
                        *read_files,
                    ]
                ]
            case "bowtie2":
                input_args = (
                    ["-1", read_files[0], "-2", read_files[1]]
                    if paired
                    else ["-U", *read_files]
                )
                return [
                    [program, "-p", threads, "-x", self.index, *input_args, *extra_args]
                ]
            case "cushaw2":
                return [
                    [
                        program,
                        "-t",
                        threads,
                        "-r",
                        self.index,
                        "-q" if paired else "-f",
                        *read_files,
                        *extra_args,
                    ]
                ]
            case _:
                aln_prefix = [program, "aln", "-t", threads, *extra_args]
                sam_prefix = [
                    program,
                    "sampe" if paired else "samse",
                    *self.pairing_args.split(),
                ]
                aln_commands = [
                    [*aln_prefix, "-f", hit_file, self.index, read_file]
                    for read_file, hit_file in zip(read_files, hit_files)
                ]
                return [
                    *aln_commands,
                    [*sam_prefix, self.index, *hit_files, *read_files],
                ]

    def sam_lines(self, reads: DataFrame, paired: bool) -> DataFrame:
        """Return numbered output lines, with one ``file_name`` per task. Staged so the aligner runs only once.

        A single command is fed through pipes and loads its index once per task. Multi-command aligners need the
        reads as files.
        """
        fastq_exprs = (
            {"mate1": FIRST_MATE_TEXT, "mate2": SECOND_MATE_TEXT}
            if paired
            else {"mate1": fastq_text()}
        )
        match self.commands(paired):
            case [command]:
                output = pipe_streams(reads, command, **fastq_exprs)
            case commands:
                output = pipe_files(
                    reads, commands, **fastq_exprs, hits1=None, hits2=None
                )
        lines = output.selectExpr(
            "format_string('task-%06d.sam', spark_partition_id()) AS file_name",
            f"monotonically_increasing_id() % {2**33} AS line_no",
            "line_text",
        )
        return stage(lines, "aligner-output")

    def align(self, reads: DataFrame, paired: bool) -> DataFrame:
        """Return one record per valid output line, keyed by line because a read can have multiple alignments."""
        return sam_records(parse_sam(self.sam_lines(reads, paired))).withColumnRenamed(
            "line_no", "read_no"
        )
