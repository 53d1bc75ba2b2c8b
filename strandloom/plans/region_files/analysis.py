"""End-to-end pipelines that analyse the preprocessed regions: variant calling for DNA, gene counting for RNA."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.extension import Scores, SpliceScores
from strandloom.functions.fitting import GAPPED, Scoring
from strandloom.operators import genes
from strandloom.operators.aligners import RECORD_KEY, Aligner, TwoPassAligner
from strandloom.operators.calling import CallingOptions
from strandloom.operators.read_groups import ReadGroup
from strandloom.plans.align.options import AlignmentMethod
from strandloom.plans.region_files.jobs import write_fastq_regions
from strandloom.plans.region_files.run import small_file_read_settings
from strandloom.plans.regions.options import DEFAULT_ROUTING, Routing
from strandloom.plans.rna.counts import write_region_counts
from strandloom.plans.variants.analysis import CALLS, write_calls
from strandloom.sinks.ordered import read_written_lines
from strandloom.sinks.output import Output
from strandloom.sources import vcf
from strandloom.sources.gtf import parse_exons
from strandloom.sources.inputs import Inputs, Source
from strandloom.storage import stage


def fastq_to_vcf(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    read_group: str = "",
    aligner: Aligner | None = None,
    method: AlignmentMethod = AlignmentMethod.WHOLE,
    scoring: Scoring = GAPPED,
    scores: Scores = Scores(),
    calling: CallingOptions = CallingOptions(),
) -> DataFrame:
    """Write preprocessed ``regions`` and the sorted VCF ``calls`` from one sample's FASTQ, and return the VCF records.

    If ``aligner`` is omitted, use the built-in ``method``, with ``scoring`` for whole-read alignment and ``scores`` otherwise.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    group = ReadGroup.parse(read_group)
    aligner = aligner or AlignmentMethod(method).aligner(inputs, out, scoring, scores)
    files = write_fastq_regions(inputs, out, aligner, group, routing)
    with small_file_read_settings(spark):
        write_calls(inputs, files, out, calling, group.sample)
    return vcf.parse_calls(
        read_written_lines(spark, out / CALLS), inputs.contigs
    ).selectExpr(
        "contig",
        "pos",
        "sort_no",
        "ref_allele",
        "alt_allele",
        r"substring_index(substring_index(line_text, '\t', -1), ':', 1) AS genotype",
        f"bigint({vcf.info_value('DP')}) AS depth",
        "qual",
        "array_contains(split(info, ';'), 'DB') AS is_known",
    )


def rna_fastq_to_regions_and_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    read_group: str = "",
    scores: SpliceScores = SpliceScores(),
) -> DataFrame:
    """Align RNA reads in two passes, then write preprocessed ``regions`` and per-gene fragment counts in ``genes``.

    Returns the written records, each with the gene assigned to its fragment within that region.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    exons = parse_exons(inputs.gtf_lines)
    aligner = TwoPassAligner(inputs.aligner_genome, inputs.junctions, out, scores)
    files = write_fastq_regions(
        inputs, out, aligner, ReadGroup.parse(read_group), routing
    )
    with small_file_read_settings(spark):
        overlaps = genes.find_gene_overlaps(
            files.records(), exons, within=["region_id"]
        )
        gene_assignments = stage(
            genes.assigned_genes(overlaps, within=["region_id"]), "fragments"
        )
    write_region_counts(Output(spark, out / "genes"), gene_assignments, exons)
    fields = (
        "read_name",
        "flag",
        "contig",
        "pos",
        "cigar",
        "mate_contig",
        "mate_pos",
        "tlen",
        "qual",
        "read_group",
    )
    records = files.numbered_records().join(
        gene_assignments, ["region_id", "read_name"], "left"
    )
    return records.select("region_id", *RECORD_KEY, "sort_no", *fields, "gene_id")
