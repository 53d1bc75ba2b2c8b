"""Jobs for variant calling, annotation and confidence scoring."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from strandloom.functions import derive_columns
from strandloom.operators import confidence, variants
from strandloom.operators.calling import (
    VCF_LINE,
    CallingOptions,
    call_regions,
    vcf_header,
)
from strandloom.operators.contigs import with_contig_idx
from strandloom.operators.coverage import count_alleles
from strandloom.operators.read_groups import ReadGroup
from strandloom.operators.regions import ListedRegions
from strandloom.plans.region_files.delivery import open_region_files
from strandloom.plans.region_files.run import RegionFiles
from strandloom.plans.regions.planning import load_regions
from strandloom.sinks.ordered import write_lines
from strandloom.sinks.output import Output
from strandloom.sources.bed import target_intervals
from strandloom.sources.gtf import parse_exons
from strandloom.sources.inputs import Inputs, Source
from strandloom.sources.vcf import parse_vcf
from strandloom.storage import stage

CALLS = "calls"

_ALLELE = ("contig", "pos", "ref_allele", "alt_allele")


def write_calls(
    inputs: Inputs,
    files: RegionFiles,
    out: Output,
    calling: CallingOptions,
    sample: str,
) -> DataFrame:
    """Call variants in published region files, write them to ``table`` and one sorted VCF, and return the table."""
    regions = ListedRegions(load_regions(inputs.spark, files.out.path))
    calls = stage(
        call_regions(files.records(), files.key, inputs.genome, regions, calling),
        "calls",
    )
    table = out.table(
        variants.with_site_names(calls, inputs.known_sites, inputs.contigs), "table"
    )
    header = vcf_header(files.header.contigs, sample)
    write_lines(
        with_contig_idx(table, inputs.contigs),
        out / CALLS,
        ["contig_idx", "pos"],
        VCF_LINE,
        ".vcf",
        header,
    )
    return table


def call_variants(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    region_files: str | None = None,
    calling: CallingOptions = CallingOptions(),
    sample: str = ReadGroup().sample,
) -> DataFrame:
    """Call substitutions and short indels in each preprocessed region and write them to ``calls`` as a sorted VCF.

    Each position gets one diploid genotype with up to two alternate alleles. Known variants get their catalog name.
    ``region_files`` is the output directory of a region job; if omitted, that job is run first.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    with open_region_files(inputs, region_files) as files:
        return write_calls(inputs, files, out, calling, sample)


def known_site_allele_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the bases and deletions observed at each known site, for genotyping and sample QC."""
    inputs = Inputs(spark, source)
    return count_alleles(inputs.alignments_once(), inputs.known_sites)


def _get_labeled_calls(inputs: Inputs, *extra_columns: str) -> DataFrame:
    """Return the best call at each position, labeled as known or novel."""
    best_calls = variants.best_calls(
        parse_vcf(inputs.vcf_lines, inputs.contigs),
        ["ref_allele", "alt_allele", *extra_columns],
    )
    return variants.mark_known(best_calls, inputs.known_sites, inputs.contigs)


def annotate_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Annotate each combined call as known or novel and on or off target, and list the genes whose exons contain it."""
    inputs = Inputs(spark, source)
    calls = _get_labeled_calls(inputs).select(*_ALLELE, "is_known")
    return variants.mark_features(
        calls, target_intervals(inputs.targets), parse_exons(inputs.gtf_lines)
    )


def call_confidence_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train a confidence model on call annotations, using known sites as labels, and score every combined call.

    Calls at positions divisible by three are ``held_out`` from training so they can be used to evaluate the saved
    ``model``.
    """
    out = Output.create(spark, output)
    calls = _get_labeled_calls(Inputs(spark, source), "info").select(
        "contig", "pos", "is_known", "qual", "info"
    )
    features = stage(
        confidence.with_measurements(derive_columns(calls, held_out="pos % 3 = 0")),
        "measurements",
    )
    confidence.fit_confidence(features.filter("NOT held_out")).save(out / "model")
    return confidence.score_confidence(
        features, LogisticRegressionModel.load(out / "model")
    )
