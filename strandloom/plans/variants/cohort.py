"""Build a multi-sample VCF from a cohort's aligned reads."""

from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom import storage
from strandloom.bounded import collect_metadata
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.text import TAB_FIELDS
from strandloom.operators import cohort, variants
from strandloom.operators.calling import CallingOptions, Pileup, vcf_header
from strandloom.operators.contigs import with_contig_idx
from strandloom.operators.regions import ListedRegions
from strandloom.plans.region_files.jobs import write_aligned_regions
from strandloom.plans.region_files.run import (
    REGIONS,
    RegionFiles,
    small_file_read_settings,
)
from strandloom.plans.regions.planning import load_regions
from strandloom.plans.variants.analysis import CALLS
from strandloom.session import run_concurrently
from strandloom.sinks.ordered import read_written_lines, write_lines
from strandloom.sinks.output import Output
from strandloom.sinks.sam import Header
from strandloom.sources.inputs import Inputs, Source

_MAX_CONCURRENT_SAMPLES = 8
_FIXED_VCF_FIELDS = 9


def _sample_paths(inputs: Inputs, samples: str) -> dict[str, str]:
    if samples:
        entries = [entry.partition("=")[::2] for entry in samples.split(",")]
    else:
        folder = inputs.paths.tables
        tables = [
            name
            for name in storage.list_names(inputs.spark, folder)
            if name.endswith("alignments.parquet")
        ]
        entries = [
            (name.removesuffix(".parquet"), f"{folder}/{name}") for name in tables
        ]
    if not entries or len(
        {name for name, path in entries if path and name.split() == [name]}
    ) < len(entries):
        raise ValueError(
            "samples must be given as NAME=PATH, comma-separated, under different names of one word"
        )
    if missing := [
        path for _, path in entries if not storage.exists(inputs.spark, path)
    ]:
        raise FileNotFoundError(f"the input {missing[0]} doesn't exist")
    return dict(entries)


def _call_sample_variants(
    inputs: Inputs, path: str, calling: CallingOptions
) -> tuple[Pileup, DataFrame]:
    spark = inputs.spark
    if storage.is_folder(spark, f"{path}/{REGIONS}"):
        files = RegionFiles.finished(spark, path)
    else:
        files = write_aligned_regions(
            Inputs(spark, replace(inputs.paths, alignments=path))
        )
    regions = ListedRegions(load_regions(spark, files.out.path))
    pileup = Pileup(files.records(), files.key, inputs.genome, regions, calling)
    return pileup, storage.stage(pileup.calls(), "calls")


def _parse_genotypes(lines: DataFrame, sample_names: list[str]) -> DataFrame:
    """Parse VCF lines into one genotype row per site and sample."""
    explode_expr = f"posexplode(slice(fields, {_FIXED_VCF_FIELDS + 1}, {len(sample_names)})) AS (sample_no, own)"
    rows = derive_columns(
        derive_columns(lines, fields=TAB_FIELDS).selectExpr("*", explode_expr),
        own="split(own, ':')",
    )
    return rows.withColumn("source", F.lit(sample_names)[F.col("sample_no")]).select(
        *named_columns(
            contig="fields[0]",
            pos="bigint(fields[1])",
            source="source",
            sort_no="sort_no",
            ref_allele="fields[3]",
        ),
        *named_columns(
            alt_allele="fields[4]",
            genotype="own[0]",
            depth="bigint(own[1])",
            allele_depths="own[2]",
        ),
    )


def cohort_vcf(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    samples: str = "",
    calling: CallingOptions = CallingOptions(),
    reference_confidence: float = 20.0,
) -> DataFrame:
    """Call variants per sample, genotype all samples at every called site, and write a sorted VCF to ``calls``.

    Return one row per site and sample. A sample with no call at a site is genotyped as 0/0 if its reads support that
    with at least ``reference_confidence`` (Phred-scaled); otherwise its genotype is missing.

    ``samples`` is a comma-separated list of NAME=PATH entries, each pointing to alignments or a completed region job.
    If omitted, every table in the input directory whose name ends in "alignments" is treated as a sample.
    """
    inputs = Inputs(spark, source)
    if not samples and not inputs.paths.tables:
        raise ValueError("this job needs samples, or a folder of tables")
    paths = _sample_paths(inputs, samples)
    out = Output.create(spark, output)
    results = []
    with small_file_read_settings(spark):
        for batch in batched(paths.values(), _MAX_CONCURRENT_SAMPLES):
            results += run_concurrently(
                spark,
                *(
                    partial(_call_sample_variants, inputs, path, calling)
                    for path in batch
                ),
            )
        pileups, calls = zip(*results)
        sites = storage.stage(cohort.joint_sites(cohort.union_samples(calls)), "sites")
        evidence = cohort.union_samples([pileup.evidence(sites) for pileup in pileups])
        named_sites = variants.with_site_names(
            sites, inputs.known_sites, inputs.contigs
        )
        table = out.table(
            cohort.with_sample_fields(
                named_sites, evidence, len(paths), reference_confidence
            ),
            "table",
        )

    header = vcf_header(
        Header.of(inputs.contigs, []).contigs,
        *paths,
        field_lines=cohort.VCF_FIELD_LINES,
    )
    lines = with_contig_idx(table, inputs.contigs)
    write_lines(
        lines, out / CALLS, ["contig_idx", "pos"], cohort.VCF_LINE, ".vcf", header
    )
    genotypes = _parse_genotypes(read_written_lines(spark, out / CALLS), list(paths))
    predicates = {
        "variant": "RLIKE '[1-9]'",
        "reference": f"= '{cohort.REFERENCE}'",
        "missing": f"= '{cohort.MISSING}'",
    }
    counts = genotypes.groupBy("source").agg(
        *named_columns(
            **{kind: f"count_if(genotype {predicates[kind]})" for kind in predicates}
        )
    )
    counts_by_sample = {
        row.pop("source"): row
        for row in collect_metadata(counts, "samples").to_pylist()
    }
    out.report(
        genotypes={
            name: counts_by_sample.get(name, dict.fromkeys(predicates, 0))
            for name in paths
        }
    )
    return genotypes
