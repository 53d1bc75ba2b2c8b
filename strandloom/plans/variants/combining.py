"""Jobs that read and merge per-task VCF files and known-site catalogs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strandloom.counters import counted
from strandloom.operators import variants
from strandloom.operators.contigs import with_contig_idx
from strandloom.operators.site_catalog import SiteCatalog
from strandloom.operators.sorting import sort_globally
from strandloom.session import run_concurrently
from strandloom.sinks.ordered import read_written_lines, write_lines
from strandloom.sinks.output import Output
from strandloom.sources import vcf
from strandloom.sources.bed import target_intervals
from strandloom.sources.inputs import Inputs, Source

COMBINED = "combined"


def read_vcf(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse a directory of VCF files into typed ``records``, each with a genomic sort key.

    Malformed lines go to ``quarantine``, and the first file's header is saved as ``header.vcf``.
    """
    inputs = Inputs(spark, source)
    header, contigs = run_concurrently(
        spark, lambda: vcf.read_first_header(inputs.vcf_lines), lambda: inputs.contigs
    )
    out = Output.create(spark, output)
    parsed, counters = counted(
        vcf.parse_vcf(inputs.vcf_lines, contigs),
        records="count_if(is_valid)",
        malformed="count_if(NOT is_valid)",
    )
    records, _ = out.sift(parsed, "records", "is_valid")
    out.note("header.vcf", header)
    out.report(**counters.get)
    return records.select(
        "file_name",
        "line_no",
        "contig",
        "pos",
        "ref_allele",
        "alt_allele",
        "qual",
        "filter_text",
        "info",
        "sort_key",
    )


def _write_combined_calls(
    inputs: Inputs,
    output: str | None,
    select_calls: Callable[[DataFrame, Output], DataFrame],
) -> tuple[Output, DataFrame]:
    """Write the calls returned by ``select_calls`` as one sorted VCF, and quarantine lines without a sort key."""
    spark = inputs.spark
    header, contigs = run_concurrently(
        spark, lambda: vcf.read_first_header(inputs.vcf_lines), lambda: inputs.contigs
    )
    out = Output.create(spark, output)
    parsed = vcf.parse_vcf(inputs.vcf_lines, contigs)

    def write_calls() -> DataFrame:
        calls = select_calls(parsed.filter("sort_key IS NOT NULL"), out)
        write_lines(
            calls,
            out / COMBINED,
            ["sort_key", "file_name", "line_no"],
            "line_text",
            ".vcf",
            header,
        )
        return calls

    calls, rejected_count = run_concurrently(
        spark, write_calls, lambda: out.set_aside(vcf.unusable_lines(parsed))
    )
    out.report(quarantined_lines=rejected_count)
    return out, calls


def combine_variants_all(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge all VCF files into one in sequence dictionary order, keeping every call and the first file's header."""
    inputs = Inputs(spark, source)
    out, _ = _write_combined_calls(inputs, output, lambda calls, _: calls)
    written = vcf.parse_calls(read_written_lines(spark, out / COMBINED), inputs.contigs)
    return written.select("sort_no", "sort_key", "contig", "pos", "line_text")


def combine_variants_best(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge all VCF files into one sorted VCF, deduplicating by position and keeping the highest-quality call.

    Regions overlap, so several tasks can call the same position; ``calls`` is the count before deduplication.
    """

    def select_best_calls(calls: DataFrame, out: Output) -> DataFrame:
        return out.table(
            variants.best_calls(calls, ["ref_allele", "alt_allele", "line_text"]),
            "table",
        )

    _, best_calls = _write_combined_calls(
        Inputs(spark, source), output, select_best_calls
    )
    return best_calls.select(
        "contig",
        "pos",
        "sort_key",
        "ref_allele",
        "alt_allele",
        "qual",
        "file_name",
        "line_no",
        "calls",
    )


def merge_known_sites(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge all known-site catalogs into one sorted ``catalog`` with one row per distinct allele.

    Rows that have no allele or fall outside the sequence dictionary are counted and written to ``unused``.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    sites = inputs.known_sites
    contigs = inputs.contigs
    merged = sort_globally(
        variants.merge_catalogs(sites, contigs),
        ["contig_idx", "pos", "ref_allele", "alt_allele"],
    )
    unused = with_contig_idx(sites, contigs).filter(
        f"{variants.HAS_USABLE_ALLELE} IS NOT TRUE"
    )
    catalog, unused_count = run_concurrently(
        spark,
        lambda: out.table(merged, "catalog"),
        lambda: out.set_aside(unused, "unused"),
    )
    out.report(rows_without_allele=unused_count)
    return catalog.drop("contig_idx")


def catalog_fetch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    tile_bits: int | None = None,
) -> DataFrame:
    """Write the known alleles that overlap each target to ``fetched``, reading only the relevant catalog tiles.

    If no site catalog is given, the known sites are first saved to ``catalog`` in the output for reuse by later runs.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    if inputs.paths.site_catalog:
        catalog = SiteCatalog.load(spark, inputs.paths.site_catalog)
    else:
        catalog = SiteCatalog.save(
            inputs.known_sites, inputs.contigs, out / "catalog", tile_bits
        )
    allele_columns = (
        "contig",
        "pos",
        "ref_allele",
        "alt_allele",
        "site_name",
        "max_freq",
    )
    fetched = catalog.alleles_in(target_intervals(inputs.targets))
    return out.table(
        fetched.select("target_id", *allele_columns, "shared_bases"), "fetched"
    )
