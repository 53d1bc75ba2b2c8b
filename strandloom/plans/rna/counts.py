"""Jobs that count fragments per gene."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.counters import counted
from strandloom.functions import derive_columns, named_columns
from strandloom.operators import genes
from strandloom.plans.regions.options import DEFAULT_ROUTING, Routing
from strandloom.session import run_concurrently
from strandloom.sinks.ordered import write_partitioned_lines, write_tab_separated
from strandloom.sinks.output import Output
from strandloom.sources.counts import parse_counts
from strandloom.sources.gtf import parse_exons
from strandloom.sources.inputs import Inputs, Source
from strandloom.sources.schemas import LAYOUT
from strandloom.storage import stage

COUNTS = "counts"


def _write_counts(out: Output, counts: DataFrame) -> None:
    write_tab_separated(counts, out / COUNTS, ["gene_id"], ".count")


def assign_fragments_to_genes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each fragment to a gene if its aligned bases overlap the exons of exactly one gene.

    Assignment is unstranded and requires a mapping quality of at least 10.
    """
    inputs = Inputs(spark, source)
    return genes.assign_fragments(
        inputs.alignments_once("read_name", *LAYOUT), parse_exons(inputs.gtf_lines)
    )


def gene_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute each gene's assigned fragment count, exon length and expression in transcripts per million (TPM)."""
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    exons = parse_exons(inputs.gtf_lines)
    records = inputs.alignments_once("read_name", *LAYOUT)
    counts = genes.count_fragments(
        genes.find_gene_overlaps(records, exons, keep_all=True)
    )
    # Keep unassigned fragments as two rows with a null gene_id so that all totals are computed in a single pass.
    counts_with_lengths, totals = counted(
        genes.gene_lengths(exons).join(counts, "gene_id", "full"),
        total_rate="coalesce(sum(fragments / exon_bases), 0D)",
        **{
            status: f"coalesce(sum(IF(status = '{status}', fragments, 0L)), 0L)"
            for status in genes.STATUSES
        },
    )
    table = derive_columns(
        stage(counts_with_lengths, "genes").filter("gene_id IS NOT NULL"),
        fragments="coalesce(fragments, 0L)",
    )
    table = table.select("gene_id", "exon_bases", "fragments")
    _write_counts(out, table)
    out.report(**{status: totals.get[status] for status in genes.STATUSES})
    return derive_columns(
        table,
        per_million=f"try_divide(fragments / exon_bases, {totals.get['total_rate']}D) * 1000000",
    )


def region_gene_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Write fragment counts per gene and region, and combine them by taking each gene's maximum.

    A record can belong to several regions, so summing would double-count fragments.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    exons = parse_exons(inputs.gtf_lines)
    overlaps = genes.find_gene_overlaps(
        routing.alignments(inputs, once=True), exons, within=["region_id"]
    )
    return write_region_counts(
        out, genes.assigned_genes(overlaps, within=["region_id"]), exons
    )


def write_region_counts(
    out: Output, assigned: DataFrame, exons: DataFrame
) -> DataFrame:
    """Write per-region and combined count files for the ``assigned`` fragments, and return the combined table."""
    counts = stage(
        assigned.groupBy("gene_id", "region_id").agg(
            *named_columns(fragments="count(*)")
        ),
        "region-counts",
    )

    def write_combined() -> DataFrame:
        all_genes = exons.filter("gene_id IS NOT NULL").selectExpr(
            "gene_id", "NULL", "0L"
        )
        aggregations = named_columns(
            max_count="max(fragments)",
            regions="count(region_id)",
            best_region_id="min(struct(-fragments, region_id)).region_id",
        )
        table = out.table(
            counts.union(all_genes).groupBy("gene_id").agg(*aggregations), "table"
        )
        _write_counts(out, table.select("gene_id", "max_count"))
        return table

    def write_regions() -> None:
        write_partitioned_lines(
            counts,
            out / "regions",
            "region_id",
            ["gene_id"],
            r"concat(gene_id, '\t', fragments)",
        )

    combined, _ = run_concurrently(out.spark, write_combined, write_regions)
    return combined


def combine_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge per-task count files, keeping each gene's maximum count. Lines without a valid count go to ``ignored``."""
    out = Output.create(spark, output)
    parsed = parse_counts(Inputs(spark, source).count_lines)
    ignored = parsed.filter("gene_count IS NULL").drop("gene_id", "gene_count")

    def write_combined() -> DataFrame:
        table = out.table(genes.max_counts_by_gene(parsed).drop("valid_lines"), "table")
        _write_counts(out, table)
        return table

    table, ignored_count = run_concurrently(
        spark, write_combined, lambda: out.set_aside(ignored, "ignored")
    )
    out.report(ignored_lines=ignored_count)
    return table


def shared_fragment_gene_counts(
    spark: SparkSession, source: Source, *, iterations: int = genes.EM_ITERATIONS
) -> DataFrame:
    """Estimate gene counts, including ambiguous fragments, by expectation-maximization (EM).

    A fragment that overlaps several genes is allocated in proportion to each gene's current estimate.
    """
    inputs = Inputs(spark, source)
    return genes.estimate_gene_counts(
        genes.find_gene_overlaps(inputs.alignments, parse_exons(inputs.gtf_lines)),
        iterations,
    )
