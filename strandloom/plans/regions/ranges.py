"""Genomic ranges covered by each region's reads, used as target intervals by downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions import derive_columns
from strandloom.functions.text import interval_text, join_with_tabs
from strandloom.operators import ranges
from strandloom.operators.contigs import CONTIG_ORDER, with_contig_idx
from strandloom.operators.salting import with_group_aggregates
from strandloom.operators.site_catalog import SiteCatalog
from strandloom.plans.regions.options import DEFAULT_ROUTING, Routing
from strandloom.sinks.ordered import write_partitioned_lines
from strandloom.sinks.output import Output
from strandloom.sources.bed import target_intervals
from strandloom.sources.inputs import Inputs, Source
from strandloom.storage import stage

_BED_LINE = join_with_tabs("contig", "string(bed_start)", "string(bed_end)")
_BED_ORDER = ("bed_start", "bed_end")


def _get_covered_ranges(inputs: Inputs, routing: Routing) -> DataFrame:
    return ranges.covered(routing.alignments(inputs, once=True), within=["region_id"])


def _write_table_and_text(
    out: Output,
    df: DataFrame,
    contigs: DataFrame,
    order_by: tuple[str, ...],
    line_expr: str,
) -> DataFrame:
    """Write ``df`` to ``table``, export that table as sorted text under ``regions``, and return the table."""
    table = out.table(df, "table")
    write_partitioned_lines(
        with_contig_idx(table, contigs),
        out / "regions",
        "region_id",
        [*CONTIG_ORDER, *order_by],
        line_expr,
    )
    return table


def covered_ranges(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Merge each region's alignments into ranges, bridging gaps of up to 50 bases, and write its interval list."""
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    covered = derive_columns(
        _get_covered_ranges(inputs, routing),
        interval_text=interval_text("contig", "start_pos", "end_pos"),
    )
    table = _write_table_and_text(
        out, covered, inputs.contigs, ("start_pos",), "interval_text"
    )
    first_range = f"min(struct({', '.join(CONTIG_ORDER)}, start_pos))"
    with_list_name = with_group_aggregates(
        with_contig_idx(table, inputs.contigs),
        ["region_id"],
        "start_pos",
        list_name=f"concat(count(*), 'regions_', {first_range}.contig, '-', {first_range}.start_pos)",
    )
    return with_list_name.select(*table.columns, "list_name")


def padded_ranges(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    padding: int = ranges.SITE_PADDING,
    keep_last_base: bool = False,
) -> DataFrame:
    """Pad the start of each region's covered ranges, merge them, and write them as BED."""
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    bed = ranges.padded(_get_covered_ranges(inputs, routing), padding, keep_last_base)
    return _write_table_and_text(out, bed, inputs.contigs, _BED_ORDER, _BED_LINE)


def exome_region_intervals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    keep_last_base: bool = False,
) -> DataFrame:
    """Intersect each region's covered ranges with the capture targets, and write the result as BED."""
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    intervals = ranges.covered_targets(
        _get_covered_ranges(inputs, routing),
        target_intervals(inputs.targets),
        keep_last_base,
    )
    return _write_table_and_text(out, intervals, inputs.contigs, _BED_ORDER, _BED_LINE)


def region_known_sites(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    padding: int = ranges.SITE_PADDING,
) -> DataFrame:
    """Filter known sites to each region's padded ranges, and write them as sorted VCF lines.

    If a stored site catalog is given, only the tiles that overlap these ranges are read.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    bed = ranges.padded(_get_covered_ranges(inputs, routing), padding)
    if inputs.paths.site_catalog:
        bed = stage(bed, "padded")
        catalog = SiteCatalog.load(spark, inputs.paths.site_catalog)
        known_sites = catalog.sites_near(
            derive_columns(bed, start_pos="bed_start + 1", end_pos="bed_end")
        )
    else:
        known_sites = inputs.known_sites
    alt_text = "IF(array_max(alt_alleles) IS NULL, '.', array_join(alt_alleles, ','))"
    sites = ranges.sites_within(
        derive_columns(known_sites, alt_text=alt_text).drop(
            "alt_alleles", "allele_freq"
        ),
        bed,
    )
    fields = (
        "contig",
        "string(pos)",
        "coalesce(site_name, '.')",
        "coalesce(ref_allele, '.')",
        "alt_text",
    )
    return _write_table_and_text(
        out,
        sites,
        inputs.contigs,
        ("pos", "file_name"),
        join_with_tabs(*fields, "array_repeat('.', 3)"),
    )
