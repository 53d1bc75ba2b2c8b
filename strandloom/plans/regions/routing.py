"""Jobs that route alignment records to genomic regions and process them by region."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strandloom import storage
from strandloom.functions import derive_columns, flags, named_columns
from strandloom.operators import load
from strandloom.operators.contigs import REGION_ORDER, with_contig_idx
from strandloom.operators.filters import PairMode
from strandloom.operators.folding import RegionAggregator, aggregate_regions
from strandloom.operators.mate_overlap import MATE_OVERLAP_MASKING
from strandloom.operators.mates import describe_pairs, gather_extents
from strandloom.operators.regions import DEFAULT_COVERAGE, EvenRegions
from strandloom.operators.rewriting import RegionRewrite, rewrite_regions
from strandloom.operators.routing import route, with_region_ids
from strandloom.plans.regions.options import DEFAULT_ROUTING, Routing
from strandloom.session import run_concurrently
from strandloom.sinks.ordered import read_ordered
from strandloom.sinks.output import HEADER, Output
from strandloom.sinks.sam import Header
from strandloom.sources import sam
from strandloom.sources.inputs import Inputs, Source

ROUTE_COLUMNS = ("region_id", "rec_id", "contig", "pos", "is_home")

_DROP_SPLIT_ROUTING = Routing(PairMode.DROP_SPLIT)


def assign_regions(
    spark: SparkSession, source: Source, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Route each record that passes the filter to every region in which it or its mate starts or ends.

    The first of these regions is marked ``is_home``.
    """
    return routing.alignments(Inputs(spark, source), once=True).select(*ROUTE_COLUMNS)


def region_read_counts(
    spark: SparkSession, source: Source, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Count the records routed to each region and compute its load relative to the mean of non-empty regions."""
    inputs = Inputs(spark, source)
    regions = routing.regions(inputs)
    routed = route(inputs.alignments_once(), regions, routing.mode).select(
        "region_id", "is_home"
    )
    counts = (
        routed.union(regions.table.selectExpr("region_id", "NULL"))
        .groupBy("region_id")
        .agg(*named_columns(records="count(is_home)", home_records="count_if(is_home)"))
    )
    # The unpartitioned windows process only one row per region, regardless of the record count.
    totals = derive_columns(
        counts,
        total_records="sum(records) OVER ()",
        used_regions="count_if(records > 0) OVER ()",
    )
    return derive_columns(
        totals,
        load_factor="try_divide(records, try_divide(total_records, used_regions))",
    )


def filter_counters(
    spark: SparkSession, source: Source, *, routing: Routing = _DROP_SPLIT_ROUTING
) -> DataFrame:
    """Count the malformed, filtered and retained records of each SAM file, along with their region assignments."""
    inputs, mode = Inputs(spark, source), routing.mode
    lines = inputs.sam_lines
    located = with_region_ids(sam.parse_sam(lines), routing.regions(inputs), mode)
    # Header lines don't affect the counts, but ensure that a file without records still gets an output row.
    all_lines = located.unionByName(
        lines.filter(sam.IS_HEADER).select("file_name"), allowMissingColumns=True
    )
    return all_lines.groupBy("file_name").agg(
        *named_columns(
            lines_in="count(is_valid)",
            malformed="count_if(NOT is_valid)",
            **mode.counters(among="is_valid"),
            region_rows=f"sum(IF({mode.keeps}, size(array_compact(region_ids)), 0))",
            unrouted=f"count_if({mode.keeps} AND home_id IS NULL)",
        )
    )


def split_pair_links(
    spark: SparkSession, source: Source, *, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Count the read pairs that link regions on different contigs.

    These pairs may indicate rearrangements, which are missed when split pairs are dropped.
    """
    inputs = Inputs(spark, source)
    regions = EvenRegions(inputs.contigs, coverage)
    pairs = describe_pairs(gather_extents(inputs.alignments_once())).filter(
        "status = 'split'"
    )
    for mate in ("mate1", "mate2"):
        indexed = with_contig_idx(
            derive_columns(pairs, contig=f"{mate}.contig"), inputs.contigs
        )
        located = regions.locate(indexed, "contig", region=f"{mate}.pos").filter(
            "region IS NOT NULL"
        )
        mate_struct = f"struct(contig_idx, contig, region, {mate}.pos, {mate}.mapq)"
        pairs = derive_columns(located, **{mate: mate_struct}).select("mate1", "mate2")
    return (
        pairs.selectExpr("least(mate1, mate2) AS a", "greatest(mate1, mate2) AS b")
        .groupBy(
            *named_columns(
                contig_a="a.contig",
                region_a="a.region",
                contig_b="b.contig",
                region_b="b.region",
            )
        )
        .agg(
            *named_columns(
                pairs="count(*)",
                confident_pairs=f"count_if(least(a.mapq, b.mapq) >= {flags.CONFIDENT_MAPQ})",
                min_pos_a="min(a.pos)",
                max_pos_a="max(a.pos)",
                min_pos_b="min(b.pos)",
                max_pos_b="max(b.pos)",
            )
        )
    )


def approx_region_complexity(
    spark: SparkSession, source: Source, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Approximate the distinct fragment and read start counts per region, as a cheap estimate of duplication."""
    return load.region_complexity(routing.alignments(Inputs(spark, source), once=True))


def _summarize_neighbours(records: pa.RecordBatch) -> dict:
    contigs = records["contig"]
    positions = records["pos"]
    strands = pc.bit_wise_and(records["flag"], flags.REVERSE)
    gaps = pc.subtract(positions[1:], positions[:-1]).filter(
        pc.equal(contigs[1:], contigs[:-1])
    )
    first, last = (
        records.select(["rec_id", "contig", "pos", "flag"])
        .take([0, records.num_rows - 1])
        .to_pylist()
    )
    return {
        "records": records.num_rows,
        "first": first,
        "last": last,
        "largest_step": pc.max(gaps).as_py(),
        "strand_changes": pc.not_equal(strands[1:], strands[:-1]).true_count,
    }


def _merge_summaries(earlier: dict, later: dict) -> dict:
    left, right = earlier["last"], later["first"]
    are_comparable = left["contig"] == right["contig"] and None not in (
        left["contig"],
        left["pos"],
        right["pos"],
    )
    gaps = (
        earlier["largest_step"],
        right["pos"] - left["pos"] if are_comparable else None,
        later["largest_step"],
    )
    strand_changed = bool((left["flag"] ^ right["flag"]) & flags.REVERSE)
    return {
        "records": earlier["records"] + later["records"],
        "first": earlier["first"],
        "last": later["last"],
        "largest_step": max((gap for gap in gaps if gap is not None), default=None),
        "strand_changes": earlier["strand_changes"]
        + strand_changed
        + later["strand_changes"],
    }


_RECORD_TYPE = "struct<rec_id: bigint, contig: string, pos: bigint, flag: int>"

NEIGHBOUR_STEP = RegionAggregator(
    columns=("rec_id", "contig", "pos", "flag"),
    schema=f"records bigint, first {_RECORD_TYPE}, last {_RECORD_TYPE}, largest_step bigint, strand_changes bigint",
    summarise=_summarize_neighbours,
    combine=_merge_summaries,
    result=(
        "records",
        "first.rec_id AS first_rec_id",
        "last.rec_id AS last_rec_id",
        "largest_step",
        "strand_changes",
    ),
)


def region_custom_step(
    spark: SparkSession,
    source: Source,
    *,
    routing: Routing = DEFAULT_ROUTING,
    step: RegionAggregator = NEIGHBOUR_STEP,
) -> DataFrame:
    """Aggregate each region's sorted records with a user-defined ``step``.

    The default step compares adjacent records to find the largest position gap and count strand changes.
    """
    inputs = Inputs(spark, source)
    routed = with_contig_idx(routing.alignments(inputs), inputs.contigs)
    return aggregate_regions(routed, [*REGION_ORDER, "rec_id"], step)


def region_rewrite_step(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    step: RegionRewrite = MATE_OVERLAP_MASKING,
) -> DataFrame:
    """Transform each region's sorted records with a user-defined ``step`` and write them, sorted, to ``regions``.

    The default step masks base qualities at positions already covered by the other mate.
    """
    inputs = Inputs(spark, source)
    out = Output.create(spark, output)
    routed = routing.alignments(inputs)
    rewritten = rewrite_regions(routed, inputs.contigs, step)
    writer = rewritten.write.options(**storage.MANY_FILES_OPTIONS).partitionBy(
        "region_id"
    )
    run_concurrently(
        spark,
        lambda: storage.publish_once(spark, out / "regions", writer.parquet),
        lambda: out.note(
            HEADER, Header.of(inputs.contigs, inputs.read_group_lines).text
        ),
    )
    added_columns = [
        name
        for name in rewritten.columns
        if name not in (*routed.columns, "contig_idx")
    ]
    written = read_ordered(spark, out / "regions", rewritten.schema, by="region_id")
    return written.select("region_id", "rec_id", "sort_no", "qual", *added_columns)
