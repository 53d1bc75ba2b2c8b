"""Streaming jobs for alignment records."""

from pyspark.sql import DataFrame, SparkSession

from strandloom import storage
from strandloom.functions import named_columns
from strandloom.operators import duplicates, mates, ranges
from strandloom.operators.filters import FILTER_OUTCOMES, PairMode
from strandloom.operators.routing import route
from strandloom.plans.regions.options import DEFAULT_ROUTING, Routing
from strandloom.plans.regions.planning import has_regions, save_regions
from strandloom.plans.regions.routing import ROUTE_COLUMNS
from strandloom.session import get_shuffle_partitions
from strandloom.sinks.versions import save_version
from strandloom.sources.inputs import Source
from strandloom.streaming.arrivals import get_alignment_source, open_stream

_HOUR_MICROS = 3_600_000_000
_FRAGMENT_COLUMNS = ("read_name", "first_rec_id", "second_rec_id")


def stream_region_routing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Route each micro-batch to its regions and append it partitioned by region, exactly once across restarts."""
    inputs, out = open_stream(spark, source, output, routing=routing)
    regions = routing.regions(inputs, out)
    if not has_regions(out):
        save_regions(out, regions.table)

    def append_batch(records: DataFrame, batch_id: int) -> None:
        # Range partitioning keeps a small region in one file per batch and splits a large one across tasks.
        routed = route(records, regions, routing.mode).repartitionByRange(
            get_shuffle_partitions(spark), "region_id", "rec_id"
        )
        writer = routed.write.options(**storage.MANY_FILES_OPTIONS).partitionBy(
            "region_id"
        )
        storage.publish_once(spark, out / f"regions/batch={batch_id}", writer.parquet)

    stream = get_alignment_source(inputs, out)
    storage.make_folder(spark, out / "regions")
    stream.for_each_batch(append_batch)
    return storage.read_table(
        spark, route(stream.no_rows, regions).schema, out / "regions"
    ).select(*ROUTE_COLUMNS)


def stream_hourly_counters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    mode: PairMode = PairMode.DROP_SPLIT,
) -> DataFrame:
    """Incrementally aggregate filter counters by read group and UTC hour of ``written_at``."""
    stream = get_alignment_source(*open_stream(spark, source, output, mode=mode))
    hour_start = f"timestamp_micros(unix_micros(written_at) - pmod(unix_micros(written_at), {_HOUR_MICROS}))"

    def count_by_hour(records: DataFrame) -> DataFrame:
        grouped = records.groupBy(*named_columns(hour_start=hour_start), "read_group")
        return grouped.agg(
            *named_columns(records="count(*)", **PairMode(mode).counters())
        )

    def merge_counters(counters: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in ("records", *FILTER_OUTCOMES)}
        return counters.groupBy("hour_start", "read_group").agg(
            *named_columns(**sum_exprs)
        )

    return stream.publish(stream.upsert_all("counters", count_by_hour, merge_counters))


def _get_completed_pairs(gathered: DataFrame) -> DataFrame:
    pairs = mates.describe_pairs(gathered).filter("status != 'orphan'")
    return pairs.select(*_FRAGMENT_COLUMNS, "status", "insert_size")


def stream_mate_pairs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Match mates across any number of micro-batches, and publish the completed pairs after each batch.

    Read names that are still unmatched after all available data is processed are saved to ``waiting``.
    """
    inputs, out = open_stream(spark, source, output)
    stream = get_alignment_source(inputs, out)
    table = stream.keep_published(
        "pairs", mates.gather_extents, mates.merge_gathered, _get_completed_pairs
    )
    orphans = (
        mates.describe_pairs(table.read())
        .filter("status = 'orphan'")
        .select(*_FRAGMENT_COLUMNS)
    )
    save_version(orphans, out / "waiting", waiting_names="count(*)")
    return stream.published()


def stream_duplicate_sets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally update each duplicate set's size and best read as more lanes of a library arrive."""
    stream = get_alignment_source(*open_stream(spark, source, output))
    duplicate_sets = stream.upsert_all(
        "sets", duplicates.duplicate_sets, duplicates.merge_sets
    )
    best_read_exprs = ("best.rec_id AS best_rec_id", "-best.rank AS best_score")
    return stream.publish(
        duplicate_sets.selectExpr(*duplicates.SET_KEY, "set_size", *best_read_exprs)
    )


def stream_covered_ranges(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the covered genomic ranges after each micro-batch; a late record can merge several ranges into one."""
    stream = get_alignment_source(*open_stream(spark, source, output))
    stream.keep_published("ranges", ranges.covered, ranges.merge_covered)
    return stream.published()
