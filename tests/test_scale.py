"""Check that code paths specific to large or skewed data preserve results and distribute work across tasks."""

import gzip
import time
from contextlib import ExitStack
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from strandloom import bounded, catalog, storage
from strandloom.bounded import collect_metadata, broadcast_lookup_table
from strandloom.operators import numbering
from strandloom.operators.components import component_labels
from strandloom.operators.genome import genome_tiles, with_genome_pieces
from strandloom.operators.intervals import overlap_join
from strandloom.operators.regions import EvenRegions, ListedRegions
from strandloom.operators.routing import route
from strandloom.operators.salting import join_skewed, with_group_aggregates
from strandloom.plans.coverage.jobs import depth_runs
from strandloom.plans.ingest.reads import input_inventory
from strandloom.plans.regions.options import Routing
from strandloom.plans.regions.planning import dry_run_plan
from strandloom.plans.regions.routing import ROUTE_COLUMNS, assign_regions
from strandloom.session import setting
from strandloom.sources.inputs import Inputs, Paths
from strandloom.sources.lines import read_lines
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows
from tests.tables import dictionary, record, write_tables


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_LOOKUP_ROWS", 10)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 2000)
    for num_rows, width, expect_broadcast in (
        (10, 1, True),
        (11, 1, True),
        (40, 1, False),
        (3, 1000, False),
    ):
        lookup = broadcast_lookup_table(
            spark.range(num_rows).selectExpr("id", f"repeat('x', {width}) AS text")
        )
        joined = spark.range(50).join(lookup, "id")
        assert (
            "BroadcastHashJoin" in get_final_plan(joined)
        ) == expect_broadcast and joined.count() == num_rows


@pytest.mark.parametrize(
    "name",
    [
        "bed_split_to_region_files",
        "bam_round_trip",
        "write_sam",
        "recalibration_table",
        "region_gene_counts",
        "known_site_allele_counts",
        "on_target_rate",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, awkward, many_tasks, monkeypatch, name
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    assert_tables_equal(catalog.jobs()[name](spark, awkward), expected(awkward, name))


@pytest.mark.parametrize(
    "name", ["read_dictionary", "genome_regions", "bed_regions", "chunk_bgzf_fastq"]
)
def test_results_are_unchanged_with_distributed_row_numbering(
    spark, awkward, many_tasks, monkeypatch, name
):
    monkeypatch.setattr(bounded, "MAX_ONE_TASK_BYTES", 0)
    monkeypatch.setattr(numbering, "STRETCH_ROWS", 3)
    assert_tables_equal(catalog.jobs()[name](spark, awkward), expected(awkward, name))


def test_collect_metadata_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 10 files"):
        collect_metadata(spark.range(11), "files", max_rows=10)


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged = storage.stage(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged.inputFiles()
    )


def test_overlapping_config_overrides_restore_original_value(spark):
    key = "spark.sql.files.openCostInBytes"
    original = spark.conf.get(key)
    first = setting(spark, key, 1)
    second = setting(spark, key, 1)
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get(key) == "1"
    assert spark.conf.get(key) == original


def test_routing_avoids_shuffle_and_prunes_columns(spark, awkward, many_tasks):
    plan = get_final_plan(assign_regions(spark, awkward))
    assert (
        "ShuffleQueryStage" not in plan
        and "NestedLoop" not in plan
        and "qual#" not in plan
    )


def test_routing_by_region_table_matches_computed_regions(spark, awkward):
    inputs = Inputs(spark, awkward)
    routed = route(inputs.alignments, ListedRegions(EvenRegions(inputs.contigs).table))
    assert_tables_equal(
        routed.select(*ROUTE_COLUMNS), expected(awkward, "assign_regions")
    )


def test_group_aggregates_spread_hot_key_across_partitions(spark, many_tasks):
    df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS key")
    totals = with_group_aggregates(df, ["key"], "id", size="count(*)")
    assert collect_sorted_rows(totals.groupBy("size").count()) == [
        (1, 6000),
        (3000, 3000),
    ]
    assert (
        max(
            count
            for _, count in totals.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )


def test_salted_join_spreads_hot_key_and_matches_plain_join(spark, many_tasks):
    left = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id div 2) AS key")
    right = spark.range(-1, 14_000).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS letter"
    )
    joined = join_skewed(
        left, right, left.groupBy("key").count().filter("count > 1"), "id"
    )
    assert collect_sorted_rows(joined) == collect_sorted_rows(left.join(right, "key"))
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_aqe_splits_skewed_bin_in_overlap_join(spark, many_tasks):
    reads = spark.range(90_000, numPartitions=8).selectExpr(
        "'chr1' AS contig", "IF(id % 3 = 0, 5, id * 50) AS start_pos", "id"
    )
    exons = (
        spark.range(4000)
        .selectExpr(
            "'chr1' AS contig", "id * 1000 AS start_pos", "id * 1000 + 9 AS end_pos"
        )
        .distinct()
    )
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2),
    ):
        assert "skew=true" in get_final_plan(
            overlap_join(reads.withColumn("end_pos", F.col("start_pos")), exons)
        )


def test_connected_components_of_long_chains(spark):
    nodes = [f"n{i:03d}" for i in range(70)]
    Random(5).shuffle(nodes)
    chains = [nodes[:50], nodes[50:66], nodes[66:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    labels = component_labels(
        spark.createDataFrame(edges, "node string, neighbour string")
    )
    assert collect_sorted_rows(labels) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_aqe_splits_skewed_tile_in_genome_join(spark, many_tasks):
    reads = spark.range(90_000, numPartitions=8).selectExpr(
        "'chr1' AS contig",
        "IF(id % 3 = 0, 5, id) AS start_pos",
        "start_pos AS end_pos",
        "sha(string(id)) AS seq",
    )
    genome = spark.range(100).selectExpr(
        "'chr1' AS contig", "id * 1000 AS start_pos", "repeat('A', 1000) AS bases"
    )
    joined = with_genome_pieces(reads, storage.stage(genome_tiles(genome), "tiles"))
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2),
    ):
        assert "skew=true" in get_final_plan(joined)


def test_depth_runs_handles_long_cigar_within_time_limit(spark, tmp_path):
    tables = write_tables(
        tmp_path, alignments=[record(cigar="1M1D" * 20_000, seq="A" * 20_000)]
    )
    start = time.perf_counter()
    runs = collect_sorted_rows(depth_runs(spark, tables), "start_pos", "end_pos")
    assert time.perf_counter() - start < 30
    assert runs == [(pos, pos) for pos in range(100, 40_100, 2)]


def test_staged_tables_are_deleted_after_last_use(spark):
    @storage.staged_result
    def double_ids():
        staged_tables.append(storage.stage(spark.range(3), "numbers"))
        return staged_tables[0].selectExpr("2 * id AS twice")

    staged_tables = []
    assert collect_sorted_rows(double_ids()) == [(0,), (2,), (4,)]
    assert not any(
        storage.exists(spark, path) for path in staged_tables[0].inputFiles()
    )


def test_measuring_input_size_does_not_write_tables(
    spark, awkward, tmp_path, monkeypatch
):
    (tmp_path / "a.fq").write_text("@r\nAC\n+\nII\n")
    (tmp_path / "b.fq.gz").write_bytes(gzip.compress(b"@r\nA\n+\nI\n@cut\n"))
    monkeypatch.setattr(storage, "write_table", None)
    source = Paths(fastq=str(tmp_path))
    assert collect_sorted_rows(
        input_inventory(spark, source), "line_count", "size_bytes", "records"
    ) == [(4, 11, 1), (5, 14, 2)]
    assert collect_sorted_rows(
        dry_run_plan(spark, replace(source, tables=awkward)), "input_bytes"
    ) == [(25,), (25,)]


def test_lines_are_counted_once_when_splits_exceed_lookup_row_limit(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.txt").write_text("".join(f"{i}\n" for i in range(500)))
    monkeypatch.setattr(bounded, "MAX_LOOKUP_ROWS", 3)
    monkeypatch.setattr(bounded, "broadcast_if_small", None)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 200):
        actual = collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "line_no", "line_text"
        )
    assert actual == [(i, str(i)) for i in range(500)]


def test_move_entries_renames_in_bulk_without_overwriting(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    for folder in (source, target):
        folder.mkdir()
    for i in range(101):
        (source / str(i)).write_text(str(i))
    storage.move_entries(
        spark, str(source), str(target), {str(i): f"part-{i}" for i in range(100)}
    )
    with pytest.raises(OSError, match="could not rename"):
        storage.move_entries(spark, str(source), str(target), {"100": "part-7"})
    assert [(target / f"part-{i}").read_text() for i in range(100)] == list(
        map(str, range(100))
    )
    assert storage.list_names(spark, str(source)) == ["100"]


@pytest.mark.parametrize("kind", ["alignments", "sam"])
def test_region_count_can_be_derived_from_input_size(spark, tmp_path, kind):
    tables = write_tables(tmp_path, dict_lines=dictionary(chr1=2500))
    inputs = Inputs(
        spark, Paths(tables=tables, **{kind: f"{tables}/alignments.parquet"})
    )
    assert Routing(coverage_from_size=True).regions(inputs).table.count() == 25
