"""Test the saved genome index and compare exact matches with an exhaustive search. All sequences are synthetic."""

import re
import shutil
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from strandloom import bounded, catalog
from strandloom.operators import genome_index, salting
from strandloom.operators.genome import with_genome_pieces
from strandloom.operators.genome_index import GenomeIndex
from strandloom.operators.matches import MatchSearch
from strandloom.plans.align.jobs import build_genome_index, genome_index_matches
from strandloom.plans.align.options import IndexingOptions
from strandloom.session import run_concurrently
from strandloom.sinks import stored
from strandloom.sources.fastq import parse_valid_reads
from strandloom.sources.inputs import Inputs, Paths
from strandloom.storage import stage
from tests.aligning import damaged, repetitive_genome, merge_genome_blocks
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows
from tests.tables import (
    fastq,
    genome_blocks,
    lines,
    random_bases,
    reverse_complement,
    write_tables,
)


def find_all_matches(tables: str, min_match: int = 20) -> list[tuple]:
    kmer_index, matches = defaultdict(list), []
    for segment in merge_genome_blocks(tables):
        for ref_offset in range(len(segment[2]) - min_match + 1):
            kmer_index[segment[2][ref_offset : ref_offset + min_match]].append(
                (*segment, ref_offset)
            )
    for read in (
        row for row in expected(tables, "read_fastq").to_pylist() if row["seq"]
    ):
        seq = re.sub("[^ACGT]", "?", read["seq"].upper())
        for is_reverse, strand in ((False, seq), (True, reverse_complement(seq))):
            for read_offset in range(len(strand)):
                for contig, start, bases, ref_offset in kmer_index.get(
                    strand[read_offset : read_offset + min_match], ()
                ):
                    if not (
                        read_offset
                        and ref_offset
                        and strand[read_offset - 1] == bases[ref_offset - 1]
                    ):
                        length = [
                            *map(str.__eq__, strand[read_offset:], bases[ref_offset:]),
                            False,
                        ].index(False)
                        key = (read["file_name"], read["read_no"], is_reverse)
                        matches.append(
                            (*key, read_offset + 1, contig, start + ref_offset, length)
                        )
    return sorted(matches)


@pytest.fixture(scope="module")
def saved(spark, awkward, tmp_path_factory) -> Paths:
    """Return paths to the edge-case reads and their saved genome index, excluding the reference table."""
    base_dir = tmp_path_factory.mktemp("saved")
    assert (
        build_genome_index(
            spark, awkward, f"{base_dir}/an index", indexing=IndexingOptions(buckets=5)
        ).count()
        == 4
    )
    shutil.copytree(
        awkward,
        base_dir / "tables",
        ignore=shutil.ignore_patterns("ref_blocks.parquet"),
    )
    return Paths(tables=f"{base_dir}/tables", genome_index=f"{base_dir}/an index")


def test_finds_matches_using_only_saved_index(spark, awkward, saved):
    assert collect_sorted_rows(genome_index_matches(spark, saved)) == find_all_matches(
        awkward
    )
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(("min_match", "seed_length"), [(20, 17), (11, 11), (40, 9)])
def test_finds_matches_in_repeats_with_salting_and_no_broadcast(
    spark, tmp_path, monkeypatch, min_match, seed_length
):
    monkeypatch.setattr(genome_index, "MAX_BROADCAST_SEEDS", 0)
    monkeypatch.setattr(salting, "MIN_SHARE_ROWS", 8)
    rng = Random(min_match)
    genome = repetitive_genome(rng)
    seqs = [
        damaged(rng, genome[start : start + 90], start % 2, start % 3)
        for start in range(0, len(genome) - 50, 37)
    ]
    reads = [
        ("r", seq)
        for seq in (
            *seqs[::2],
            *map(reverse_complement, seqs[1::2]),
            genome[:20],
            genome[-19:],
        )
    ]
    tables = write_tables(
        tmp_path,
        ref_blocks=genome_blocks("chr1", genome),
        fastq_lines=lines({"a": fastq(*reads)}),
    )
    matches = genome_index_matches(
        spark, tables, indexing=IndexingOptions(seed_length), min_match=min_match
    )
    assert collect_sorted_rows(matches) == find_all_matches(tables, min_match)


def test_finds_matches_for_sample_reads(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    assert collect_sorted_rows(genome_index_matches(spark, tables)) == find_all_matches(
        tables
    )


def test_large_search_shuffles_only_reads(spark, saved, monkeypatch):
    monkeypatch.setattr(genome_index, "MAX_BROADCAST_SEEDS", 0)
    inputs = Inputs(spark, saved)
    matches = MatchSearch(
        stage(parse_valid_reads(inputs.fastq), "reads"), inputs.aligner_genome
    ).matches()
    plan = matches._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [seed" in plan and "Bucketed: true" in plan
    assert re.findall(r"Exchange hashpartitioning\(seed#\w+, (\d+)\)", plan) == ["5"]


def test_bucketed_join_salts_keys_skewed_on_either_side(spark, many_tasks, tmp_path):
    left_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 7, id div 2) AS key")
    right_df = spark.range(30_000).selectExpr(
        "id AS place", "IF(id % 3 = 0, 8, id) AS key"
    )
    stored.write_bucketed(right_df, f"{tmp_path}/table", ["key"], 8)
    bucketed = stored.read_bucketed(
        spark, f"{tmp_path}/table", "place bigint, key bigint", ["key"], 8
    )
    joined = salting.join_in_place(
        left_df, 30_000, bucketed, ["key"], salting.crowded_keys(bucketed, ["key"])
    )
    assert_tables_equal(joined, right_df.join(left_df, "key"))
    for key in (7, 8):
        assert (
            joined.filter(f"key + rand() * 0 = {key}")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )


@pytest.mark.parametrize(
    "name", ["align_reads_gapped", "place_mates_together", "rna_two_pass_alignment"]
)
def test_aligner_output_is_unchanged_with_saved_index(spark, awkward, saved, name):
    job = catalog.jobs()[name]
    assert_tables_equal(
        *run_concurrently(spark, lambda: job(spark, saved), lambda: job(spark, awkward))
    )


def test_large_genome_uses_bucketed_join_and_salts_hotspots(
    spark, many_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    genome = random_bases(Random(7), 40_000) + "A" * 400
    index = GenomeIndex.save(
        spark.createDataFrame(genome_blocks("chr1", genome)),
        f"{tmp_path}/index",
        buckets=5,
    )
    assert collect_sorted_rows(index.repeats.selectExpr("shares > 1")) == [(True,)]

    def get_segments(start_expr: str):
        starts = spark.range(3000).selectExpr(
            "id", "'chr1' AS contig", f"{start_expr} AS start_pos"
        )
        return with_genome_pieces(
            starts.selectExpr("*", "start_pos + 49 AS end_pos"), index.tiles
        )

    plan = get_segments("id * 13 + 1")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\),", plan
    ) == ["5"]
    skewed_rows = (
        get_segments("IF(id % 2 = 0, 500, id * 13)")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert all(
        genome.startswith(row.genome, row.piece_start - 1) for row in skewed_rows
    )
    assert sum(len(row.genome) for row in skewed_rows) == 3000 * 50
    assert len({row.task for row in skewed_rows if row.start_pos == 500}) > 1


@pytest.mark.parametrize(
    "name", ["align_reads_gapped", "place_mates_together", "rna_two_pass_alignment"]
)
def test_aligner_output_is_unchanged_when_saved_reference_is_not_broadcast(
    spark, saved, monkeypatch, name
):
    expected_df = catalog.jobs()[name](spark, saved)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    assert_tables_equal(catalog.jobs()[name](spark, saved), expected_df)


@pytest.mark.parametrize("left_out", ["manifest.json", "*_00003.*", "tiles", "repeats"])
def test_rejects_incomplete_index(spark, saved, tmp_path, left_out):
    shutil.copytree(
        saved.genome_index, tmp_path / "index", ignore=shutil.ignore_patterns(left_out)
    )
    with pytest.raises(FileNotFoundError):
        GenomeIndex.load(spark, f"{tmp_path}/index")


def test_rejects_index_with_seeds_longer_than_min_match(spark, saved):
    with pytest.raises(ValueError, match="can't find matches of 15"):
        genome_index_matches(spark, saved, min_match=15)
