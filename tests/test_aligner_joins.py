"""Tests for the aligners' join strategies when inputs are too large to broadcast. All sequences are synthetic."""

import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from strandloom import bounded, catalog
from tests.comparing import collect_sorted_rows
from tests.tables import (
    dictionary,
    fastq,
    genome_blocks,
    lines,
    random_bases,
    reverse_complement,
    write_tables,
)

GENOME = random_bases(Random(12), 10_000)
FRAGMENTS = (1000, 4000, 7000)
ORIGINS = [(start + offset + 1,) for start in FRAGMENTS for offset in (0, 200)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write a few error-free read pairs and a transcript whose last exon aligns only via a known junction."""
    mates = (
        (
            pos,
            GENOME[pos : pos + 100],
            reverse_complement(GENOME[pos + 200 : pos + 300]),
        )
        for pos in FRAGMENTS
    )
    return write_tables(
        tmp_path_factory.mktemp("joined"),
        ref_blocks=genome_blocks("chr1", GENOME),
        dict_lines=dictionary(chr1=50_000_000),
        fastq_lines=lines(
            {"a": fastq(*((f"pair{pos}", seq) for pos, *seqs in mates for seq in seqs))}
        ),
        rna_fastq_lines=lines(
            {
                "a": fastq(
                    (
                        "transcript",
                        GENOME[2000:2080] + GENOME[3000:3080] + GENOME[6000:6018],
                    )
                )
            }
        ),
        junction_lines=lines({"a": ["chr1\t3081\t6000\t1\t1\t0\t5\t0\t30"]}),
    )


@pytest.fixture
def plans(monkeypatch) -> dict[str, str]:
    """Capture each written table's physical plan by name, with a broadcast limit that even a few rows exceed."""

    def capture_plan(writer, path, *args, **kwargs):
        plans_by_table[path.rpartition("/")[2]] += (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        return original_parquet(writer, path, *args, **kwargs)

    original_parquet = DataFrameWriter.parquet
    plans_by_table = defaultdict(str)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 1000)
    return plans_by_table


def broadcast_keys(*plans: str) -> set[str]:
    """Return the left-side join keys of all broadcast hash joins in the plans."""
    return set(
        re.findall(
            r"(\w+)#",
            "".join(re.findall(r"BroadcastHashJoin \[(.*?\])", "".join(plans))),
        )
    )


def test_junctions_and_known_nodes_are_not_broadcast_for_every_exon(
    spark, tables, plans
):
    aligned_df = catalog.jobs()["align_transcript_reads"](
        spark, tables, single_end=True
    )
    assert collect_sorted_rows(aligned_df, "pos", "introns") == [(2001, 2)]
    assert (
        collect_sorted_rows(
            catalog.jobs()["rna_fastq_to_regions_and_counts"](spark, tables), "pos"
        )
        == ORIGINS
    )
    assert "LeftAnti" in plans["crossings"] and not broadcast_keys(
        plans["crossings"]
    ) & {"bin", "diagonal"}


def test_large_transcript_read_tables_are_not_broadcast(spark, tables, plans):
    aligned_df = catalog.jobs()["align_transcript_reads"](
        spark, tables, single_end=True
    )
    assert collect_sorted_rows(aligned_df, "pos", "introns", "mismatches") == [
        (2001, 2, 0)
    ]
    assert plans["records"] and "read_id" not in broadcast_keys(*plans.values())


def test_mate_join_does_not_broadcast_alignments_or_tiles(spark, tables, plans):
    assert (
        collect_sorted_rows(
            catalog.jobs()["place_mates_together"](spark, tables), "pos"
        )
        == ORIGINS
    )
    assert plans["alignments"] and not broadcast_keys(*plans.values()) & {
        "read_id",
        "tile",
    }


def test_fetched_reference_sequences_and_full_reads_are_shuffled_once(
    spark, tables, plans, many_tasks
):
    assert (
        collect_sorted_rows(catalog.jobs()["align_reads_local"](spark, tables), "pos")
        == ORIGINS
    )
    plan_after_fetch, *_ = re.split(r"Join \[contig#\w+, tile#", plans["alignments"])
    assert plan_after_fetch.count("Exchange hashpartitioning") == 1
    plan_after_alignment, *_ = plans["records"].split("LeftOuter")
    assert "Window" in plan_after_alignment and "Exchange" not in plan_after_alignment
