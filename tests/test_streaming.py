"""Tests that streams match batch results in any arrival order and recover from failures. All data is synthetic."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strandloom import catalog
from strandloom.plans.export.jobs import bam_round_trip
from strandloom.plans.regions.options import Routing
from strandloom.sources.inputs import Paths
from strandloom.streaming.alignments import (
    stream_covered_ranges,
    stream_mate_pairs,
    stream_region_routing,
)
from strandloom.streaming.arrivals import FileStreamSource
from strandloom.streaming.table import UpsertTable
from strandloom.streaming.text_files import stream_count_upsert, stream_fastq_intake
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows
from tests.outputs import read_table_rows
from tests.tables import dictionary, record, write_tables


def write_stream_input(tmp_path, name, records):
    write_tables(tmp_path / name, alignments=records)
    (tmp_path / "inbox").mkdir(exist_ok=True)
    (tmp_path / "inbox" / name).write_bytes(
        (tmp_path / name / "alignments.parquet").read_bytes()
    )
    return Paths(alignments=str(tmp_path / "inbox"))


def test_upsert_is_idempotent_per_batch(spark, tmp_path):
    def make_batch(batch_id):
        return spark.createDataFrame(
            [("all", 1), (f"only{batch_id}", 1)], "key string, total bigint"
        )

    table = UpsertTable(
        spark,
        str(tmp_path),
        make_batch(0).schema,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
    )
    assert table.read().isEmpty()
    for batch_id in range(7):
        table.upsert(make_batch(batch_id), batch_id)
        table.upsert(make_batch(batch_id), batch_id)
        assert collect_sorted_rows(table.read()) == [
            ("all", batch_id + 1),
            *((f"only{i}", 1) for i in range(batch_id + 1)),
        ]
    assert sorted(folder.name[-1] for folder in tmp_path.iterdir()) == ["4", "6", "7"]
    reopened_table = UpsertTable(spark, str(tmp_path), table.schema, table.merge)
    reopened_table.upsert(make_batch(7), 7)
    assert [int(folder[-1]) for folder in reopened_table.superseded()] == [4, 6, 7]


@pytest.mark.parametrize(
    "name", ["stream_fastq_intake", "stream_best_variants", "stream_duplicate_sets"]
)
def test_exactly_once_with_crashes_before_and_after_upsert(
    spark, awkward, tmp_path, monkeypatch, name
):
    job = catalog.jobs()[name]
    upsert = UpsertTable.upsert

    def crash_before(table, rows, batch_id):
        if batch_id == 1:
            raise OSError("lost")
        upsert(table, rows, batch_id)

    def crash_after(table, rows, batch_id):
        upsert(table, rows, batch_id)
        raise OSError("lost")

    for failing_upsert in (crash_before, crash_after):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(UpsertTable, "upsert", failing_upsert)
            job(spark, awkward, str(tmp_path))
    assert_tables_equal(job(spark, awkward, str(tmp_path)), expected(awkward, name))
    assert_tables_equal(job(spark, awkward, str(tmp_path)), expected(awkward, name))


@pytest.mark.parametrize("name", ["stream_mate_pairs", "stream_covered_ranges"])
def test_completed_batches_are_published_before_stream_failure(
    spark, awkward, tmp_path, monkeypatch, name
):
    def fail_after_two_batches(stream, handler):
        def process_batch(batch, batch_id):
            if batch_id == 2:
                raise OSError("lost")
            processed_rows.extend(batch.toArrow().to_pylist())
            handler(batch, batch_id)

        for_each_batch(stream, process_batch)

    for_each_batch = FileStreamSource.for_each_batch
    processed_rows = []
    monkeypatch.setattr(FileStreamSource, "for_each_batch", fail_after_two_batches)
    with pytest.raises(StreamingQueryException, match="lost"):
        catalog.jobs()[name](spark, awkward, f"{tmp_path}/out")
    latest_snapshot = spark.read.parquet(
        str(max(tmp_path.glob("out/published/version-*")))
    )
    assert_tables_equal(
        latest_snapshot,
        expected(write_tables(tmp_path / "seen", alignments=processed_rows), name),
    )


def test_fastq_ingestion_writes_each_read_once(spark, awkward, tmp_path):
    stream_fastq_intake(spark, awkward, str(tmp_path))
    folders = [
        tmp_path / "reads",
        tmp_path / "quarantine",
        max((tmp_path / "incomplete").glob("batch=*")),
    ]
    valid, quarantined, incomplete = (
        spark.read.parquet(str(folder)).drop("raw_lines", "batch") for folder in folders
    )
    assert collect_sorted_rows(valid.select("status").distinct()) == [("ok",)]
    assert_tables_equal(
        valid.union(quarantined).union(incomplete), expected(awkward, "read_fastq")
    )


def test_routing_handles_out_of_order_records_and_batch_replay(
    spark, awkward, tmp_path
):
    records = pq.read_table(f"{awkward}/alignments.parquet").to_pylist()
    Random(2).shuffle(records)
    source = Paths(
        tables=awkward,
        alignments=write_stream_input(tmp_path, "early", records[:500]).alignments,
    )
    stream_region_routing(spark, source, str(tmp_path / "out"))
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for name in ("0", ".0.crc"):
        (tmp_path / "out/checkpoint/commits" / name).unlink()
    write_stream_input(tmp_path, "late", records[500:])
    assert_tables_equal(
        stream_region_routing(spark, source, str(tmp_path / "out")),
        expected(awkward, "assign_regions"),
    )
    with pytest.raises(ValueError, match="routing"):
        stream_region_routing(
            spark, source, str(tmp_path / "out"), routing=Routing(coverage=1)
        )


def test_late_record_merges_stored_ranges(spark, tmp_path):
    source = write_stream_input(tmp_path, "early", [record(pos=100), record(pos=200)])
    assert collect_sorted_rows(
        stream_covered_ranges(spark, source, str(tmp_path / "out"))
    ) == [("chr1", 100, 109, 1), ("chr1", 200, 209, 1)]
    write_stream_input(tmp_path, "late", [record(rec_id=3, pos=150)])
    assert collect_sorted_rows(
        stream_covered_ranges(spark, source, str(tmp_path / "out"))
    ) == [("chr1", 100, 209, 3)]
    published = read_table_rows(tmp_path / "out/published/version-000002")
    assert published == [
        {"contig": "chr1", "start_pos": 100, "end_pos": 209, "records": 3}
    ]


def test_late_mate_with_lower_id_replaces_stored_mate(spark, tmp_path):
    early = [
        record(rec_id=5, flag=65),
        record(rec_id=6, flag=129),
        record(rec_id=7, flag=65, read_name="alone"),
    ]
    source = write_stream_input(tmp_path, "early", early)
    assert collect_sorted_rows(
        stream_mate_pairs(spark, source, str(tmp_path / "out"))
    ) == [("read", 5, 6, "same_contig", 10)]
    write_stream_input(tmp_path, "late", [record(rec_id=1, flag=129, contig="chr2")])
    assert collect_sorted_rows(
        stream_mate_pairs(spark, source, str(tmp_path / "out"))
    ) == [("read", 5, 1, "split", None)]
    assert [
        row["read_name"]
        for row in read_table_rows(tmp_path / "out/waiting/version-000002")
    ] == ["alone"]
    assert [
        row["status"]
        for row in read_table_rows(tmp_path / "out/published/version-000002")
    ] == ["split"]


def test_bam_stream_ids_increase_across_restarts(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    source = Paths(alignments=str(tmp_path / "inbox"))
    for name, flag in (("z early", 65), ("a late", 129)):
        tables = write_tables(
            tmp_path / name,
            alignments=[record(flag=flag)],
            dict_lines=dictionary(chr1=1000),
        )
        bam_round_trip(spark, tables, f"{tables}/out")
        (tmp_path / f"inbox/{name}.bam").write_bytes(
            next((tmp_path / name).glob("out/bam/*.bam")).read_bytes()
        )
        pairs = stream_mate_pairs(spark, source, str(tmp_path / "out"))
    # IDs encode the split and offset: each record follows a 2 * 32-byte header, in the first and second split.
    assert collect_sorted_rows(pairs) == [("read", 2, 2**36 + 2, "same_contig", 10)]


def test_ingests_new_text_files_regardless_of_modification_time(spark, tmp_path):
    (tmp_path / "in").mkdir()
    source = Paths(counts=str(tmp_path / "in"))
    (tmp_path / "in/task 1.count").write_text("a\t5\nb\t-2\n")
    assert collect_sorted_rows(
        stream_count_upsert(spark, source, str(tmp_path / "out"))
    ) == [("a", 5, 1), ("b", 0, 1)]
    (tmp_path / "in/task 2.count").write_text("a\t3\nb\t4\nc\tn/a\n")
    os.utime(tmp_path / "in/task 2.count", (10**9, 10**9))
    assert collect_sorted_rows(
        stream_count_upsert(spark, source, str(tmp_path / "out"))
    ) == [("a", 5, 2), ("b", 4, 2)]
