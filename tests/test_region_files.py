"""End-to-end tests for the region file jobs: published output, stopping and resuming."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Event

import pytest
from pyspark import TaskContext

from strandloom import storage
from strandloom.operators.aligners import BuiltInAligner
from strandloom.plans.region_files.delivery import merge_region_files, region_bam_files
from strandloom.plans.region_files.jobs import (
    aligned_to_region_files,
    fastq_to_region_files,
    sam_to_region_files,
)
from strandloom.plans.region_files.options import RunLimits
from strandloom.plans.regions.options import Routing
from strandloom.sources.inputs import Inputs, Paths
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows
from tests.outputs import (
    region_folders,
    report,
    snapshot_mtimes,
    read_table_rows,
    list_data_files,
)
from tests.tables import SCHEMAS, dictionary, record, write_tables

pytestmark = pytest.mark.usefixtures("many_tasks")

RESUME = RunLimits(resume=True)


def keys(folder):
    return [
        (region, row["rec_id"])
        for region, path in sorted(region_folders(folder).items())
        for row in read_table_rows(path)
    ]


def assert_regions_sorted_and_complete(folder, tables):
    """Assert that regions are sorted and each routed record appears exactly once, in its region or in quarantine."""
    expected_table = expected(tables, "aligned_to_region_files").sort_by(
        [("region_id", "ascending"), ("sort_no", "ascending")]
    )
    written = keys(folder / "regions")
    failed = keys(folder / "quarantine/failed_repairs")
    assert written == [
        (row["region_id"], row["rec_id"]) for row in expected_table.to_pylist()
    ]
    routed = [
        (row["region_id"], row["rec_id"])
        for row in expected(tables, "assign_regions").to_pylist()
    ]
    assert sorted(written + failed) == sorted(routed)
    filter_counts = Counter(
        expected(tables, "filter_alignments")["keep_split"].to_pylist()
    )
    assert Counter(report(folder)) == Counter(
        filter_counts, preprocessed=len(written), failed_repairs=len(failed)
    )


def test_output_is_complete_and_quarantined_records_are_unchanged(
    spark, awkward, tmp_path
):
    aligned_to_region_files(spark, awkward, str(tmp_path / "out"))
    assert_regions_sorted_and_complete(tmp_path / "out", awkward)
    failed = spark.read.parquet(str(tmp_path / "out/quarantine/failed_repairs")).select(
        *SCHEMAS["alignments"]
    )
    assert (
        not failed.isEmpty()
        and failed.subtract(Inputs(spark, awkward).alignments).isEmpty()
    )


def test_high_depth_position_is_spread_across_partitions(spark, tmp_path):
    pileup = [
        record(read_name=f"copy{i}", qual="I" * 9 + chr(50 + i % 20))
        for i in range(4000)
    ]
    tables = write_tables(
        tmp_path / "in",
        alignments=[*pileup, record(pos=900_000)],
        dict_lines=dictionary(chr1=10**6),
    )
    result = aligned_to_region_files(spark, tables, str(tmp_path / "out"))
    assert_tables_equal(result, expected(tables, "aligned_to_region_files"))
    assert_regions_sorted_and_complete(tmp_path / "out", tables)
    assert len(list_data_files(tmp_path / "out/regions/region_id=0")) == 8


def test_resume_after_crash_during_publish(spark, awkward, tmp_path, monkeypatch):
    out = tmp_path / "out"
    aligned_to_region_files(
        spark, awkward, str(out), progress=RunLimits(waves=3, stop_after_waves=1)
    )
    regions_after_stop = set(region_folders(out / "regions"))
    assert regions_after_stop and not (out / "report.json").exists()
    with pytest.raises(FileNotFoundError):
        merge_region_files(spark, awkward, region_files=str(out))

    move_entries = storage.move_entries

    def crash_after_one_region(session, source, target, names):
        if target.endswith("regions"):
            move_entries(session, source, target, dict(list(names.items())[:1]))
            raise OSError("lost")
        move_entries(session, source, target, names)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(storage, "move_entries", crash_after_one_region)
        aligned_to_region_files(spark, awkward, str(out), progress=RESUME)
    published_mtimes = snapshot_mtimes(out / "regions")
    assert len(region_folders(out / "regions")) == len(regions_after_stop) + 1 and list(
        out.glob("_attempt-*")
    )

    with pytest.raises(FileExistsError):
        aligned_to_region_files(spark, awkward, str(out))
    with pytest.raises(ValueError, match="routing"):
        aligned_to_region_files(
            spark, awkward, str(out), progress=RESUME, routing=Routing("single_end")
        )

    assert_tables_equal(
        aligned_to_region_files(spark, awkward, str(out), progress=RESUME),
        expected(awkward, "aligned_to_region_files"),
    )
    assert_regions_sorted_and_complete(out, awkward)
    assert published_mtimes.items() <= snapshot_mtimes(out / "regions").items()

    final_mtimes = snapshot_mtimes(out)
    aligned_to_region_files(spark, awkward, str(out), progress=RESUME)
    assert snapshot_mtimes(out) == final_mtimes


def test_task_retries_do_not_affect_output_or_counters(spark, awkward, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

    @dataclass
    class FlakyAligner:
        inner: BuiltInAligner

        def align(self, reads, paired):
            records = self.inner.align(reads, paired)
            return records.mapInArrow(fail_first_attempt, records.schema)

    aligner = FlakyAligner(BuiltInAligner(Inputs(spark, awkward).genome))
    result = fastq_to_region_files(
        spark, awkward, str(tmp_path / "out"), aligner=aligner
    )
    assert_tables_equal(result, expected(awkward, "fastq_to_region_files"))
    counters = report(tmp_path / "out")
    assert counters["reads_in"] == expected(awkward, "read_fastq").num_rows
    assert (
        counters["reads_in"]
        == counters["quarantined_reads"] + counters["kept"] + counters["unmapped"]
    )
    header = (tmp_path / "out/header.sam").read_text()
    assert header.endswith(
        "LN:30\n@RG\tID:GROUP1\tLB:LIB1\tPL:ILLUMINA\tPU:UNIT1\tSM:SAMPLE1\n"
    )


def test_recovers_from_repeated_shuffle_data_loss(spark, awkward, tmp_path):
    spark_env = spark.sparkContext._jsc.sc().env()
    finished = Event()

    def drop_shuffle_outputs():
        for _ in range(12):
            if not finished.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        result = aligned_to_region_files(spark, awkward, str(tmp_path / "out"))
        finished.set()
        future.result()
    assert_tables_equal(result, expected(awkward, "aligned_to_region_files"))
    assert_regions_sorted_and_complete(tmp_path / "out", awkward)


def test_resumed_fastq_job_skips_alignment(spark, awkward, tmp_path):
    class FailingAligner:
        def align(self, reads, paired):
            raise AssertionError("aligned twice")

    fastq_to_region_files(
        spark,
        awkward,
        str(tmp_path / "out"),
        progress=RunLimits(waves=2, stop_after_waves=1),
    )
    result = fastq_to_region_files(
        spark, awkward, str(tmp_path / "out"), progress=RESUME, aligner=FailingAligner()
    )
    assert_tables_equal(result, expected(awkward, "fastq_to_region_files"))
    assert (
        report(tmp_path / "out")["reads_in"] == expected(awkward, "read_fastq").num_rows
    )


def test_bam_is_written_only_after_all_regions_are_published(spark, awkward, tmp_path):
    out = tmp_path / "out"
    aligned_to_region_files(
        spark,
        awkward,
        str(out),
        progress=RunLimits(waves=2, stop_after_waves=1, bam=True),
    )
    assert not (out / "bam").exists()
    aligned_to_region_files(
        spark, awkward, str(out), progress=RunLimits(resume=True, bam=True)
    )
    decoded = Inputs(spark, Paths(alignments=str(out / "bam/regions"))).alignments
    expected_rows = [
        row
        for row in expected(awkward, "region_bam_files").to_pylist()
        if row["records"]
    ]
    expected_counts = sorted(
        (f"region-{row['region_id']:06d}.bam", row["records"]) for row in expected_rows
    )
    assert collect_sorted_rows(decoded.groupBy("file_name").count()) == expected_counts


def test_reading_region_output_deduplicates_records(spark, awkward, tmp_path):
    written = aligned_to_region_files(spark, awkward, str(tmp_path / "out"))
    records = Inputs(spark, Paths(alignments=str(tmp_path / "out/regions"))).alignments
    assert (
        0
        < records.count()
        == records.select("rec_id").distinct().count()
        < written.count()
    )
    columns = ["rec_id", "flag", "contig", "pos", "cigar", "qual"]
    assert_tables_equal(
        records.select(columns), expected(awkward, "merge_region_files").select(columns)
    )
    assert (
        records.count()
        > spark.read.parquet(str(tmp_path / "out/regions")).filter("is_home").count()
    )


def test_downstream_jobs_read_completed_output(spark, awkward, tmp_path):
    written = sam_to_region_files(spark, awkward, str(tmp_path / "out"))
    merged = merge_region_files(spark, Paths(), region_files=str(tmp_path / "out"))
    assert collect_sorted_rows(
        merged, "file_name", "line_no", "copies"
    ) == collect_sorted_rows(written.groupBy("file_name", "line_no").count())

    counts = region_bam_files(
        spark, Paths(), str(tmp_path / "bam"), region_files=str(tmp_path / "out")
    )
    quarantined = spark.read.parquet(str(tmp_path / "bam/quarantine"))
    valid = written.join(
        quarantined, ["region_id", "file_name", "line_no"], "left_anti"
    )
    for column, df in (("records", valid), ("left_out", quarantined)):
        assert collect_sorted_rows(
            counts.filter(f"{column} > 0"), "region_id", column
        ) == collect_sorted_rows(df.groupBy("region_id").count())
    decoded = Inputs(spark, Paths(alignments=str(tmp_path / "bam/regions"))).alignments
    columns = ("read_name", "flag", "contig", "pos", "qual")
    assert [
        row[1:] for row in collect_sorted_rows(decoded, "rec_id", "file_name", *columns)
    ] == [
        (f"region-{row[0]:06d}.bam", *row[2:])
        for row in collect_sorted_rows(valid, "region_id", "sort_no", *columns)
    ]
