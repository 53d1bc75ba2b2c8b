"""Resumable per-region preprocessing and publishing of records.

Output directory layout::

    settings.json           inputs and options, which a resumed run must match
    layout.json             record key and schema
    region_table/           region definitions
    header.sam              sort order, sequence dictionary and read groups
    regions/region_id=N/    one region's sorted records, committed with a single rename
    quarantine/             rejected records, by category
    runs/                   one entry per run
    report.json             counters; written after all regions, so it also serves as the success marker
    bam/                    optional export of the completed regions as indexed BAM files

Every output is written to a hidden path and then renamed, and steps whose output already exists are skipped. As a
result, partial output from an interrupted run is never read, and published output is never modified.
"""

import json
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property
from math import ceil
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strandloom import storage
from strandloom.bounded import collect_metadata
from strandloom.functions import derive_columns
from strandloom.operators.contigs import REGION_ORDER, with_contigs
from strandloom.operators.filters import FILTER_OUTCOMES, PairMode
from strandloom.operators.preprocessing import preprocess
from strandloom.operators.qualities import infer_encodings
from strandloom.operators.read_groups import header_lines
from strandloom.operators.regions import Regions
from strandloom.operators.routing import route, with_region_ids
from strandloom.plans.region_files.options import RunLimits
from strandloom.plans.regions.planning import has_regions, save_regions
from strandloom.session import run_concurrently, setting
from strandloom.sinks.ordered import read_ordered
from strandloom.sinks.output import HEADER, QUARANTINE, REPORT, Output
from strandloom.sinks.sam import Header

REGIONS = "regions"
FAILED_REPAIRS = f"{QUARANTINE}/failed_repairs"
_LAYOUT_FILE = "layout.json"
_ADDED_COLUMNS = "region_id int, is_home boolean, contig_idx int, published_in_run int"


def small_file_read_settings(spark: SparkSession) -> AbstractContextManager:
    """Lower Spark's 4 MB file open cost, which packs all large regions into one task when there are many small ones."""
    return setting(spark, "spark.sql.files.openCostInBytes", 64 << 10)


@dataclass(frozen=True)
class RegionFiles:
    """The published regions in an output directory. Records follow ``schema`` and are identified by ``key``."""

    out: Output
    key: Sequence[str]
    schema: StructType

    @classmethod
    def finished(cls, spark: SparkSession, folder: str) -> Self:
        """Load the output of a completed job."""
        out = Output(spark, folder)
        if not storage.exists(spark, out / REPORT):
            raise FileNotFoundError(f"{folder} doesn't hold a finished region job")
        layout = json.loads(storage.read_text(spark, out / _LAYOUT_FILE))
        return cls(out, layout["key"], StructType.fromDDL(layout["schema"]))

    @cached_property
    def header(self) -> Header:
        """The SAM header: sort order, sequence dictionary and read groups."""
        return Header.parse(storage.read_text(self.out.spark, self.out / HEADER))

    def records(self) -> DataFrame:
        """Read the published records, with one row per region and record."""
        return storage.read_table(self.out.spark, self.schema, self.out / REGIONS)

    def numbered_records(self) -> DataFrame:
        """Read the records with ``sort_no``, their row number within the region's output."""
        return read_ordered(
            self.out.spark, self.out / REGIONS, self.schema, by="region_id"
        )


@dataclass(frozen=True)
class RegionRun:
    """A single pipeline run that processes ``records``, identified by ``key``, and writes to ``out``."""

    out: Output
    records: DataFrame
    key: Sequence[str]
    contigs: DataFrame
    regions: Regions
    mode: PairMode

    def publish(
        self,
        progress: RunLimits,
        read_group_lines: Sequence[str] | None,
        **counters: int,
    ) -> RegionFiles:
        """Publish the pending regions, and include upstream ``counters`` in the report.

        If ``read_group_lines`` is None, the header's read groups are derived from the records.
        """
        spark, files = self.out.spark, self._describe()
        if storage.exists(spark, self.out / REPORT):
            return files
        run_no = len(storage.list_names(spark, self.out / "runs")) + 1
        storage.make_folder(spark, self.out / f"runs/{run_no}")

        totals, _ = run_concurrently(
            spark,
            self._totals,
            lambda: has_regions(self.out) or save_regions(self.out, self.regions.table),
        )
        if read_group_lines is None:
            read_group_lines = header_lines(
                group.values()
                for group in pc.list_flatten(totals["groups"]).to_pylist()
            )
        self.out.note(HEADER, Header.of(self.contigs, read_group_lines).text)
        filter_counts = {
            name: pc.sum(totals[name], min_count=0).as_py() for name in FILTER_OUTCOMES
        }
        region_stats = totals.filter(pc.field("region_id").is_valid())
        pending_waves = self._waves(region_stats, progress.waves)
        scheduled_waves = pending_waves[: progress.stop_after_waves]
        for wave in scheduled_waves:
            self._publish_wave(wave, run_no, files)

        storage.make_folder(spark, self.out / REGIONS)
        if len(scheduled_waves) == len(pending_waves):
            routed, failed = (
                pc.sum(region_stats[column], min_count=0).as_py()
                for column in ("records", "failures")
            )
            self.out.report(
                **counters,
                **filter_counts,
                preprocessed=routed - failed,
                failed_repairs=failed,
            )
        return files

    @cached_property
    def _routed(self) -> DataFrame:
        return route(with_contigs(self.records, self.contigs), self.regions, self.mode)

    def _describe(self) -> RegionFiles:
        schema = StructType(
            [*self.records.schema, *StructType.fromDDL(_ADDED_COLUMNS)]
        ).toNullable()
        self.out.note(
            _LAYOUT_FILE, json.dumps({"key": list(self.key), "schema": schema.toDDL()})
        )
        return RegionFiles(self.out, self.key, schema)

    def _totals(self) -> pa.Table:
        """Collect each region's quality encoding, counts and read groups in a single upfront scan.

        Each record's filter outcome is counted once: in the region where it starts, or else under a null ``region_id``.
        """
        with_regions = with_region_ids(
            with_contigs(self.records, self.contigs), self.regions, self.mode
        )
        exploded = with_regions.selectExpr(
            "*",
            f"posexplode_outer(IF({self.mode.keeps}, region_ids, NULL)) AS (copy, region_id)",
        ).filter("region_id IS NOT NULL OR coalesce(copy, 0) = 0")
        extra_aggs = {
            **self.mode.counters("coalesce(copy, 0) = 0"),
            "groups": "collect_set(struct(read_group, lib))",
        }
        return collect_metadata(
            infer_encodings(
                exploded, "region_id", [*REGION_ORDER, *self.key], **extra_aggs
            ),
            "regions",
        )

    def _waves(self, region_stats: pa.Table, max_waves: int) -> list[pa.Table]:
        """Split the rows of ``region_stats`` that have unpublished output into at most ``max_waves`` batches."""

        def is_missing_from(subdir: str) -> pc.Expression:
            names = storage.list_names(self.out.spark, self.out / subdir)
            return ~pc.field("region_id").isin(
                pa.array([int(name.partition("=")[2]) for name in names], pa.int32())
            )

        records_pending = (
            pc.field("records") > pc.field("failures")
        ) & is_missing_from(REGIONS)
        failures_pending = (pc.field("failures") > 0) & is_missing_from(FAILED_REPAIRS)
        pending = region_stats.filter(records_pending).sort_by("region_id")
        wave_size = max(ceil(pending.num_rows / max_waves), 1)
        first_wave = pa.concat_tables(
            [
                pending.slice(0, wave_size),
                region_stats.filter(failures_pending & ~records_pending),
            ]
        )
        remaining_waves = [
            pending.slice(start, wave_size)
            for start in range(wave_size, pending.num_rows, wave_size)
        ]
        return [first_wave, *remaining_waves] if first_wave.num_rows else []

    def _publish_wave(self, wave: pa.Table, run_no: int, files: RegionFiles) -> None:
        # Safe to broadcast: the wave is a subset of the region stats, which were size-checked when collected.
        encodings = F.broadcast(
            self.out.spark.createDataFrame(wave.select(["region_id", "is_illumina"]))
        )
        preprocessed = preprocess(self._routed.join(encodings, "region_id"), self.key)
        output_df = derive_columns(preprocessed, published_in_run=str(run_no)).select(
            "failed", *files.schema.names
        )
        with storage.attempt(self.out.spark, self.out / REGIONS) as staging_dir:
            output_df.write.options(**storage.MANY_FILES_OPTIONS).partitionBy(
                "failed", "region_id"
            ).parquet(staging_dir)
            storage.move_missing(
                self.out.spark, f"{staging_dir}/failed=true", self.out / FAILED_REPAIRS
            )
            storage.move_missing(
                self.out.spark, f"{staging_dir}/failed=false", self.out / REGIONS
            )
