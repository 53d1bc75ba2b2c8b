"""Streaming sources, and helpers that run them until all available data is processed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from strandloom import storage
from strandloom.bounded import collect_metadata
from strandloom.functions import derive_columns
from strandloom.sinks.output import Output
from strandloom.sinks.versions import load_latest, next_version_path, save_version
from strandloom.sources import schemas
from strandloom.sources.bam import cumulative_split_counts, read_bam
from strandloom.sources.inputs import Inputs, Source
from strandloom.sources.lines import read_numbered_lines
from strandloom.sources.records import check_columns
from strandloom.streaming.table import UpsertTable

REPLAY_DELIVERIES = 3
MAX_BATCH_BYTES = 1 << 40
PUBLISHED = "published"

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

Sink = Callable[[DataFrame], DataStreamWriter]
Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FileStreamSource:
    """Streaming source for Parquet files in ``folder`` with the given ``schema``, checkpointed in the job's output."""

    out: Output
    folder: str
    schema: str

    @property
    def no_rows(self) -> DataFrame:
        """An empty DataFrame with the source schema, used to derive result schemas."""
        return storage.read_table(self.out.spark, self.schema)

    def run(self, sink: Sink) -> None:
        """Start the stream from its checkpoint, process all available data, and stop."""
        writer = sink(self._stream()).option(
            "checkpointLocation", self.out / "checkpoint"
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def for_each_batch(self, handler: Callable[[DataFrame, int], object]) -> None:
        """Call ``handler`` with each micro-batch's rows and ID; an interrupted batch is replayed with the same data."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.staging_scope():
                handler(self._rows(batch_df, batch_id), batch_id)

        self.run(lambda stream_df: stream_df.writeStream.foreachBatch(process_batch))

    def table(self, name: str, aggregate: Step, merge: Step) -> UpsertTable:
        """Return the job's state table for the per-batch results of ``aggregate``."""
        return UpsertTable(
            self.out.spark, self.out / name, aggregate(self.no_rows).schema, merge
        )

    def upsert_all(self, name: str, aggregate: Step, merge: Step) -> DataFrame:
        """Aggregate each micro-batch, upsert it into a state table, and return the table's contents."""
        table = self.table(name, aggregate, merge)
        self.for_each_batch(
            lambda batch_df, batch_id: table.upsert(aggregate(batch_df), batch_id)
        )
        return table.read()

    def publish(self, result: DataFrame) -> DataFrame:
        """Save ``result`` as the latest version of ``published``, a plain Parquet table, and return that version."""
        return save_version(result, self.out / PUBLISHED, published_rows="count(*)")[0]

    def keep_published(
        self, name: str, aggregate: Step, merge: Step, view: Step = lambda df: df
    ) -> UpsertTable:
        """Like ``upsert_all``, but publish a ``view`` of the table after each batch, at the cost of a full rewrite.

        Only the latest two versions published by this run are retained.
        """
        table = self.table(name, aggregate, merge)
        version_paths = []

        def upsert_and_publish(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(aggregate(batch_df), batch_id)
            version_paths.append(
                next_version_path(self.out.spark, self.out / PUBLISHED)
            )
            self.publish(view(table.read()))
            if len(version_paths) > 2:
                storage.delete_folder(self.out.spark, version_paths.pop(0))

        self.for_each_batch(upsert_and_publish)
        if not version_paths:
            self.publish(view(table.read()))
        return table

    def published(self) -> DataFrame:
        """Return the latest published version of the stream's result."""
        return load_latest(self.out.spark, self.out / PUBLISHED)

    def _reader(self) -> DataStreamReader:
        # By default, Spark ignores files more than a week older than the latest file it has seen.
        return self.out.spark.readStream.options(
            maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge="36500d"
        )

    def _stream(self) -> DataFrame:
        return (
            self._reader()
            .schema(self.schema)
            .parquet(self.folder, recursiveFileLookup=True)
        )

    def _rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df


@dataclass(frozen=True)
class TextStreamSource(FileStreamSource):
    """Streaming source for text files in ``folder``. Only paths are streamed; each batch reads their numbered lines."""

    def _stream(self) -> DataFrame:
        return (
            self._reader()
            .format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
            .load(self.folder)
            .select("path")
        )

    def _rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return read_numbered_lines(
            batch_df.sparkSession,
            collect_metadata(batch_df, "files")["path"].to_pylist(),
        )


@dataclass(frozen=True)
class BamStreamSource(FileStreamSource):
    """Streaming source for BAM files in ``folder``.

    Each batch persists the cumulative split count so that ``rec_id`` increases monotonically across batches.
    """

    def _stream(self) -> DataFrame:
        listing = (
            self._reader()
            .format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
            .load(self.folder, pathGlobFilter="*.bam")
        )
        return listing.selectExpr(
            "path",
            "substring_index(path, '/', -1)",
            "length",
            "unix_millis(modificationTime)",
        )

    def _rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        files = sorted(
            storage.FileEntry(*row.values())
            for row in collect_metadata(batch_df, "files").to_pylist()
        )
        split_offset = (
            int(storage.read_text(self.out.spark, self.out / f"splits/{batch_id - 1}"))
            if batch_id
            else 0
        )
        self.out.note(
            f"splits/{batch_id}", str(split_offset + cumulative_split_counts(files)[-1])
        )
        return storage.stage(
            read_bam(batch_df.sparkSession, files, first_split=split_offset),
            "alignments",
        )


@dataclass(frozen=True)
class ReplaySource(FileStreamSource):
    """Streaming source that replays a stored table one partition at a time, hash-partitioned by ``unit``.

    Used to backfill a stream's state from historical data. The stream stops after each partition and then resumes.
    """

    rows: DataFrame
    unit: str

    def run(self, sink: Sink) -> None:
        spark = self.out.spark
        pending_dir = self.out / "undelivered"
        keyed_df = derive_columns(
            self.rows, delivery=f"pmod(xxhash64({self.unit}), {REPLAY_DELIVERIES})"
        )
        storage.publish_once(
            spark, pending_dir, keyed_df.write.partitionBy("delivery").parquet
        )
        storage.make_folder(spark, self.folder)
        partitions = storage.list_names(spark, pending_dir)
        for partition in partitions:
            storage.move(
                spark,
                f"{pending_dir}/{partition}",
                f"{self.folder}/{partition.replace('=', '-')}",
            )
            super().run(sink)
        if not partitions:
            # A previous run may have failed during its last batch.
            super().run(sink)


def open_stream(
    spark: SparkSession, source: Source, output: str | None, **settings: object
) -> tuple[Inputs, Output]:
    """Open a stream's inputs and output directory. The inputs and ``settings`` must match those of the first run."""
    inputs = Inputs(spark, source)
    out = Output.open(spark, output)
    out.insist_on(inputs=inputs.paths, **settings)
    return inputs, out


def get_alignment_source(inputs: Inputs, out: Output) -> FileStreamSource:
    """Return a streaming source for the job's alignment records. Parquet input must include a ``rec_id`` column."""
    if inputs.bam_files:
        return BamStreamSource(out, inputs.paths.alignments, schemas.ALIGNMENTS)
    if folder := inputs.paths.alignments:
        if storage.list_names(inputs.spark, folder):
            existing_df = inputs.spark.read.parquet(folder, recursiveFileLookup=True)
            check_columns(existing_df, folder, ("rec_id", *schemas.SAM_FIELDS))
        return FileStreamSource(out, folder, schemas.ALIGNMENTS)
    return ReplaySource(
        out,
        out / "inbox",
        schemas.ALIGNMENTS,
        inputs.alignments,
        "file_name, rec_id div 250",
    )


def arriving_lines(
    out: Output, folder: str | None, load_table: Callable[[], DataFrame]
) -> FileStreamSource:
    """Return a streaming source for the text lines in ``folder``, or one that replays a table if no folder is set."""
    if folder:
        return TextStreamSource(out, folder, schemas.LINES)
    return ReplaySource(
        out, out / "inbox", schemas.LINES, load_table(), "file_name, line_no div 50"
    )
