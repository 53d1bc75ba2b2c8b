"""A Parquet-backed state table with exactly-once batch upserts."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandloom import storage


@dataclass(frozen=True)
class UpsertTable:
    """A table whose rows are combined by key using ``merge``, which must be associative and commutative.

    Rewriting the whole table for every batch would make each batch cost as much as all previous ones. Instead, the
    table is stored as Parquet directories (segments) covering 1, 2, 4, ... batches, one per set bit of the batch
    count. An upsert compacts the segments whose bits are cleared by incrementing the count, and the rest are merged
    on read. Each segment is committed by an atomic rename and named after its last batch, so replays are idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    _written: set[str] = field(default_factory=set, init=False)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch whose rows are already merged by key. Batch IDs must be sequential, starting at 0.

        Superseded segments are deleted only if this instance wrote them.
        """
        count = batch_id + 1
        if count <= self.batch_count():
            return
        to_compact = [
            segment
            for segment in self._folders(count - 1)
            if segment not in self._folders(count)
        ]
        merged_df = (
            self.merge(batch_df.unionByName(self._load(to_compact)))
            if to_compact
            else batch_df
        )
        storage.publish_once(self.spark, self._folder(count), merged_df.write.parquet)
        self._written.add(self._folder(count))
        for segment in self._written.intersection(to_compact):
            storage.delete_folder(self.spark, segment)

    def read(self) -> DataFrame:
        """Read the table as of the last upserted batch."""
        segments = self._folders(self.batch_count())
        return (
            self.merge(self._load(segments))
            if len(segments) > 1
            else self._load(segments)
        )

    def superseded(self) -> list[str]:
        """Return the paths of obsolete segments from earlier runs. Deleting them is left to their owner."""
        active_segments = self._folders(self.batch_count())
        segments = (
            f"{self.path}/{name}" for name in storage.list_names(self.spark, self.path)
        )
        return [segment for segment in segments if segment not in active_segments]

    def batch_count(self) -> int:
        """Return the number of batches upserted so far."""
        return max(
            (
                int(name.rpartition("-")[2])
                for name in storage.list_names(self.spark, self.path)
            ),
            default=0,
        )

    def _folder(self, count: int) -> str:
        return f"{self.path}/through-batch-{count:09d}"

    def _folders(self, count: int) -> list[str]:
        """Return the paths of the segments covering the first ``count`` batches, one per set bit of ``count``."""
        return [
            self._folder(count >> bit << bit)
            for bit in range(count.bit_length())
            if count >> bit & 1
        ]

    def _load(self, segments: list[str]) -> DataFrame:
        return storage.read_table(self.spark, self.schema, *segments)
