"""Query BAM files in place through a data source with predicate pushdown.

Spark pushes simple predicates down to the source. Those on ``contig`` and ``pos`` are looked up in each file's
index, and only byte ranges that may contain matching records are split and decompressed. Spark then applies the
full filter, so a file without an index returns the same rows.

When the indexes are small in total, they are read during query planning, which produces evenly sized tasks. For large
collections, each task reads an index itself and processes one shard of that file's splits.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strandloom import storage
from strandloom.formats import bai, bgzf
from strandloom.functions.flat import iter_batch_slices
from strandloom.session import get_shuffle_partitions
from strandloom.sources.bam import (
    MAX_SPLITS_PER_TASK,
    SPLIT_BYTES,
    cumulative_split_counts,
    opened,
    read_splits,
    record_schema,
)

MAX_PLANNED_INDEX_BYTES = 64 << 20

_MAX_CONCURRENT_INDEX_READS = 16
# Splits assigned to a task that reads the index itself. A filter usually prunes most of them.
_SPLITS_PER_SHARD = 64
_MAX_POS = 1 << 31

Condition = str | Column


@dataclass(frozen=True)
class Selection:
    """The contigs and position range to scan. A None element in ``contigs`` selects records without a contig."""

    contigs: frozenset[str | None] | None = None
    low: int = 0
    high: int = _MAX_POS

    def narrowed(self, predicate: api.Filter) -> Self:
        """Return the selection restricted by ``predicate``, to the extent that an index can evaluate it."""
        value = getattr(predicate, "value", None)
        match predicate:
            case (
                api.EqualTo(("contig",))
                | api.EqualNullSafe(("contig",))
                | api.IsNull(("contig",))
            ):
                return self._on([value])
            case api.In(("contig",)):
                return self._on(name for name in value if name is not None)
            case api.EqualTo(("pos",), int()) | api.EqualNullSafe(("pos",), int()):
                return self._between(value, value)
            case api.In(("pos",)) if None not in value:
                return self._between(min(value), max(value))
            case api.GreaterThan(("pos",), int()) | api.GreaterThanOrEqual(
                ("pos",), int()
            ):
                return self._between(value, _MAX_POS)
            case api.LessThan(("pos",), int()) | api.LessThanOrEqual(("pos",), int()):
                return self._between(0, value)
        return self

    def _on(self, contigs: Iterable[str | None]) -> Self:
        return replace(
            self,
            contigs=(
                frozenset(contigs)
                if self.contigs is None
                else self.contigs.intersection(contigs)
            ),
        )

    def _between(self, low: int, high: int) -> Self:
        return replace(
            self,
            low=min(max(self.low, low), _MAX_POS),
            high=max(min(self.high, high), 0),
        )

    def spans(self, entry: dict) -> list[tuple[int, int]]:
        """Return the file ranges to read as (first record's virtual offset, exclusive byte limit for block starts)."""
        if self == Selection() or not entry["index"]:
            return [(0, entry["size"])]
        filesystem, path = bgzf.locate(entry["index"])
        with opened(entry) as reader, filesystem.open_input_stream(path) as index:
            contigs = enumerate([*reader.contigs, None])
            contig_ids = np.array(
                [
                    idx
                    for idx, name in contigs
                    if self.contigs is None or name in self.contigs
                ],
                int,
            )
            offset_ranges = bai.find_offset_ranges(
                index.read(), contig_ids, self.low - 1, self.high - 1
            )
        spans = []
        for begin, end in ((begin, end) for begin, end in offset_ranges if begin < end):
            # Blocks are read to the end, so ranges that share a block must be merged.
            span_start = (
                spans.pop()[0]
                if spans and begin >> bai.BLOCK_BITS < spans[-1][1]
                else begin
            )
            spans.append(
                (span_start, min((end - 1 >> bai.BLOCK_BITS) + 1, entry["size"]))
            )
        return spans


class _SplitShard(NamedTuple):
    """A shard of a file's splits after index pruning: every ``step``-th split, starting at ``first``."""

    entry: dict
    first: int
    step: int


class _BamDataSourceReader(api.DataSourceReader):
    def __init__(self, options: dict, columns: Sequence[str]):
        self._options = options
        self._columns = columns
        self._selection = Selection()

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        for predicate in filters:
            self._selection = self._selection.narrowed(predicate)
        return filters

    def _splits(self, entry: dict) -> list[dict]:
        split_bytes = int(self._options["split_bytes"])
        return [
            entry
            | {
                "first": span_start,
                "start": start,
                "end": min(start + split_bytes, span_end),
            }
            for span_start, span_end in self._selection.spans(entry)
            for start in range(span_start >> bai.BLOCK_BITS, span_end, split_bytes)
        ]

    def _shares(self, entry: dict) -> list[_SplitShard]:
        num_shards = (
            entry["size"] // (_SPLITS_PER_SHARD * int(self._options["split_bytes"])) + 1
        )
        return [
            _SplitShard(entry, shard_id, num_shards) for shard_id in range(num_shards)
        ]

    def partitions(self) -> list[api.InputPartition]:
        files = json.loads(self._options["files"])
        max_index_bytes = int(self._options["planned_index_bytes"])
        if (
            self._selection != Selection()
            and sum(entry["index_bytes"] for entry in files) > max_index_bytes
        ):
            return [
                api.InputPartition(shard)
                for entry in files
                for shard in self._shares(entry)
            ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_INDEX_READS) as pool:
            splits = list(chain.from_iterable(pool.map(self._splits, files)))
        sizes = np.array([split["end"] - split["start"] for split in splits], np.int64)
        max_task_bytes = MAX_SPLITS_PER_TASK * int(self._options["split_bytes"])
        task_slices = iter_batch_slices(
            sizes, min(sizes.sum() // int(self._options["tasks"]) + 1, max_task_bytes)
        )
        return [
            api.InputPartition(splits[task_slice]) for task_slice in task_slices
        ] or [api.InputPartition([])]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        spec = partition.value
        splits = (
            spec
            if isinstance(spec, list)
            else self._splits(spec.entry)[spec.first :: spec.step]
        )
        return read_splits(splits, self._columns)


class _BamDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "strandloom_bam"

    def reader(self, schema: StructType) -> _BamDataSourceReader:
        return _BamDataSourceReader(dict(self.options), schema.names)


class BamTable:
    """A table over a BAM file or directory of BAM files. Data is read in place, using any sidecar indexes.

    Indexes totaling more than ``planned_index_bytes`` are read on the executors, which doesn't affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_bytes: int = SPLIT_BYTES,
        planned_index_bytes: int = MAX_PLANNED_INDEX_BYTES,
    ):
        listing = storage.list_files(spark, path)
        sizes = {entry.path: entry.size for entry in listing}
        bam_files = [entry for entry in listing if entry.name.endswith(".bam")]

        def build_file_metadata(entry: storage.FileEntry, splits_before: int) -> dict:
            index_path = min(
                sizes.keys()
                & {f"{entry.path}.bai", f"{entry.path.removesuffix('.bam')}.bai"},
                default=None,
            )
            extra_fields = {
                "index": index_path,
                "index_bytes": sizes.get(index_path, 0),
                "bytes_before": splits_before * SPLIT_BYTES,
            }
            return entry._asdict() | extra_fields

        files_json = json.dumps(
            list(
                map(build_file_metadata, bam_files, cumulative_split_counts(bam_files))
            )
        )
        self._spark = spark
        self._options = {
            "files": files_json,
            "split_bytes": split_bytes,
            "planned_index_bytes": planned_index_bytes,
        }
        # Spark checks this setting every time it plans the query, so it must stay enabled.
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(_BamDataSource)

    def candidates(self, columns: Sequence[str] = ()) -> DataFrame:
        """Load the raw source for one filter only: Spark reuses pruned splits in later queries on the DataFrame."""
        reader = self._spark.read.format(_BamDataSource.name()).schema(
            record_schema(columns)
        )
        return reader.options(
            **self._options, tasks=get_shuffle_partitions(self._spark)
        ).load()

    def scan(
        self, predicate: Condition = "true", columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``columns`` (default all) of matching records. Others are decoded only if ``predicate`` needs them.

        The index is used for comparisons on ``pos`` and for ``=``, ``IN`` and ``IS NULL`` on ``contig``, combined with
        ``AND``; use ``scan_any`` for ``OR``. A record's ``rec_id`` is stable across filters. Downstream filters are not
        pushed down to the source, so the result is safe to reuse across queries.
        """
        tokens = re.findall(r"\w+|\*", str(predicate).lower())
        filtered_df = self.candidates(
            [*columns, *tokens] if columns and "*" not in tokens else ()
        ).filter(predicate)
        return filtered_df.filter("spark_partition_id() >= 0").select(
            *columns or filtered_df.columns
        )

    def scan_any(
        self, predicates: Sequence[Condition], columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return records matching any of a few predicates, without duplicates. The index is used for each predicate.

        Spark doesn't push ``OR`` down to the source, so each predicate gets its own scan, excluding records matched by
        earlier ones. For a whole table of intervals, use ``fetch_overlapping``.
        """
        scans, already_matched = [], F.lit(False)
        for predicate in (
            F.expr(expr) if isinstance(expr, str) else expr
            for expr in predicates or ["false"]
        ):
            scans.append(
                self.scan(
                    predicate & ~F.coalesce(already_matched, F.lit(False)), columns
                )
            )
            already_matched |= predicate
        return reduce(DataFrame.union, scans)
