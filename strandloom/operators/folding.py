"""Run user-defined aggregations over each region's records in sorted order."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandloom.operators.sorting import sort_globally


@dataclass(frozen=True)
class RegionAggregator:
    """An aggregation over a region's sorted records, in two phases so that a large region can be split across tasks.

    ``summarise`` takes a non-empty batch of consecutive records containing ``columns`` and returns a partial aggregate,
    a dict with the fields of ``schema``. ``combine`` merges two adjacent partial aggregates, the earlier one passed
    first. Every record is in exactly one batch. ``result`` lists the output expressions.
    """

    columns: Sequence[str]
    schema: str
    summarise: Callable[[pa.RecordBatch], dict]
    combine: Callable[[dict, dict], dict]
    result: Sequence[str]


def aggregate_regions(
    routed: DataFrame, sort_keys: Sequence[str], step: RegionAggregator
) -> DataFrame:
    """Return ``region_id`` and the result of ``step`` for each non-empty region, with records ordered by ``sort_keys``."""
    schema = StructType.fromDDL(f"region_id int, task_no int, {step.schema}")
    arrow_schema = to_arrow_schema(schema)

    def combine_by_region(
        partials: Iterable[tuple[int, dict]],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = [
            {
                **reduce(step.combine, map(itemgetter(1), group)),
                "region_id": region_id,
                "task_no": partition_id,
            }
            for region_id, group in groupby(partials, itemgetter(0))
        ]
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return combine_by_region(
            (region_id, step.summarise(records))
            for region_id, records in split_by_region(batches)
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return combine_by_region(
            (row["region_id"], row) for batch in batches for row in batch.to_pylist()
        )

    sorted_records = sort_globally(routed, sort_keys, by="region_id").select(
        "region_id", *step.columns
    )
    partial_aggregates = sorted_records.mapInArrow(aggregate_partition, schema)
    sorted_partials = partial_aggregates.repartition("region_id").sortWithinPartitions(
        "region_id", "task_no"
    )
    return sorted_partials.mapInArrow(merge_partials, schema).selectExpr(
        "region_id", *step.result
    )


def split_by_region(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at region boundaries. The input must be sorted by ``region_id``."""
    for batch in batches:
        region_ids, starts = np.unique(batch["region_id"].to_numpy(), return_index=True)
        for region_id, (start, end) in zip(
            region_ids.tolist(), pairwise([*starts.tolist(), batch.num_rows])
        ):
            yield region_id, batch.slice(start, end - start)
