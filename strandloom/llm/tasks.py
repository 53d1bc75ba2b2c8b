"""Helpers for running NumPy and Arrow code on bounded-size chunks inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from strandloom.functions.flat import byte_lengths, iter_batch_slices

CHUNK_BYTES = 2 << 20


def chunk_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size in bytes, so memory scales with the longest document rather than the batch."""
    for batch in batches:
        for chunk in iter_batch_slices(byte_lengths(batch["text"]), CHUNK_BYTES):
            yield batch[chunk]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that lazily calls ``factory`` once per Python worker and reuses the result across tasks.

    The object is cached in a broadcast value, which a worker retains for as long as its tasks use it.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = pickle.loads(state["recipe"])()
        return state["built"]

    return get_or_create
