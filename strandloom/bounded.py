"""Helpers for collecting and broadcasting DataFrames, guarded by size checks."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.counters import counted
from strandloom.storage import stage

MAX_BROADCAST_BYTES = 256 << 20
MAX_LOOKUP_ROWS = 20_000
MAX_METADATA_ROWS = 5_000_000
MAX_ONE_TASK_BYTES = 1 << 20

# Per-row and per-field overhead in a broadcast table, excluding variable-length data.
_ROW_BYTES = 32
_FIELD_OVERHEAD_BYTES = 12
# Approximate upper bound on the number of actions in one job that join the same DataFrame.
_EXPECTED_BROADCAST_REUSES = 32


def max_reused_broadcast_bytes() -> int:
    """Return the size limit for a broadcast used by many actions, since each one collects it to the driver again."""
    return MAX_BROADCAST_BYTES // _EXPECTED_BROADCAST_REUSES


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join on ``rows``. A broadcast hint on the other side takes precedence.

    Without the hint, Spark estimates size from the compressed files and may broadcast the table through the driver
    for every action.
    """
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Stage a join input with a flat schema and broadcast it if its measured size is within the limit.

    Annotation tables are tiny compared with the reads but often exceed Spark's auto-broadcast threshold, which would
    force a shuffle of all reads. Larger inputs fall back to a shuffle join, where staging them as a plain table lets
    Spark split the skewed partitions of high-coverage loci.
    """
    length_exprs = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    row_size_expr = " + ".join(
        [f"{_ROW_BYTES + _FIELD_OVERHEAD_BYTES * len(rows.columns)}L", *length_exprs]
    )
    observed_df, observation = counted(rows, size=f"coalesce(sum({row_size_expr}), 0L)")
    staged_df = stage(observed_df, "join-side")
    return (
        F.broadcast(staged_df)
        if observation.get["size"] <= (max_bytes or MAX_BROADCAST_BYTES)
        else staged_df
    )


def broadcast_lookup_table(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast a typically small lookup table without staging it, falling back to ``broadcast_if_small``.

    A table that exceeds ``max_rows`` is recomputed, so use a generous limit if it is expensive to compute.
    """
    max_rows = max_rows or MAX_LOOKUP_ROWS
    collected = rows.limit(max_rows + 1).toArrow()
    if collected.num_rows > max_rows or collected.nbytes > MAX_BROADCAST_BYTES:
        return broadcast_if_small(rows)
    return F.broadcast(rows.sparkSession.createDataFrame(collected, rows.schema))


def collect_metadata(
    rows: DataFrame, description: str, max_rows: int = MAX_METADATA_ROWS
) -> pa.Table:
    """Collect metadata (header lines, one row per file or region) to the driver, raising if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).toArrow()
    if collected.num_rows > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return collected


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if Spark estimates that the data is too small to justify downstream shuffles."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return rows.coalesce(1) if estimated_bytes <= MAX_ONE_TASK_BYTES else rows
