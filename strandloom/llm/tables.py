"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.bounded import broadcast_if_small
from strandloom.session import get_shuffle_partitions
from strandloom.storage import stage

MAX_BROADCAST_KEY_BYTES = 32 << 20

# Distinguishes rows that share an id but have different texts.
CONTENT_HASH = "xxhash64(coalesce(text, ''))"

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the high bits.
_ROW_BITS = 33


def nest_rows(rows: DataFrame, **key_exprs: str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``key_exprs`` as top-level columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(F.expr(expr).alias(name) for name, expr in key_exprs.items()),
    )


def unnest_rows(rows: DataFrame, **added: Column | str) -> DataFrame:
    """Flatten the ``row`` struct and include the ``added`` columns, replacing existing columns of the same name."""
    row = F.col("row")
    for name, value in added.items():
        row = row.withField(name, F.expr(value) if isinstance(value, str) else value)
    return rows.select(row.alias("row")).select("row.*")


def with_position(rows: DataFrame, *order_by: str) -> DataFrame:
    """Add a zero-based global ``position`` ordered by ``order_by``. ``rows`` is read twice, first to sample range bounds.

    Each range partition numbers its own rows. Only the per-partition counts pass through a single task.
    """
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *order_by
    ).sortWithinPartitions(*order_by)
    numbered = stage(
        partitioned.withColumn("position", F.monotonically_increasing_id()), "numbered"
    )
    numbered = numbered.withColumn("range_no", F.shiftright("position", _ROW_BITS))
    partition_offsets = (
        numbered.groupBy("range_no")
        .count()
        .selectExpr(
            "range_no",
            f"sum(count) OVER (ORDER BY range_no) - count - (range_no << {_ROW_BITS}) AS shift",
        )
    )
    with_offsets = numbered.join(F.broadcast(partition_offsets), "range_no")
    return with_offsets.withColumn("position", F.expr("position + shift")).drop(
        "range_no", "shift"
    )


def bounded_sample(
    rows: DataFrame, key: str, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by the hash of ``key``."""
    total_rows = rows.count() if total_rows is None else total_rows
    sampled = rows.filter(f"pmod(xxhash64({key}), {max(total_rows, 1)}L) < {max_rows}")
    return sampled.orderBy(F.expr(f"xxhash64({key})")).limit(max_rows)


def filter_by_keys(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe ``left_semi`` or ``left_anti`` join, broadcasting a small ``lookup`` to avoid shuffling ``rows``."""
    lookup = broadcast_if_small(
        lookup.select(*join_keys).distinct(), MAX_BROADCAST_KEY_BYTES
    )
    return rows.join(
        lookup, [rows[key].eqNullSafe(lookup[key]) for key in join_keys], how
    )
