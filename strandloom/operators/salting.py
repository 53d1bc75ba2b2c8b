"""Salted joins for attaching a per-group result to the group's rows when group sizes are skewed.

Every row gets one of ``NUM_SALTS`` salts. The aggregation collects the salts present in each group, and its result is
replicated only to those: a small group costs at most one copy per row, and a huge one spreads over ``NUM_SALTS`` tasks.
When group sizes are already known, ``join_skewed`` salts only the hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.bounded import broadcast_if_small
from strandloom.counters import counted
from strandloom.functions import derive_columns, named_columns
from strandloom.session import get_shuffle_partitions
from strandloom.storage import stage

NUM_SALTS = 1024
SEEN_SALTS = "sort_array(collect_set(salt))"

MAX_HOT_KEYS = 100_000
MIN_SHARE_ROWS = 128


def with_salt(rows: DataFrame, *row_key: str) -> DataFrame:
    """Add a ``salt`` derived only from the row key, so it is deterministic across task retries."""
    return derive_columns(
        rows, salt=f"int(pmod(xxhash64({', '.join(row_key)}), {NUM_SALTS}))"
    )


def join_salted(
    rows: DataFrame, results: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of salted rows to one result per group. ``results`` must have ``SEEN_SALTS`` as ``salts``."""
    group_key = f"struct({', '.join(keys)})"
    replicated = derive_columns(
        results, salted_group=group_key, salt="explode(salts)"
    ).drop("salts", *keys)
    return (
        derive_columns(rows, salted_group=group_key)
        .join(replicated, ["salted_group", "salt"], how)
        .drop("salted_group", "salt")
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], row_key: str, **aggregates: str
) -> DataFrame:
    """Add group aggregates to every row, like a window function, but without shuffling a whole group to one task.

    ``rows`` is read twice.
    """
    rows = with_salt(rows, row_key)
    return join_salted(
        rows,
        rows.groupBy(*keys).agg(*named_columns(salts=SEEN_SALTS, **aggregates)),
        keys,
    )


def join_skewed(
    rows: DataFrame, other: DataFrame, sizes: DataFrame, row_key: str
) -> DataFrame:
    """Inner join that salts the hot keys of ``rows`` and replicates the matching ``other`` rows to each salt.

    ``sizes`` has two columns, the numeric join key and its count in ``rows``. It may omit rare keys and is read twice.
    The rows per salt are chosen so that fewer than ``MAX_HOT_KEYS`` keys need salting, which bounds the broadcast.
    """
    key, count_col = sizes.columns
    total_rows = sizes.selectExpr(f"coalesce(sum({count_col}), 0)").first()[0]
    rows_per_salt = max(-(-total_rows // MAX_HOT_KEYS), MIN_SHARE_ROWS)
    hot_keys = F.broadcast(
        sizes.filter(f"{count_col} > {rows_per_salt}").selectExpr(
            key, f"int(ceil({count_col} / {rows_per_salt})) AS shares"
        )
    )
    salted = derive_columns(
        rows.join(hot_keys, key, "left"),
        share=f"int(pmod(xxhash64({row_key}), coalesce(shares, 1)))",
    )
    replicated = derive_columns(
        other.join(hot_keys, key, "left"),
        share="explode(sequence(0, coalesce(shares, 1) - 1))",
    )
    return (
        salted.drop("shares")
        .join(replicated.drop("shares"), [key, "share"])
        .drop("share")
    )


def crowded_keys(
    rows: DataFrame, keys: Sequence[str], downsample_factor: int = 1
) -> DataFrame:
    """Find the hot keys (fewer than ``MAX_HOT_KEYS``) and their salt counts (``shares``), as in ``join_skewed``.

    Key counts are estimated by sampling one in ``downsample_factor`` rows, keeping most rare keys out of the shuffle.
    """
    sampled = (
        rows.sample(1 / downsample_factor, seed=0) if downsample_factor > 1 else rows
    )
    sizes = (
        sampled.groupBy(*keys)
        .agg(*named_columns(count=f"count(*) * {downsample_factor}"))
        .filter(f"count > {MIN_SHARE_ROWS}")
    )
    sizes, metrics = counted(sizes, rows="coalesce(sum(count), 0)")
    sizes = stage(sizes, "key-sizes")
    rows_per_salt = max(-(-metrics.get["rows"] // MAX_HOT_KEYS), MIN_SHARE_ROWS)
    return sizes.filter(f"count > {rows_per_salt}").selectExpr(
        *keys, f"int(ceil(count / {rows_per_salt})) AS shares"
    )


def find_hot_keys_in_sorted_table(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``crowded_keys`` for a Parquet table where each key's rows are contiguous, without aggregating every key.

    Rows are sampled every ``MIN_SHARE_ROWS // 2`` rows, so any key that needs salting is sampled at least twice.
    """
    sampled = table.filter(f"_metadata.row_index % {max(MIN_SHARE_ROWS // 2, 1)} = 0")
    candidate_keys = sampled.groupBy(*keys).count().filter("count > 1").select(*keys)
    return crowded_keys(
        table.join(broadcast_if_small(candidate_keys), list(keys), "left_semi"), keys
    )


def join_in_place(
    rows: DataFrame,
    count: int,
    bucketed_table: DataFrame,
    keys: Sequence[str],
    table_hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Inner join about ``count`` rows to a table that is bucketed by ``keys`` and therefore needs no shuffle.

    ``table_hot_keys`` holds the table's ``crowded_keys`` and can be omitted if its keys are unique. Spark can't split a
    bucket, so these keys are joined separately, along with any key that exceeds one task's share of a sample of
    ``rows``. Both sides are salted for these keys, and each pair of salts is joined in its own task.
    """
    keys, sample_size = list(keys), MIN_SHARE_ROWS * get_shuffle_partitions(
        rows.sparkSession
    )
    row_hot_keys = crowded_keys(
        rows.select(*keys).sample(sample_size / max(count, sample_size), seed=0), keys
    )
    table_salt_counts = (
        row_hot_keys.limit(0) if table_hot_keys is None else table_hot_keys
    ).withColumnRenamed("shares", "stored_shares")
    hot_keys = row_hot_keys.withColumnRenamed("shares", "row_shares").join(
        table_salt_counts, keys, "full"
    )
    hot_keys = F.broadcast(
        stage(hot_keys.fillna(1, ["row_shares", "stored_shares"]), "crowded-keys")
    )
    if hot_keys.isEmpty():
        return bucketed_table.hint("merge").join(rows, keys)

    def salt_and_replicate(side: DataFrame, salt_col: str, other: str) -> DataFrame:
        salt_expr = f"int(pmod(xxhash64({', '.join(side.columns)}), {salt_col}s))"
        replicated = derive_columns(
            side.join(hot_keys, keys),
            **{salt_col: salt_expr, other: f"explode(sequence(0, {other}s - 1))"},
        )
        return replicated.drop("row_shares", "stored_shares")

    salt_cols = ["row_share", "stored_share"]
    hot_joined = (
        salt_and_replicate(bucketed_table, *reversed(salt_cols))
        .hint("merge")
        .join(salt_and_replicate(rows, *salt_cols), keys + salt_cols)
        .drop(*salt_cols)
    )
    return (
        bucketed_table.hint("merge")
        .join(rows.join(hot_keys, keys, "left_anti"), keys)
        .unionByName(hot_joined)
    )
