"""Shuffled, stratified sharding that preserves the corpus's source distribution throughout each shard."""

from pyspark.sql import DataFrame

from strandloom.llm.tables import nest_rows, unnest_rows, with_position
from strandloom.operators.salting import with_group_aggregates
from strandloom.session import get_shuffle_partitions
from strandloom.storage import stage, staged_result, staging_scope


@staged_result
def assign_shards(
    docs: DataFrame, shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, using proportional stratified interleaving.

    Each stratum is shuffled by a seeded hash of ``doc_id`` and given evenly spaced fractional ranks between 0 and 1.
    All rows are sorted by that rank and split into ``shards`` contiguous ranges whose sizes differ by at most one.
    Both sorts use range partitioning, so even a very large stratum is distributed across tasks.

    Null is a valid stratum, ties are broken by the seeded hash, and every row gets a unique slot, even if its id is
    null or duplicated. With fewer rows than shards, some shards are empty. All columns pass through both sorts and
    the text is not used, so drop it first, as ``write_shards`` does. Existing ``shard`` and ``slot`` columns are
    overwritten and all others are preserved. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = stage(
        nest_rows(docs, stratum=stratum, draw=f"xxhash64({seed}L, doc_id)"), "draws"
    )
    total_rows = max(keyed.count(), 1)
    shuffled = with_position(keyed, "stratum", "draw")
    with_stats = with_group_aggregates(
        shuffled, ["stratum"], "position", lowest="min(position)", members="count(*)"
    )
    ranked = with_stats.selectExpr(
        "row", "stratum", "draw", "(position - lowest + 0.5D) / members AS fraction"
    )
    interleaved = with_position(
        stage(ranked, "fractions"), "fraction", "draw", "stratum"
    )
    sharded = interleaved.selectExpr(
        "*", f"position * {shards} div {total_rows} AS shard"
    )
    return unnest_rows(
        sharded,
        shard="int(shard)",
        slot=f"position - (shard * {total_rows} + {shards - 1}) div {shards}",
    )


def write_shards(
    docs: DataFrame, folder: str, shards: int, stratum: str = "source", seed: int = 0
) -> None:
    """Write all rows as Parquet under ``folder/shard=N``. Reading a shard's files in name order gives ``slot`` order."""
    keyed = nest_rows(
        docs,
        key=f"struct(doc_id, {stratum} AS stratum, xxhash64(to_json(struct(*))) AS content)",
    )
    with staging_scope():
        assignments = assign_shards(
            keyed.select("key", "key.doc_id"), shards, "key.stratum", seed
        )
        sharded = unnest_rows(
            assignments.join(keyed.dropDuplicates(["key"]), "key"),
            shard="shard",
            slot="slot",
        )
        partitioned = sharded.repartitionByRange(
            get_shuffle_partitions(docs.sparkSession), "shard", "slot"
        )
        partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(folder)
