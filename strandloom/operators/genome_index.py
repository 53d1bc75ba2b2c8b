"""The genome index used by all built-in aligners: a seed for every position, plus the tiled reference sequence."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom import bounded, storage
from strandloom.counters import counted
from strandloom.functions.arrays import to_base_codes
from strandloom.functions.seeding import (
    FLANK,
    NO_GENOME_BASE,
    SEED_FIELDS,
    extract_seeds,
)
from strandloom.operators.genome import (
    TILE_KEY,
    TILE_SIZE,
    BucketedTiles,
    Tiles,
    genome_tiles,
)
from strandloom.operators.salting import (
    crowded_keys,
    find_hot_keys_in_sorted_table,
    join_in_place,
)
from strandloom.operators.seed_filter import MAX_FILTERED_SEEDS, SeedFilter
from strandloom.session import run_concurrently, get_shuffle_partitions
from strandloom.sinks import stored

SEED_LENGTH = 17
# A probe with its flanks takes about 150 bytes in a broadcast table.
MAX_BROADCAST_SEEDS = 1_000_000

_KIND = "genome index"
_SEEDS_SCHEMA = f"contig string, seed_pos bigint, {SEED_FIELDS}"
_REPEATS_SCHEMA = "seed bigint, shares int"
_TILES_SCHEMA = "contig string, tile bigint, tile_bases binary"
_TILE_BYTES = "coalesce(sum(octet_length(contig) + octet_length(tile_bases) + 64), 0L)"
_TILES_PER_BATCH = 64
# A seed's count only sets how many tasks its occurrences are split across, so an estimate is enough for a one-off search.
_SEED_SAMPLING_FACTOR = 16


def can_broadcast_seeds(seeds: int) -> bool:
    """Return whether a table of ``seeds`` narrow rows is small enough to broadcast."""
    return seeds <= MAX_BROADCAST_SEEDS


def _build_tiles(genome: DataFrame, seed_length: int) -> DataFrame:
    if seed_length % 2 == 0 or not 0 < seed_length < 32:
        raise ValueError("seeds must have an odd length below 32")
    tiles = genome_tiles(genome, overlap=seed_length - 1 + 2 * FLANK)
    # Each tile expands to about a thousand seeds, so the small input size must not determine the partition count.
    return tiles.repartition(
        get_shuffle_partitions(genome.sparkSession), "contig", "tile"
    )


def _extract_tile_seeds(
    batches: Iterator[pa.RecordBatch],
    seed_length: int,
    asked: Broadcast[SeedFilter] | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds whose left flank starts in each tile, filtered by ``asked`` if it is given."""
    width = TILE_SIZE + seed_length - 1 + 2 * FLANK
    for tiles in (
        batch[i : i + _TILES_PER_BATCH]
        for batch in batches
        for i in range(0, len(batch), _TILES_PER_BATCH)
    ):
        rows, offsets = np.divmod(np.arange(len(tiles) * TILE_SIZE), TILE_SIZE)
        bases = to_base_codes(tiles["tile_bases"].cast(pa.string()))
        is_seed, fields = extract_seeds(
            bases, rows * width + offsets + FLANK, seed_length, NO_GENOME_BASE
        )
        positions = tiles["tile"].to_numpy()[rows] * TILE_SIZE + offsets + FLANK
        selected = (
            np.flatnonzero(asked.value.passes(fields["seed"])) if asked else slice(None)
        )
        coordinates = {
            "contig": tiles["contig"].take(rows[is_seed][selected]),
            "seed_pos": positions[is_seed][selected],
        }
        yield pa.record_batch(
            coordinates | {name: values[selected] for name, values in fields.items()}
        )


def _build_seeds(
    tiles: DataFrame, seed_length: int, asked: Broadcast[SeedFilter] | None = None
) -> DataFrame:
    return tiles.mapInArrow(
        partial(_extract_tile_seeds, seed_length=seed_length, asked=asked),
        _SEEDS_SCHEMA,
    )


@dataclass(frozen=True)
class GenomeIndex:
    """The seed and tile tables of a reference genome.

    ``seeds`` has ``contig``, ``seed_pos`` and the seed fields; ``tiles`` has the schema returned by ``genome_tiles``.
    A saved index also stores ``repeats``, the seeds with too many occurrences for one task, so searches don't recount them.
    """

    seed_length: int
    seeds: DataFrame
    tiles: Tiles
    broadcasts_tiles: bool
    repeats: DataFrame | None = None

    @classmethod
    def save(
        cls,
        genome: DataFrame,
        folder: str,
        seed_length: int = SEED_LENGTH,
        buckets: int | None = None,
    ) -> Self:
        """Build a genome index and write it atomically to a new folder.

        Large searches run one task per bucket, so size ``buckets`` for the largest expected run. It defaults to the
        session's shuffle partition count.
        """
        spark, buckets = genome.sparkSession, buckets or get_shuffle_partitions(
            genome.sparkSession
        )
        if storage.exists(spark, folder):
            raise FileExistsError(f"the index folder {folder} exists already")
        tiles = _build_tiles(genome, seed_length)

        def write_tiles(path: str) -> int:
            stored.write_bucketed(tiles, f"{path}/tiles", TILE_KEY, buckets)
            return (
                storage.read_table(spark, _TILES_SCHEMA, f"{path}/tiles")
                .selectExpr(_TILE_BYTES)
                .first()[0]
            )

        def write_seeds(path: str) -> None:
            stored.write_bucketed(
                _build_seeds(tiles, seed_length), f"{path}/seeds", ["seed"], buckets
            )
            seeds = stored.read_bucketed(
                spark, f"{path}/seeds", _SEEDS_SCHEMA, ["seed"], buckets
            )
            find_hot_keys_in_sorted_table(seeds, ["seed"]).write.parquet(
                f"{path}/repeats"
            )

        def write_index(path: str) -> None:
            tile_bytes, _ = run_concurrently(
                spark, partial(write_tiles, path), partial(write_seeds, path)
            )
            metadata = {
                "seed_length": seed_length,
                "buckets": buckets,
                "tile_bytes": tile_bytes,
            }
            stored.write_manifest(
                spark, path, _KIND, ["seeds", "repeats", "tiles"], **metadata
            )

        storage.publish_once(spark, folder, write_index)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved index, raising an error if it is missing or incomplete."""
        metadata = stored.read_manifest(spark, folder, _KIND)
        seeds = stored.read_bucketed(
            spark, f"{folder}/seeds", _SEEDS_SCHEMA, ["seed"], metadata["buckets"]
        )
        if (
            can_broadcast := metadata["tile_bytes"]
            <= bounded.max_reused_broadcast_bytes()
        ):
            tiles = F.broadcast(
                storage.read_table(spark, _TILES_SCHEMA, f"{folder}/tiles")
            )
        else:
            tiles = BucketedTiles(
                stored.read_bucketed(
                    spark,
                    f"{folder}/tiles",
                    _TILES_SCHEMA,
                    TILE_KEY,
                    metadata["buckets"],
                )
            )
        repeats = storage.read_table(spark, _REPEATS_SCHEMA, f"{folder}/repeats")
        return cls(metadata["seed_length"], seeds, tiles, can_broadcast, repeats)

    def _seeds_for(self, probes: DataFrame, max_probes: int) -> DataFrame:
        """Return the seeds to join with ``probes``, prefiltering most non-matching ones if the join needs to shuffle them."""
        if (
            self.repeats is not None
            or can_broadcast_seeds(max_probes)
            or max_probes > MAX_FILTERED_SEEDS
        ):
            return self.seeds
        seed_filter = probes.sparkSession.sparkContext.broadcast(
            SeedFilter.of(probes, max_probes)
        )
        try:
            return storage.stage(
                _build_seeds(self.tiles, self.seed_length, seed_filter), "seeds"
            )
        finally:
            seed_filter.destroy()

    def look_up(self, probes: DataFrame, max_probes: int) -> DataFrame:
        """Join each probe to every occurrence of its ``seed`` in the genome. A saved index is never shuffled.

        ``probes`` must have at most ``max_probes`` narrow rows. The flank and orientation columns of the genome's seed
        are prefixed with ``genome_``.
        """
        seeds = self._seeds_for(probes, max_probes)
        occurrences = seeds.withColumnsRenamed(
            {name: f"genome_{name}" for name in ("flipped", "before", "after")}
        )
        if can_broadcast_seeds(max_probes):
            return occurrences.join(F.broadcast(probes), "seed")
        repeats = (
            crowded_keys(seeds, ["seed"], _SEED_SAMPLING_FACTOR)
            if self.repeats is None
            else self.repeats
        )
        return join_in_place(probes, max_probes, occurrences, ["seed"], repeats)


# Either a saved index or a DataFrame of genome blocks to index on the fly.
Genome = GenomeIndex | DataFrame


def indexed(genome: Genome, min_match: int) -> GenomeIndex:
    """Return an index that finds every exact match of ``min_match`` bases, building one if needed."""
    if isinstance(genome, GenomeIndex):
        if genome.seed_length > min_match:
            raise ValueError(
                f"an index with seeds of {genome.seed_length} bases can't find matches of {min_match}"
            )
        return genome
    seed_length = min(SEED_LENGTH, (min_match - 1) | 1)
    tiles, observation = counted(_build_tiles(genome, seed_length), size=_TILE_BYTES)
    tiles = storage.stage(tiles, "tiles")
    can_broadcast = observation.get["size"] <= bounded.max_reused_broadcast_bytes()
    return GenomeIndex(
        seed_length,
        _build_seeds(tiles, seed_length),
        F.broadcast(tiles) if can_broadcast else tiles,
        can_broadcast,
    )
