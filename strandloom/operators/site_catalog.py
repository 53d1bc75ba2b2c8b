"""A catalog of known sites, written once and partitioned by genome tile so later jobs read only the tiles they need."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from strandloom import storage
from strandloom.bounded import collect_metadata
from strandloom.functions import derive_columns
from strandloom.operators.intervals import overlap_join, stretches
from strandloom.operators.sorting import sort_globally
from strandloom.operators.variants import merge_catalogs
from strandloom.session import run_concurrently
from strandloom.sinks import stored
from strandloom.sources import schemas

SITES_PER_TILE = 100_000

_KIND = "site catalog"
_SCHEMAS = {
    "sites": schemas.KNOWN_SITES,
    "alleles": """contig string, pos bigint, ref_allele string, alt_allele string, files bigint, site_name string,
        max_freq double, last_pos bigint, tile bigint""",
}
_GENOME_BITS = 32
_TILE_BITS = range(16, 27)
# Hashing avoids a lookup table for partition names. A collision only means that two tiles are read together.
_PARTITION_HASH = "xxhash64(contig, tile)"


def _write_tiles(rows: DataFrame, path: str) -> list[str]:
    sorted_rows = sort_globally(
        derive_columns(rows, folder=_PARTITION_HASH), ["pos"], by="folder"
    )
    sorted_rows.write.options(**storage.MANY_FILES_OPTIONS).partitionBy(
        "folder"
    ).parquet(path)
    return storage.list_names(rows.sparkSession, path)


@dataclass(frozen=True)
class SiteCatalog:
    """Stores ``sites`` as listed in their source files and the merged ``alleles``, each in every tile it overlaps."""

    spark: SparkSession
    path: str
    tile_bits: int
    folders: dict[str, list[str]]

    @classmethod
    def save(
        cls,
        sites: DataFrame,
        contigs: DataFrame,
        path: str,
        tile_bits: int | None = None,
    ) -> Self:
        """Atomically write a catalog to a new directory.

        Each tile spans ``2 ** tile_bits`` positions. By default, tiles are sized for about ``SITES_PER_TILE`` sites.
        """
        spark = sites.sparkSession
        if storage.exists(spark, path):
            raise FileExistsError(f"the catalog folder {path} exists already")
        if tile_bits is None:
            estimated_bits = (
                _GENOME_BITS - (sites.count() // SITES_PER_TILE).bit_length()
            )
            tile_bits = min(max(estimated_bits, _TILE_BITS[0]), _TILE_BITS[-1])
        alleles = derive_columns(
            merge_catalogs(sites, contigs),
            last_pos="pos + greatest(length(ref_allele), 1) - 1",
        )
        alleles = derive_columns(
            alleles.drop("contig_idx"), tile=stretches(tile_bits, "pos", "last_pos")
        )
        sites = derive_columns(
            sites.filter("pos IS NOT NULL"), tile=f"shiftright(pos, {tile_bits})"
        )

        def write_catalog(output_dir: str) -> None:
            write_jobs = (
                partial(_write_tiles, rows, f"{output_dir}/{name}")
                for name, rows in zip(_SCHEMAS, (sites, alleles))
            )
            partition_dirs = dict(zip(_SCHEMAS, run_concurrently(spark, *write_jobs)))
            stored.write_manifest(
                spark, output_dir, _KIND, tile_bits=tile_bits, folders=partition_dirs
            )

        storage.publish_once(spark, path, write_catalog)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved catalog without listing its files. A missing tile fails the job that reads it."""
        manifest = stored.read_manifest(spark, path, _KIND)
        return cls(spark, path, manifest["tile_bits"], manifest["folders"])

    def _tiles_under(self, table: str, intervals: DataFrame) -> DataFrame:
        """Read only the partitions of ``table`` that ``intervals`` overlap.

        Partitions are pruned at run time. The names collected are bounded by the number of tiles in the genome.
        """
        tiles = derive_columns(intervals, tile=stretches(self.tile_bits)).selectExpr(
            f"'folder=' || {_PARTITION_HASH} AS name"
        )
        partition_dirs = set(
            collect_metadata(tiles.distinct(), "tiles")["name"].to_pylist()
        ).intersection(self.folders[table])
        paths = (
            f"{storage.escape_globs(self.path)}/{table}/{name}"
            for name in sorted(partition_dirs)
        )
        return storage.read_table(self.spark, _SCHEMAS[table], *paths)

    def sites_near(self, intervals: DataFrame) -> DataFrame:
        """Return the sites in the tiles that overlap the given closed intervals."""
        return self._tiles_under("sites", intervals)

    def alleles_in(self, intervals: DataFrame) -> DataFrame:
        """Return one row per overlapping closed interval and merged allele, with the overlap size as ``shared_bases``.

        An allele spans its reference bases, and at least its own position. ``intervals`` is read twice.
        """
        alleles = derive_columns(
            self._tiles_under("alleles", intervals), start_pos="pos", end_pos="last_pos"
        )
        overlaps = derive_columns(
            overlap_join(alleles, intervals, right_is_smaller=True),
            first="greatest(pos, other_start)",
        )
        deduplicated = overlaps.filter(f"shiftright(first, {self.tile_bits}) = tile")
        return derive_columns(
            deduplicated, shared_bases="least(last_pos, other_end) - first + 1"
        ).drop("first", "tile", "last_pos")
