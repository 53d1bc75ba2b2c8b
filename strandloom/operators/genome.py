"""Look up reference bases by position using a join on fixed-size tiles."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from strandloom.bounded import hint_shuffle_join
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.fitting import UNKNOWN
from strandloom.functions.text import ascii_upper
from strandloom.operators.intervals import stretches
from strandloom.operators.salting import join_in_place
from strandloom.storage import stage

TILE_BITS = 10
TILE_SIZE = 1 << TILE_BITS
TILE_START = f"shiftleft(tile, {TILE_BITS})"
TILE_KEY = ("contig", "tile")


@dataclass(frozen=True)
class BucketedTiles:
    """A tile table too large to broadcast, bucketed by ``TILE_KEY`` so that joins don't shuffle it."""

    table: DataFrame


Tiles = DataFrame | BucketedTiles


def _on_tiles(pieces: DataFrame, tiles: Tiles) -> DataFrame:
    if isinstance(tiles, BucketedTiles):
        pieces = stage(pieces, "pieces")
        return join_in_place(pieces, pieces.count(), tiles.table, TILE_KEY)
    return hint_shuffle_join(pieces).join(tiles, list(TILE_KEY))


def _overlay_parts_expr(width: str | int) -> str:
    """Build an expression that overlays ``parts`` onto a buffer of ``width`` bytes.

    Each part's ``text`` is written at its 0-based offset ``place``. Later parts overwrite earlier ones.
    """
    return f"""aggregate(parts, binary(repeat('{UNKNOWN}', int({width}))),
        (bases, part) -> overlay(bases, binary(part.text), int(part.place) + 1))"""


def genome_tiles(
    genome: DataFrame, overlap: int = 0, masked: DataFrame | None = None
) -> DataFrame:
    """Rechunk blocks of any size into tiles (``contig``, ``tile``, ``tile_bases``) that overlap by ``overlap`` bases.

    Bases are normalised to A, C, G, T, N or ``UNKNOWN``. Positions (``contig``, ``pos``) in ``masked`` are set to N.
    """
    width = TILE_SIZE + overlap
    blocks = genome.filter("bases != ''").selectExpr(
        "contig",
        "start_pos",
        "0 AS layer",
        f"regexp_replace({ascii_upper('bases')}, '[^ACGT]', 'N') AS bases",
    )
    if masked is not None:
        blocks = blocks.union(
            masked.filter("pos IS NOT NULL").selectExpr("contig", "pos", "1", "'N'")
        )
    tiled = derive_columns(
        blocks,
        tile=stretches(
            TILE_BITS, f"start_pos - {overlap}", "start_pos + length(bases) - 1"
        ),
    )
    block_offset = f"greatest({TILE_START} - start_pos, 0)"
    tile_offset = f"greatest(start_pos - {TILE_START}, 0)"
    part_bases = f"substr(binary(bases), {block_offset} + 1, {width} - {tile_offset})"
    parts = tiled.groupBy("contig", "tile").agg(
        *named_columns(
            parts=f"sort_array(collect_set(struct(layer, {tile_offset} AS place, string({part_bases}) AS text)))"
        )
    )
    return parts.selectExpr(
        "contig", "tile", f"{_overlay_parts_expr(width)} AS tile_bases"
    )


def with_genome_pieces(
    intervals: DataFrame, tiles: Tiles, cut: Sequence[str] = ()
) -> DataFrame:
    """Split intervals at tile boundaries and add each piece's reference bases as ``genome``.

    Pieces with no matching tile are dropped. ``start_pos`` and ``end_pos`` still describe the original interval.
    ``piece_start`` is the piece's first position, and the per-base string columns in ``cut`` are sliced to the piece.
    """
    tiled = derive_columns(intervals, tile=stretches(TILE_BITS))
    start = f"greatest(start_pos, {TILE_START})"
    pieces = derive_columns(
        tiled,
        piece_start=start,
        piece_size=f"least(end_pos + 1, {TILE_START} + {TILE_SIZE}) - {start}",
    )
    sliced = derive_columns(
        pieces,
        **{
            column: f"substr({column}, piece_start - start_pos + 1, piece_size)"
            for column in cut
        },
    )
    ref_bases = (
        f"string(substr(tile_bases, piece_start - {TILE_START} + 1, piece_size))"
    )
    return derive_columns(_on_tiles(sliced, tiles), genome=ref_bases).drop(
        "tile", "tile_bases", "piece_size"
    )


def with_genome_text(
    intervals: DataFrame,
    tiles: Tiles,
    repartition: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
) -> DataFrame:
    """Return the distinct intervals that overlap a tile, with their reference bases as ``genome``.

    ``repartition`` may partition the pieces by a subset of the interval columns, so later steps don't shuffle the bases.
    """
    parts = "collect_set(struct(piece_start - start_pos AS place, genome AS text))"
    grouped = (
        repartition(with_genome_pieces(intervals, tiles))
        .groupBy(*intervals.columns)
        .agg(*named_columns(parts=parts))
    )
    return derive_columns(
        grouped, genome=f"string({_overlay_parts_expr('end_pos - start_pos + 1')})"
    ).drop("parts")
