"""Find all long exact matches between reads and the genome using only the seed index.

Query seeds are sampled every few bases, densely enough that every long match contains one. Comparing a seed's flanks in
the read and the genome shows whether the match extends to the next seed or where it ends. The join therefore keeps only
the first and last seed of each match, regardless of its length, and needs neither the read nor the genome sequence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.bounded import (
    hint_shuffle_join,
    collect_metadata,
    max_reused_broadcast_bytes,
)
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.arrays import to_base_codes, places, text_lengths
from strandloom.functions.flat import sizes_to_offsets, byte_lengths, iter_batch_slices
from strandloom.functions.seeding import (
    FLANK,
    NO_READ_BASE,
    SEED_FIELDS,
    matching_flank_length,
    extract_seeds,
)
from strandloom.functions.text import ascii_upper
from strandloom.operators.genome_index import Genome, GenomeIndex, indexed
from strandloom.session import run_concurrently, get_shuffle_partitions

MIN_MATCH = 20

# A track is one strand of a read against one contig. A *diagonal* is the contig position of the strand's first base.
TRACK_KEY = ("read_id", "is_reverse", "contig")

_READ_BITS = 40
_BASES_PER_BATCH = 1 << 18


def _extract_query_seeds(
    batches: Iterator[pa.RecordBatch], seed_length: int, step: int
) -> Iterator[pa.RecordBatch]:
    for batch in (
        source[chunk]
        for source in batches
        for chunk in iter_batch_slices(byte_lengths(source["seq"]), _BASES_PER_BATCH)
    ):
        lengths = text_lengths(batch["seq"])
        seed_counts = np.maximum((lengths - seed_length) // step + 1, 0)
        row_indices = np.repeat(np.arange(len(batch)), seed_counts)
        offsets = places(seed_counts) * step
        bases = to_base_codes(
            pc.binary_join_element_wise(" " * FLANK, batch["seq"], " " * FLANK, "")
        )
        starts = sizes_to_offsets(lengths + 2 * FLANK)[row_indices] + FLANK + offsets
        is_seed, seed_fields = extract_seeds(bases, starts, seed_length, NO_READ_BASE)
        row_indices = row_indices[is_seed]
        offsets = offsets[is_seed].astype(np.int32)
        read_fields = {
            "read_id": batch["read_id"].take(row_indices),
            "size": lengths[row_indices].astype(np.int32),
            "offset": offsets,
        }
        yield pa.record_batch(read_fields | seed_fields)


def seed_hits(
    reads: DataFrame, index: GenomeIndex, step: int, max_seeds: int
) -> DataFrame:
    """Sample a seed from each ``seq`` every ``step`` bases and look it up on both strands.

    ``max_seeds`` is an upper bound on the total number of query seeds. Each hit has ``TRACK_KEY``, the read's ``size``,
    the seed's ``offset`` in the strand and ``seed_pos`` on the genome, and the matching flank lengths ``left`` and
    ``right``.
    """
    extract = partial(_extract_query_seeds, seed_length=index.seed_length, step=step)
    query_seeds = reads.select("read_id", "seq").mapInArrow(
        extract, f"read_id bigint, size int, offset int, {SEED_FIELDS}"
    )
    matched_before, matched_after = (
        matching_flank_length(flank, f"genome_{flank}") for flank in ("before", "after")
    )
    return derive_columns(
        index.look_up(query_seeds, max_seeds),
        is_reverse="flipped != genome_flipped",
        offset=f"IF(flipped = genome_flipped, offset, size - {index.seed_length} - offset)",
        left=f"IF(genome_flipped, {matched_after}, {matched_before})",
        right=f"IF(genome_flipped, {matched_before}, {matched_after})",
    )


class MatchSearch:
    """Searches a genome ``index`` for exact matches with reads, which should be cheap to rescan.

    ``reads`` holds the upper-cased reads with a ``read_id`` that encodes ``file_name`` and ``read_no``. The ids of
    mates differ only in their lowest bit.
    """

    def __init__(self, reads: DataFrame, genome: Genome, min_match: int = MIN_MATCH):
        spark = reads.sparkSession
        self.min_match = min_match
        base_counts = reads.groupBy("file_name").agg(
            *named_columns(bases="sum(length(seq))")
        )
        self.index, file_stats = run_concurrently(
            spark,
            lambda: indexed(genome, min_match),
            lambda: collect_metadata(base_counts, "files").sort_by("file_name"),
        )
        self._bases = pc.sum(file_stats["bases"], min_count=0).as_py()
        file_lookup = pa.table(
            {
                "file_name": file_stats["file_name"],
                "file_no": np.arange(len(file_stats)),
            }
        )
        self._files = F.broadcast(spark.createDataFrame(file_lookup))
        read_id = f"shiftleft(file_no, {_READ_BITS}) + read_no"
        self.reads = derive_columns(
            reads.join(self._files, "file_name"),
            seq=ascii_upper("seq"),
            read_id=read_id,
        )

    def by_read(self, df: DataFrame) -> DataFrame:
        """Repartition by ``read_id`` across all tasks, for steps whose cost isn't reflected in their input size."""
        return df.repartition(get_shuffle_partitions(df.sparkSession), "read_id")

    def join_side(self, df: DataFrame) -> DataFrame:
        """Hint a shuffle join unless the reads are small enough to broadcast. Use when both sides scale with the reads."""
        return (
            df if self._bases <= max_reused_broadcast_bytes() else hint_shuffle_join(df)
        )

    def with_seq(self, df: DataFrame) -> DataFrame:
        """Add the ``seq`` of each row's read."""
        return df.join(self.join_side(self.reads.select("read_id", "seq")), "read_id")

    def with_read_key(self, df: DataFrame) -> DataFrame:
        """Decode ``read_id`` into ``file_name`` and ``read_no``."""
        decoded = derive_columns(
            df,
            file_no=f"shiftright(read_id, {_READ_BITS})",
            read_no=f"read_id % {1 << _READ_BITS}",
        )
        return decoded.join(self._files, "file_no")

    def matches(self) -> DataFrame:
        """Return all maximal exact matches of at least ``min_match`` bases, partitioned by read.

        Each has ``TRACK_KEY``, the read's ``size``, its ``diagonal``, its 0-based ``start`` in the strand and ``length``.
        """
        seed_length = self.index.seed_length
        step = min(self.min_match - seed_length + 1, FLANK)
        hits = seed_hits(self.reads, self.index, step, self._bases // step)
        is_too_short = f"greatest(left, right) < {FLANK} AND left + right < {self.min_match - seed_length}"
        boundary_hits = hits.filter(
            f"least(left, right) < {step} AND NOT ({is_too_short})"
        ).selectExpr(
            *TRACK_KEY,
            "size",
            "seed_pos - offset AS diagonal",
            "offset",
            "left",
            "right",
        )
        hit_end = f"offset + {seed_length} + right"
        next_end = f"lead({hit_end}) OVER (PARTITION BY {', '.join(TRACK_KEY)} ORDER BY diagonal, offset)"
        spans = derive_columns(
            self.by_read(boundary_hits),
            start="offset - left",
            stop=f"IF(right < {step}, {hit_end}, {next_end})",
        )
        maximal_matches = spans.filter(
            f"left < {step} AND stop - start >= {self.min_match}"
        )
        return maximal_matches.selectExpr(
            *TRACK_KEY, "size", "diagonal", "start", "stop - start AS length"
        )


def chain_by_diagonal(
    df: DataFrame, output_col: str, diagonal: str, max_gap: int
) -> DataFrame:
    """Per track, chain rows whose consecutive ``diagonal`` values differ by at most ``max_gap``.

    ``output_col`` is set to the chain's lowest diagonal.
    """
    window = f"OVER (PARTITION BY {', '.join(TRACK_KEY)} ORDER BY {diagonal})"
    chain_starts = derive_columns(
        df,
        **{
            output_col: f"IF({diagonal} - lag({diagonal}) {window} <= {max_gap}, NULL, {diagonal})"
        },
    )
    return derive_columns(chain_starts, **{output_col: f"max({output_col}) {window}"})
