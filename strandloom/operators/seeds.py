"""Find the genome positions of seeds: evenly spaced k-mers taken from distinct read sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.counters import counted
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.bases import reverse_complement
from strandloom.functions.seeding import FLANK
from strandloom.functions.text import ascii_upper
from strandloom.operators.genome_index import Genome, can_broadcast_seeds, indexed
from strandloom.operators.matches import seed_hits
from strandloom.operators.salting import SEEN_SALTS, join_skewed, with_salt
from strandloom.session import run_concurrently
from strandloom.storage import stage

STRAND_KEY = ("seq_key", "is_reverse")


def _explode_strands(reads: DataFrame, min_length: int) -> DataFrame:
    return (
        reads.filter(f"length(seq) >= {min_length}")
        .groupBy("seq_key", "seq")
        .agg(*named_columns(salts=SEEN_SALTS))
        .selectExpr(
            "seq_key",
            "salts",
            f"stack(2, false, seq, true, {reverse_complement()}) AS (is_reverse, bases)",
        )
    )


class SeedSearch:
    """Reads and a genome ``index``, prepared for joins on one seed per ``spacing`` bases.

    ``strands`` holds the ``bases`` of both strands of each distinct sequence that is at least
    ``max(spacing, min_length)`` bases long.
    """

    def __init__(
        self, reads: DataFrame, genome: Genome, spacing: int, min_length: int = 0
    ):
        spark, self.spacing = reads.sparkSession, spacing
        strands, metrics = counted(
            _explode_strands(self.keyed(reads), max(min_length, spacing)),
            seeds=f"coalesce(sum(length(bases) div {spacing}), 0L)",
        )
        staging_jobs = (
            lambda: stage(strands, "strands"),
            lambda: indexed(genome, spacing),
        )
        self.strands, self.index = run_concurrently(spark, *staging_jobs)
        self._seed_count = metrics.get["seeds"]

    @staticmethod
    def keyed(reads: DataFrame) -> DataFrame:
        """Uppercase the reads, then add a salt and a ``seq_key`` hash shared by identical sequences."""
        keyed = derive_columns(
            derive_columns(reads, seq=ascii_upper("seq")),
            seq_key="unhex(left(sha2(seq, 256), 32))",
        )
        return with_salt(keyed, "file_name", "read_no")

    def seeds(self) -> DataFrame:
        """Return one row per seed with its ``STRAND_KEY``, strand ``size`` and ``offset``.

        ``word`` is the k-mer of ``spacing`` bases at that offset, and ``seed`` is its hash.
        """
        with_size = self.strands.selectExpr(
            *STRAND_KEY, "binary(bases) AS bases", "length(bases) AS size"
        )
        with_offsets = derive_columns(
            with_size,
            offset=f"explode(sequence(0, size - {self.spacing}, {self.spacing}))",
        )
        kmers = derive_columns(
            with_offsets, word=f"string(substr(bases, offset + 1, {self.spacing}))"
        ).drop("bases")
        return derive_columns(kmers, seed="xxhash64(word)")

    def hits(self, seeds: DataFrame) -> DataFrame:
        """Return ``seed``, ``contig`` and start ``seed_pos`` for every k-mer match, as far as the index can verify."""
        kmers = seeds.selectExpr("seed AS read_id", "word AS seq").distinct()
        if not can_broadcast_seeds(self._seed_count):
            # Materialize the probes, because a large lookup scans them several times.
            kmers = stage(kmers, "words")
        candidate_hits = seed_hits(kmers, self.index, self.spacing, self._seed_count)
        full_matches = candidate_hits.filter(
            f"NOT is_reverse AND right >= {min(self.spacing - self.index.seed_length, FLANK)}"
        )
        return stage(
            full_matches.selectExpr("read_id AS seed", "contig", "seed_pos"), "hits"
        )

    def at_hits(self, probes: DataFrame, hits: DataFrame) -> DataFrame:
        """Join ``probes``, which has at most one row per seed of a read, to ``hits`` on ``seed``.

        If the probes are too large to broadcast, a skew join spreads the hits of frequent seeds across tasks.
        """
        if can_broadcast_seeds(self._seed_count):
            return hits.join(F.broadcast(probes), "seed")
        hit_counts = stage(
            hits.groupBy("seed").count().filter("count > 1"), "seed-counts"
        )
        return join_skewed(hits, probes, hit_counts, "contig, seed_pos")
