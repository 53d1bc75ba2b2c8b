"""Count sequenced fragments per gene."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, named_columns
from strandloom.operators.blocks import IS_CONFIDENT, aligned_blocks
from strandloom.operators.intervals import merge_intervals, overlap_join
from strandloom.operators.salting import with_group_aggregates
from strandloom.storage import stage

STATUSES = ("assigned", "ambiguous", "no_feature")
EM_ITERATIONS = 20

_ITERATIONS_PER_PLAN = 5


def _gene_exons(exons: DataFrame) -> DataFrame:
    return exons.filter("gene_id IS NOT NULL").select(
        "gene_id", "contig", "start_pos", "end_pos"
    )


def find_gene_overlaps(
    records: DataFrame,
    exons: DataFrame,
    within: Sequence[str] = (),
    keep_all: bool = False,
) -> DataFrame:
    """Return ``read_name`` and ``gene_id`` for each overlap between an aligned block and an exon.

    With ``keep_all``, fragments that overlap no exon are included with a null ``gene_id``.
    """
    blocks = aligned_blocks(
        records.filter(IS_CONFIDENT), [*within, "read_name"], keep_all=keep_all
    )
    overlaps = overlap_join(
        blocks, _gene_exons(exons).distinct(), keep_left=keep_all, right_is_smaller=True
    )
    return overlaps.select(*within, "read_name", "gene_id")


def assign_fragments(records: DataFrame, exons: DataFrame) -> DataFrame:
    """Return one row per fragment with its number of overlapping ``genes``, its ``status``, and ``gene_id`` if unique."""
    overlaps = find_gene_overlaps(records, exons, keep_all=True).distinct()
    return (
        overlaps.groupBy("read_name")
        .agg(*named_columns(genes="count(gene_id)", gene_id="min(gene_id)"))
        .selectExpr(
            "read_name",
            "genes",
            "CASE genes WHEN 0 THEN 'no_feature' WHEN 1 THEN 'assigned' ELSE 'ambiguous' END AS status",
            "IF(genes = 1, gene_id, NULL) AS gene_id",
        )
    )


def _classify_fragments(overlaps: DataFrame, within: Sequence[str]) -> DataFrame:
    """Classify fragments by comparing their min and max ``gene_id``, which saves a shuffle over a distinct count."""
    fragments = overlaps.groupBy(*within, "read_name").agg(
        *named_columns(low="min(gene_id)", high="max(gene_id)")
    )
    assignment_columns = named_columns(
        status="CASE WHEN low IS NULL THEN 'no_feature' WHEN low = high THEN 'assigned' ELSE 'ambiguous' END",
        gene_id="IF(low = high, low, NULL)",
    )
    return fragments.select(*within, "read_name", *assignment_columns)


def assigned_genes(overlaps: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return ``within``, ``read_name`` and ``gene_id`` for fragments that overlap exactly one gene."""
    return (
        _classify_fragments(overlaps, within)
        .filter("gene_id IS NOT NULL")
        .drop("status")
    )


def count_fragments(overlaps: DataFrame) -> DataFrame:
    """Count ``fragments`` by ``status`` and assigned ``gene_id``."""
    return (
        _classify_fragments(overlaps, ())
        .groupBy("status", "gene_id")
        .agg(*named_columns(fragments="count(*)"))
    )


def gene_lengths(exons: DataFrame) -> DataFrame:
    """Compute ``exon_bases`` per gene: the number of positions covered by at least one of its exons."""
    merged = merge_intervals(_gene_exons(exons), ["gene_id", "contig"])
    return merged.groupBy("gene_id").agg(
        *named_columns(exon_bases="sum(end_pos - start_pos + 1)")
    )


def max_counts_by_gene(counts: DataFrame) -> DataFrame:
    """Return ``max_count`` (at least 0) and the number of ``valid_lines`` for each gene with a non-null count.

    Tasks process overlapping sets of records, so summing their counts would double-count fragments.
    """
    return (
        counts.filter("gene_count IS NOT NULL")
        .groupBy("gene_id")
        .agg(
            *named_columns(
                max_count="greatest(max(gene_count), 0L)", valid_lines="count(*)"
            )
        )
    )


def _build_equivalence_classes(overlaps: DataFrame) -> DataFrame:
    """Group fragments by gene set, returning one row per class and gene with the class's ``fragments`` count.

    A class is identified by a 128-bit hash of its genes, which avoids collecting a fragment's genes into one row.
    """
    gene_set_hash = (
        "concat(bit_xor(xxhash64(gene_id, 1)), ' ', bit_xor(xxhash64(2, gene_id)))"
    )
    deduplicated = stage(overlaps.distinct(), "touches")
    classified = with_group_aggregates(
        deduplicated,
        ["read_name"],
        "gene_id",
        class_id=gene_set_hash,
        is_shared="count(*) > 1",
    )
    return classified.groupBy("class_id", "is_shared", "gene_id").agg(
        *named_columns(fragments="count(*)")
    )


def estimate_gene_counts(
    overlaps: DataFrame, iterations: int = EM_ITERATIONS
) -> DataFrame:
    """Estimate gene counts by expectation-maximisation, dividing each fragment among its genes by their weights.

    Fragments that overlap the same genes are equivalent, so the iteration runs on (class, gene) pairs. The number of
    pairs per class or gene depends on the annotation rather than the read count, so unsalted window sums are safe.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    class_genes = derive_columns(_build_equivalence_classes(overlaps), weight="1D")
    for iteration in range(iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            class_genes = stage(class_genes, "weights")
        shares = derive_columns(
            class_genes,
            share="fragments * weight / sum(weight) OVER (PARTITION BY class_id)",
        )
        class_genes = derive_columns(
            shares, weight="sum(share) OVER (PARTITION BY gene_id)"
        )
    return class_genes.groupBy("gene_id").agg(
        *named_columns(
            unique_fragments="sum(IF(is_shared, 0L, fragments))",
            shared_fragments="sum(IF(is_shared, fragments, 0L))",
            estimated_fragments="max(weight)",
        )
    )
