"""Merge and annotate variant calls and known-site catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.text import ascii_upper
from strandloom.operators.contigs import with_contig_idx
from strandloom.operators.intervals import merge_intervals, overlap_join

_POSITION = ("sort_key", "contig", "pos")
_RANKING = ("qual", "file_name", "line_no")

# Predicate for known sites that contribute at least one allele to the catalog. Requires ``contig_idx``.
HAS_USABLE_ALLELE = "(contig_idx IS NOT NULL AND pos >= 1 AND ref_allele IS NOT NULL AND array_max(alt_alleles) IS NOT NULL)"


def best_calls(
    calls: DataFrame, fields: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Deduplicate calls by position, keeping the call with the highest ``qual`` and its ``fields``.

    The ``calls`` column sums ``weight`` over all calls at the position. Null qualities rank last, and ties are
    broken by the earliest file name and line number. The selection uses ``min``, which is associative and
    commutative, so partial results can be re-aggregated in any order.
    """
    columns = [*_RANKING, *fields]
    best_call_expr = (
        f"min(struct(qual IS NULL AS lacks_qual, -qual AS rank, {', '.join(columns)}))"
    )
    return (
        calls.filter("sort_key IS NOT NULL")
        .groupBy(*_POSITION)
        .agg(*named_columns(best=best_call_expr, calls=f"sum({weight})"))
        .selectExpr(*_POSITION, *(f"best.{column}" for column in columns), "calls")
    )


def known_alleles(sites: DataFrame, contigs: DataFrame) -> DataFrame:
    """Explode usable sites into one row per alternate allele, uppercasing alleles and keeping duplicates."""
    alleles = derive_columns(
        with_contig_idx(sites, contigs).filter(HAS_USABLE_ALLELE),
        alt_allele="explode(alt_alleles)",
    )
    return derive_columns(
        alleles.filter("alt_allele IS NOT NULL"),
        ref_allele=ascii_upper("ref_allele"),
        alt_allele=ascii_upper("alt_allele"),
    )


def merge_catalogs(sites: DataFrame, contigs: DataFrame) -> DataFrame:
    """Return one row per distinct allele with its source file count (``files``), ``site_name`` and ``max_freq``."""
    return (
        known_alleles(sites, contigs)
        .groupBy("contig_idx", "contig", "pos", "ref_allele", "alt_allele")
        .agg(
            *named_columns(
                files="count(DISTINCT file_name)",
                site_name="min(site_name)",
                max_freq="max(nanvl(allele_freq, NULL))",
            )
        )
    )


def with_site_names(
    calls: DataFrame, sites: DataFrame, contigs: DataFrame
) -> DataFrame:
    """Add ``is_known`` and ``site_name`` by matching any of a call's alternate alleles to known sites.

    ``calls`` must have uppercase alleles and one row per position.
    """
    join_keys = ["contig", "pos", "ref_allele", "alt_allele"]
    call_alleles = derive_columns(
        calls.select(*join_keys), alt_allele="explode(split(alt_allele, ','))"
    )
    matched_alleles = known_alleles(sites, contigs).join(
        call_alleles, join_keys, "left_semi"
    )
    site_names = matched_alleles.groupBy("contig", "pos").agg(
        *named_columns(site_name="min(site_name)", is_known="true")
    )
    annotated_calls = calls.join(site_names, ["contig", "pos"], "left")
    return annotated_calls.selectExpr(
        *calls.columns, "site_name", "is_known IS TRUE AS is_known"
    )


def mark_known(calls: DataFrame, sites: DataFrame, contigs: DataFrame) -> DataFrame:
    """Add ``is_known``, true if a known site matches the call's position, ``ref_allele`` and any alternate allele."""
    catalog = (
        known_alleles(sites, contigs)
        .select("contig", "pos", "ref_allele", "alt_allele")
        .distinct()
    )
    # Alias the outer columns, since a correlated subquery resolves names against its own columns first.
    outer_columns = {
        "call_contig": "contig",
        "call_pos": "pos",
        "call_ref": ascii_upper("ref_allele"),
        "call_alts": f"split({ascii_upper('alt_allele')}, ',')",
    }
    matched_alleles = catalog.filter(
        (F.col("contig") == F.col("call_contig").outer())
        & (F.col("pos") == F.col("call_pos").outer())
        & (F.col("ref_allele") == F.col("call_ref").outer())
        & F.array_contains(F.col("call_alts").outer(), F.col("alt_allele"))
    )
    return (
        derive_columns(calls, **outer_columns)
        .withColumn("is_known", matched_alleles.exists())
        .drop(*outer_columns)
    )


def mark_features(calls: DataFrame, targets: DataFrame, exons: DataFrame) -> DataFrame:
    """Add ``on_target`` and ``gene_ids`` to distinct calls using a single overlap join against targets and exons."""
    interval_columns = ("contig", "start_pos", "end_pos")
    genes = (
        exons.filter("gene_id IS NOT NULL")
        .select(*interval_columns, "gene_id")
        .distinct()
    )
    features = genes.union(
        merge_intervals(targets, ["contig"]).selectExpr(*interval_columns, "NULL")
    )
    overlaps = overlap_join(
        derive_columns(calls, start_pos="pos", end_pos="pos"), features, keep_left=True
    )
    return overlaps.groupBy(*calls.columns).agg(
        *named_columns(
            on_target="bool_or(other_start IS NOT NULL AND gene_id IS NULL)",
            gene_ids="nullif(array_join(sort_array(collect_set(gene_id)), ','), '')",
        )
    )
