"""Joint genotyping of multiple samples at every position where at least one has a call."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, derive_columns_once, named_columns
from strandloom.functions.text import join_with_tabs

MISSING, REFERENCE = "./.", "0/0"

VCF_FIELD_LINES = (
    '##FILTER=<ID=LowQual,Description="No sample reaches the call confidence">',
    '##INFO=<ID=DB,Number=0,Type=Flag,Description="A catalog of known sites has one of the alleles">',
    '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">',
    '##FORMAT=<ID=DP,Number=1,Type=Integer,Description="Reads with a trusted base at the position">',
    '##FORMAT=<ID=AD,Number=R,Type=Integer,Description="Reads per allele">',
)
VCF_LINE = join_with_tabs(
    "contig",
    "string(pos)",
    "coalesce(site_name, '.')",
    "ref_allele",
    "alt_allele",
    "format_string('%.2f', qual)",
    "IF(passes, 'PASS', 'LowQual')",
    "IF(is_known, 'DB', '.')",
    "'GT:DP:AD'",
    "samples",
)

_SITE = ["contig", "pos"]


def union_samples(sample_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the per-sample DataFrames, tagging each row with its ``sample_no``."""
    return reduce(
        DataFrame.union,
        (
            derive_columns(df, sample_no=str(sample_no))
            for sample_no, df in enumerate(sample_dfs)
        ),
    )


def joint_sites(calls: DataFrame) -> DataFrame:
    """Merge the calls from ``union_samples`` into one row per position.

    Alternate alleles are padded to match the longest ``ref_allele``. ``called`` maps the number of each sample with
    a call to its genotype, reindexed against the merged allele list.
    """
    call_struct = "struct(sample_no, genotype, length(ref_allele) AS size, split(alt_allele, ',') AS alts)"
    aggregates = {
        "qual": "max(qual)",
        "passes": "bool_or(filter_text = 'PASS')",
        "calls": f"collect_list({call_struct})",
    }
    sites = calls.groupBy(*_SITE).agg(
        *named_columns(
            ref_allele="max_by(ref_allele, length(ref_allele))", **aggregates
        )
    )
    padded_alts = "transform(own.alts, alt -> alt || substr(ref_allele, own.size + 1))"
    with_alts = derive_columns_once(
        sites,
        alts=f"sort_array(array_distinct(flatten(transform(calls, own -> {padded_alts}))))",
    )
    allele_indices = f"""transform(split(own.genotype, '/'),
        copy -> IF(copy = '0', 0L, array_position(alts, get({padded_alts}, int(copy) - 1))))"""
    genotypes = f"transform(calls, own -> array_join(CAST(sort_array({allele_indices}) AS array<string>), '/'))"
    merged = derive_columns(
        with_alts,
        alt_allele="array_join(alts, ',')",
        called=f"map_from_arrays(calls.sample_no, {genotypes})",
    )
    return merged.drop("calls")


def with_sample_fields(
    sites: DataFrame, evidence: DataFrame, num_samples: int, reference_confidence: float
) -> DataFrame:
    """Add ``samples``, an array of VCF genotype fields in sample order.

    ``evidence`` is the per-sample evidence at the joint sites, combined with ``union_samples``. A sample without a
    call gets the reference genotype only if its ``reference_odds`` is at least ``reference_confidence``.
    """
    evidence_map = "map_from_entries(collect_list(struct(sample_no, struct(depth, alleles, reference_odds))))"
    joined = sites.join(
        evidence.groupBy(*_SITE).agg(*named_columns(seen=evidence_map)), _SITE, "left"
    )
    supports_allele = """length(own.deleted) < length(ref_allele)
        AND own.base || own.inserted || substr(ref_allele, length(own.deleted) + 2) = allele"""
    allele_depth = f"aggregate(filter(seen[number].alleles, own -> {supports_allele}), 0L, (total, own) -> total + own.reads)"
    sample_field = f"""concat_ws(':',
        coalesce(called[number], IF(seen[number].reference_odds >= {reference_confidence}, '{REFERENCE}', '{MISSING}')),
        string(coalesce(seen[number].depth, 0)),
        array_join(transform(array_prepend(alts, ref_allele), allele -> string(coalesce({allele_depth}, 0))), ','))"""
    return derive_columns(
        joined,
        samples=f"transform(sequence(0, {num_samples - 1}), number -> {sample_field})",
    ).drop("seen", "called")
