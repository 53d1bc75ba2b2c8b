"""Call small variants in one diploid sample from per-region pileups.

Differences from the reference are rare, so they are found first, and only positions that could reach the emit
threshold are joined back to the reads. At each such site a read supports one allele: a base, optionally followed by
an indel. Evidence is aggregated per allele, so the pileup is never materialized, and one genotype is selected across
all alleles at the site.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.bounded import broadcast_if_small, max_reused_broadcast_bytes
from strandloom.functions import derive_columns, derive_columns_once, named_columns
from strandloom.functions.arrays import (
    UNKNOWN_BASE_CODE,
    to_base_codes,
    code_points,
    text_lengths,
)
from strandloom.functions.cigar import ALIGNED_OPS, operations
from strandloom.functions.quality import SANGER_OFFSET
from strandloom.functions.text import ascii_upper, matches, join_with_tabs
from strandloom.operators.blocks import (
    IS_USABLE,
    QUAL_FITS_SEQ,
    SEQ_FITS_CIGAR,
    aligned_blocks,
)
from strandloom.operators.coverage import SITE_BIN_BITS
from strandloom.operators.genome import (
    genome_tiles,
    with_genome_pieces,
    with_genome_text,
)
from strandloom.operators.intervals import overlap_join
from strandloom.operators.regions import Regions
from strandloom.options import option
from strandloom.session import get_shuffle_partitions
from strandloom.storage import stage

# Phred-scaled thresholds for passing and for reporting a call.
DNA_CONFIDENCE = 30.0
RNA_CONFIDENCE = 20.0
# The prior probability that a position is heterozygous.
HETEROZYGOSITY = 1e-3
# A read ending this close to an indel may have been aligned through it, so it is not evidence against the indel.
GAP_MARGIN = 10

_SITE = ("region_id", "contig", "pos")
# A bin with more sites than this is dense: joining a read to them costs more than shuffling it.
_SPARSE_SITES = 16
# Genotype priors over the reference allele (0) and the three best-supported alternate alleles.
_PRIORS = {
    (0, 0): 1 - 1.5 * HETEROZYGOSITY,
    **{(0, alt): HETEROZYGOSITY for alt in (1, 2, 3)},
    **{(alt, alt): HETEROZYGOSITY / 2 for alt in (1, 2, 3)},
    **dict.fromkeys([(1, 2), (1, 3), (2, 3)], HETEROZYGOSITY**2),
}

_VCF_FIELD_LINES = (
    '##FILTER=<ID=LowQual,Description="Below the call confidence">',
    '##INFO=<ID=DP,Number=1,Type=Integer,Description="Reads with a trusted base at the position">',
    '##INFO=<ID=MQ,Number=1,Type=Float,Description="Root mean square mapping quality">',
    '##INFO=<ID=QD,Number=1,Type=Float,Description="Quality per read">',
    '##INFO=<ID=DB,Number=0,Type=Flag,Description="A catalog of known sites has one of the alleles">',
    '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">',
    '##FORMAT=<ID=AD,Number=R,Type=Integer,Description="Reads per allele">',
)
VCF_LINE = join_with_tabs(
    "contig",
    "string(pos)",
    "coalesce(site_name, '.')",
    "ref_allele",
    "alt_allele",
    "format_string('%.2f', qual)",
    "filter_text",
    "format_string('DP=%d;MQ=%.2f;QD=%.2f%s', depth, rms_mapq, qual / depth, IF(is_known, ';DB', ''))",
    "'GT:AD'",
    "concat(genotype, ':', allele_depths)",
)


@dataclass(frozen=True)
class CallingOptions:
    """Base quality limits and confidence thresholds for variant calling."""

    call_confidence: float | None = option(
        "the quality from which a call passes; 30, or 20 for RNA, if not given"
    )
    emit_confidence: float | None = option(
        "the quality from which a call is reported; likewise"
    )
    min_base_score: int = option("bases with a lower score are ignored", 13)
    max_base_score: int = option(
        "no base counts for more than this, nor than its read's mapping quality", 40
    )
    rna: bool = option("the reads are from RNA", False)

    @property
    def confidences(self) -> tuple[float, float]:
        """The call and emit confidence thresholds, with defaults applied."""
        default = RNA_CONFIDENCE if self.rna else DNA_CONFIDENCE
        return tuple(
            default if value is None else value
            for value in (self.call_confidence, self.emit_confidence)
        )


def vcf_header(
    contigs: Sequence[tuple[str, int]],
    *samples: str,
    field_lines: Sequence[str] = _VCF_FIELD_LINES,
) -> str:
    """Build the VCF header for ``VCF_LINE`` records, or for the fields declared in ``field_lines``."""
    contig_lines = (f"##contig=<ID={name},length={length}>" for name, length in contigs)
    column_header = "\t".join(
        [
            "#CHROM",
            "POS",
            "ID",
            "REF",
            "ALT",
            "QUAL",
            "FILTER",
            "INFO",
            "FORMAT",
            *samples,
        ]
    )
    return "\n".join(
        ["##fileformat=VCFv4.2", *field_lines, *contig_lines, column_header, ""]
    )


def _mark_plain_reads(records: DataFrame) -> DataFrame:
    """Set ``is_plain`` for each ``read`` with a single record and no indels, whose alleles are just its bases."""
    hashed = derive_columns(records, read_hash="xxhash64(region_id, read)")
    duplicate_keys = broadcast_if_small(
        hashed.groupBy("read_hash")
        .agg(*named_columns(namesakes="count(*)"))
        .filter("namesakes > 1")
    )
    return derive_columns(
        hashed.join(duplicate_keys, "read_hash", "left"),
        is_plain="namesakes IS NULL AND cigar NOT RLIKE '[ID]'",
    )


def _find_mismatched_bases(
    batches: Iterator[pa.RecordBatch], min_score: int
) -> Iterator[pa.RecordBatch]:
    alphabet = pa.array(list("ACGT"))
    for batch in batches:
        lengths = text_lengths(batch["genome"])
        starts = np.cumsum(lengths) - lengths
        read_codes = to_base_codes(batch["seq"])
        ref_codes = to_base_codes(batch["genome"])
        qual_codes = code_points(batch["qual"])
        is_usable = (
            (read_codes != UNKNOWN_BASE_CODE)
            & (ref_codes != UNKNOWN_BASE_CODE)
            & (qual_codes >= SANGER_OFFSET + min_score)
        )
        mismatch_idx = np.flatnonzero((read_codes != ref_codes) & is_usable)
        row_idx = np.searchsorted(starts, mismatch_idx, side="right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in ("region_id", "contig")},
                "pos": batch["piece_start"].to_numpy()[row_idx]
                + mismatch_idx
                - starts[row_idx],
                "ref_base": alphabet.take(ref_codes[mismatch_idx]),
                "score": qual_codes[mismatch_idx].astype(np.int32) - SANGER_OFFSET,
            }
        )


def _find_substitutions(
    blocks: DataFrame, tiles: DataFrame, min_score: int
) -> DataFrame:
    segments = with_genome_pieces(blocks, tiles, cut=["seq", "qual"])
    return segments.select(
        "region_id", "contig", "piece_start", "seq", "qual", "genome"
    ).mapInArrow(
        partial(_find_mismatched_bases, min_score=min_score),
        "region_id int, contig string, pos bigint, ref_base string, score int",
    )


def _gaps(records: DataFrame, tiles: DataFrame) -> DataFrame:
    """Extract each read's indels, left-aligned within repeats and anchored at the preceding base.

    ``reach`` is the distance from the anchor to the indel's original end position in the CIGAR.
    """
    indel_expr = """struct(ops[i - 1].start_pos, op.start_pos - 1 + IF(op.kind = 'D', op.size, 0) AS end_pos,
        int(ops[i - 1].size) AS flank, op.size, IF(op.kind = 'I', substr(seq, op.read_pos, op.size), '') AS added)"""
    is_anchored_indel = (
        f"op.kind IN ('I', 'D') AND contains('{ALIGNED_OPS}', get(ops, i - 1).kind)"
    )
    indels = derive_columns_once(
        records.filter("cigar RLIKE '[ID]'"), ops=operations()
    ).selectExpr(
        "region_id",
        "contig",
        "read",
        f"inline_outer(transform(ops, (op, i) -> IF({is_anchored_indel}, {indel_expr}, NULL)))",
    )
    with_sequence = derive_columns_once(
        with_genome_text(indels.filter("size > 0"), tiles),
        text=f"genome || {ascii_upper('added')}",
    )
    stop_condition = (
        "at = 1 OR substr(binary(text), at, 1) != substr(binary(text), at + size, 1)"
    )
    left_aligned = derive_columns_once(
        with_sequence, anchor=f"filter(sequence(flank, 1), at -> {stop_condition})[0]"
    )
    return left_aligned.filter(
        matches("substr(text, anchor, size + 1)", "[ACGT]++")
    ).selectExpr(
        "region_id",
        "contig",
        "start_pos + anchor - 1 AS pos",
        "read",
        "substr(text, anchor, 1) AS ref_base",
        "IF(added = '', '', substr(text, anchor + 1, size)) AS inserted",
        "IF(added = '', substr(text, anchor + 1, size), '') AS deleted",
        "flank - anchor + size AS reach",
    )


def _find_candidate_sites(
    differences: DataFrame, regions: Regions, options: CallingOptions
) -> DataFrame:
    """Return each region's own sites that could reach the emit threshold if all observed differences were real."""
    # Upper bound on the Phred-scaled odds of a variant: each read's maximum contribution, less the prior penalty.
    max_odds_expr = f"sum(least(score, {options.max_base_score}) + {10 * log10(3)}D) + {10 * log10(5 * HETEROZYGOSITY)}D"
    sites = differences.groupBy(*_SITE, "ref_base").agg(
        *named_columns(odds=max_odds_expr, reach="max(reach)")
    )
    candidates = sites.filter(
        f"10 * log10(1 + pow(10, odds / 10)) >= {options.confidences[1]}"
    )
    return (
        regions.locate(candidates, "contig", owner="pos")
        .filter("owner = region_id")
        .drop("owner", "odds")
    )


def _rebalance_deep_pileups(blocks: DataFrame, sites: DataFrame) -> DataFrame:
    """Return all blocks, repartitioning the expensive ones to reduce skew.

    In a deep pileup, sequencing errors alone make every position a candidate site.
    """
    bins = sites.groupBy(
        "contig", *named_columns(first_bin=f"shiftright(pos, {SITE_BIN_BITS})")
    ).agg(*named_columns(sites="count(*)"))
    dense_bins = broadcast_if_small(bins.filter(f"sites > {_SPARSE_SITES}"))
    binned = derive_columns(blocks, first_bin=f"shiftright(start_pos, {SITE_BIN_BITS})")
    with_density = binned.join(dense_bins, ["contig", "first_bin"], "left")
    is_cheap = "is_plain AND sites IS NULL"
    expensive_blocks = with_density.filter(f"NOT ({is_cheap})").select(*blocks.columns)
    repartitioned = stage(
        expensive_blocks.repartition(
            get_shuffle_partitions(blocks.sparkSession), "read"
        ),
        "piles",
    )
    # A literal is_plain lets Spark prune this side of the union when filtering for non-plain blocks.
    return (
        derive_columns(with_density.filter(is_cheap), is_plain="true")
        .select(*blocks.columns)
        .union(repartitioned)
    )


def _compute_allele_likelihoods(
    blocks: DataFrame, gaps: DataFrame, sites: DataFrame, options: CallingOptions
) -> DataFrame:
    """Compute per-site allele read counts and log10 likelihood ratios for the allele on ``one`` or ``both`` copies."""
    site_intervals = derive_columns(
        stage(sites, "sites"), start_pos="pos", end_pos="pos"
    )
    blocks = _rebalance_deep_pileups(blocks, site_intervals)
    overlaps = overlap_join(
        blocks,
        site_intervals,
        on=["region_id", "contig"],
        bin_bits=SITE_BIN_BITS,
        right_is_smaller=True,
    )
    base_expr, qual_expr = (
        f"substr({column}, pos - start_pos + 1, 1)" for column in ("seq", "qual")
    )
    bases = derive_columns(
        overlaps,
        base=ascii_upper(base_expr),
        score=f"ascii({qual_expr}) - {SANGER_OFFSET}",
        runs_through=f"reach IS NULL OR least(pos - start_pos, end_pos - pos - reach) >= {GAP_MARGIN}",
    )
    observations = bases.filter(
        f"base IN ('A', 'C', 'G', 'T') AND score >= {options.min_base_score}"
    ).selectExpr(
        *_SITE,
        "read",
        "is_plain",
        "struct(ref_base, base, score, mapq, runs_through) AS seen",
    )
    indel_aggs = {
        name: f"coalesce(max({name}), '')" for name in ("inserted", "deleted")
    }
    # Plain reads are aggregated map-side; only the few other reads need their bases grouped with their indels first.
    plain_reads = observations.filter("is_plain").selectExpr(
        *_SITE, "read", "seen", *(f"'' AS {name}" for name in indel_aggs)
    )
    grouped_reads = (
        observations.filter("NOT is_plain")
        .unionByName(gaps, allowMissingColumns=True)
        .groupBy(*_SITE, "read")
    )
    reads = plain_reads.unionByName(
        grouped_reads.agg(*named_columns(seen="max(seen)", **indel_aggs)).filter(
            "seen IS NOT NULL"
        )
    )

    error_prob = (
        f"least(pow(10, -least(score, mapq, {options.max_base_score}) / 10), 0.75D)"
    )
    informative_filter = (
        "FILTER (WHERE runs_through OR concat(base, inserted, deleted) != ref_base)"
    )
    evidence_aggs = named_columns(
        one=f"coalesce(sum(log10(1.5D / {error_prob} - 1)) {informative_filter}, 0D)",
        both=f"coalesce(sum(log10(3 / {error_prob} - 3)) {informative_filter}, 0D)",
        reads="count(*)",
        mapq_squares="sum(mapq * mapq)",
    )
    return (
        reads.select("*", "seen.*")
        .groupBy(*_SITE, "ref_base", "base", *indel_aggs)
        .agg(*evidence_aggs)
    )


def _call_genotypes(alleles: DataFrame) -> DataFrame:
    """Return each site's most likely ``genotype``, its ``alts``, and ``qual`` (Phred-scaled probability of no variant)."""
    is_ref = "concat(base, inserted, deleted) = ref_base"
    allele_expr = "struct(`both`, one, reads, base, inserted, deleted)"
    sites = alleles.groupBy(*_SITE, "ref_base").agg(
        *named_columns(
            ref=f"max({allele_expr}) FILTER (WHERE {is_ref})",
            others=f"sort_array(collect_list({allele_expr}) FILTER (WHERE NOT {is_ref}), false)",
            depth="sum(reads)",
            rms_mapq="sqrt(sum(mapq_squares) / sum(reads))",
        )
    )

    def likelihood_expr(allele_idx: int, copies: str) -> str:
        return f"coalesce({f'get(others, {allele_idx - 1})' if allele_idx else 'ref'}.`{copies}`, 0D)"

    def genotype_expr(low: int, high: int) -> str:
        likelihood = (
            likelihood_expr(low, "both")
            if low == high
            else f"{likelihood_expr(low, 'one')} + {likelihood_expr(high, 'one')}"
        )
        return f"struct({likelihood} + {log10(_PRIORS[low, high])}D AS score, array({low}, {high}) AS numbers)"

    scored_sites = derive_columns_once(
        sites,
        genotypes=f"array({', '.join(genotype_expr(*genotype) for genotype in _PRIORS)})",
    )
    normalizer = "aggregate(genotypes, 0D, (total, one) -> total + coalesce(pow(10, one.score - best.score), 0D))"
    return derive_columns(
        derive_columns_once(scored_sites, best="array_max(genotypes)"),
        genotype="CASE best.numbers[0] WHEN 0 THEN '0/1' WHEN best.numbers[1] THEN '1/1' ELSE '1/2' END",
        alts="filter(others, (other, i) -> array_contains(best.numbers, i + 1))",
        qual=f"10 * (best.score + log10({normalizer}) - genotypes[0].score)",
    )


class Pileup:
    """Pileup evidence from one sample's ``records``, which are identified by ``key`` within each ``region_id``.

    Each region reports only the positions it owns.
    """

    def __init__(
        self,
        records: DataFrame,
        key: Sequence[str],
        genome: DataFrame,
        regions: Regions,
        options: CallingOptions,
    ):
        usable = records.filter(f"{IS_USABLE} AND {QUAL_FITS_SEQ} AND {SEQ_FITS_CIGAR}")
        usable = derive_columns(usable, read=f"struct({', '.join(key)})")
        self._regions, self._calling = regions, options
        self._blocks = aligned_blocks(
            _mark_plain_reads(usable),
            ["region_id", "read", "mapq", "is_plain"],
            ["seq", "qual"],
        )
        self._tiles = broadcast_if_small(
            genome_tiles(genome), max_reused_broadcast_bytes()
        )
        self._gaps = stage(_gaps(usable, self._tiles), "gaps")

    def evidence(self, sites: DataFrame) -> DataFrame:
        """Return ``depth``, ``alleles`` and ``reference_odds`` for the call positions in ``sites`` with read coverage.

        The odds are the Phred-scaled likelihood ratio of homozygous reference to the most likely other genotype.
        """
        positions = sites.groupBy("contig", "pos").agg(
            *named_columns(ref_base="max(left(ref_allele, 1))", reach="int(NULL)")
        )
        region_sites = self._regions.locate(positions, "contig", region_id="pos")
        likelihoods = (
            f"genotypes[{i}].score - {log10(prior)}D"
            for i, prior in enumerate(_PRIORS.values())
        )
        return _call_genotypes(
            _compute_allele_likelihoods(
                self._blocks, self._gaps, region_sites, self._calling
            )
        ).selectExpr(
            "contig",
            "pos",
            "depth",
            "array_compact(array_prepend(others, ref)) AS alleles",
            f"10 * ({next(likelihoods)} - greatest({', '.join(likelihoods)})) AS reference_odds",
        )

    def calls(self) -> DataFrame:
        """Return one row per site whose most likely genotype has a variant and whose ``qual`` meets the emit threshold.

        ``alt_allele`` and ``allele_depths`` are comma-separated, as in VCF. ``depth`` counts all bases that pass the
        quality filters.
        """
        substitutions = _find_substitutions(
            self._blocks, self._tiles, self._calling.min_base_score
        )
        differences = substitutions.unionByName(self._gaps, allowMissingColumns=True)
        candidates = _find_candidate_sites(differences, self._regions, self._calling)
        sites = _call_genotypes(
            _compute_allele_likelihoods(
                self._blocks, self._gaps, candidates, self._calling
            )
        )

        call_confidence, emit_confidence = self._calling.confidences
        # Pad all alleles of a call to the reference span of its longest deletion.
        calls = derive_columns(
            sites.filter(f"size(alts) > 0 AND qual >= {emit_confidence}"),
            spanned="array_max(alts.deleted)",
        )
        padded_alt_expr = "struct(alt.base || alt.inserted || substr(spanned, length(alt.deleted) + 1) AS text, alt.reads)"
        return derive_columns(
            calls, alts=f"sort_array(transform(alts, alt -> {padded_alt_expr}))"
        ).selectExpr(
            *_SITE,
            "ref_base || spanned AS ref_allele",
            "concat_ws(',', alts.text) AS alt_allele",
            "round(qual, 2) AS qual",
            f"IF(qual >= {call_confidence}, 'PASS', 'LowQual') AS filter_text",
            "genotype",
            "depth",
            "concat_ws(',', string(coalesce(ref.reads, 0)), CAST(alts.reads AS array<string>)) AS allele_depths",
            "rms_mapq",
        )


def call_regions(
    records: DataFrame,
    key: Sequence[str],
    genome: DataFrame,
    regions: Regions,
    options: CallingOptions = CallingOptions(),
) -> DataFrame:
    """Build a ``Pileup`` from ``records`` and return its variant calls."""
    return Pileup(records, key, genome, regions, options).calls()
