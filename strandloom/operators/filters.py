"""Record validation, and the filters applied before records are routed to regions."""

from enum import StrEnum

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, derive_columns_once, named_columns
from strandloom.functions.cigar import (
    END_POS,
    IS_PLACED,
    READ_CONSUMING_OPS,
    total_length,
)
from strandloom.functions.flags import IS_MAPPED
from strandloom.functions.quality import is_printable
from strandloom.operators.contigs import with_contig_idx, with_contigs

FILTER_OUTCOMES = ("kept", "unmapped", "different_contig")


class PairMode(StrEnum):
    """How mates affect filtering: keep or drop pairs that span two contigs, or ignore mates entirely."""

    KEEP_SPLIT = "keep_split"
    DROP_SPLIT = "drop_split"
    SINGLE_END = "single_end"

    @property
    def keeps(self) -> str:
        """The SQL predicate for the records that this mode keeps."""
        contig_predicates = {
            PairMode.KEEP_SPLIT: "contig IS NOT NULL OR mate_contig IS NOT NULL",
            PairMode.DROP_SPLIT: "contig = mate_contig",
            PairMode.SINGLE_END: "true",
        }
        return f"({IS_MAPPED} AND ({contig_predicates[self]}))"

    @property
    def verdict(self) -> str:
        """The SQL expression that classifies a record as one of ``FILTER_OUTCOMES``."""
        return f"CASE WHEN {self.keeps} THEN 'kept' WHEN {IS_MAPPED} THEN 'different_contig' ELSE 'unmapped' END"

    def counters(self, among: str = "true") -> dict[str, str]:
        """Return one count expression per filter outcome, restricted to rows matching ``among``."""
        return {
            outcome: f"count_if({among} AND {self.verdict} = '{outcome}')"
            for outcome in FILTER_OUTCOMES
        }


def count_filter_outcomes(records: DataFrame, mode: PairMode) -> dict[str, int]:
    """Count records by filter outcome."""
    return records.agg(*named_columns(**mode.counters())).first().asDict()


VALIDATION_CHECKS = {
    "unplaced": f"{IS_MAPPED} AND NOT is_placed",
    "unknown_contig": " OR ".join(
        f"({column} IS NOT NULL AND {column}_idx IS NULL)"
        for column in ("contig", "mate_contig")
    ),
    "past_end": f"is_placed AND {END_POS} > contig_length",
    "cigar_length": f"is_placed AND {total_length(READ_CONSUMING_OPS)} != length(seq)",
    "unmapped_mapq": f"NOT {IS_MAPPED} AND mapq != 0",
    "bad_quality": f"qual IS NOT NULL AND (seq IS NULL OR length(seq) != length(qual) OR NOT {is_printable()})",
}


def with_read_and_mate_contigs(records: DataFrame, contigs: DataFrame) -> DataFrame:
    """Add ``contig_idx``, ``contig_length`` and ``mate_contig_idx`` from the sequence dictionary."""
    return with_contig_idx(with_contigs(records, contigs), contigs, "mate_contig")


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add ``problems``, the names of each record's failed checks, to the output of ``with_read_and_mate_contigs``."""
    error_arrays = ", ".join(
        f"IF({condition}, array('{name}'), array())"
        for name, condition in VALIDATION_CHECKS.items()
    )
    return derive_columns_once(
        derive_columns(records, is_placed=IS_PLACED), problems=f"concat({error_arrays})"
    ).drop("is_placed")
