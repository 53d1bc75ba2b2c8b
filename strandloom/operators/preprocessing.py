"""Per-region preprocessing: quality repair, cleaning, duplicate marking and sorting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns
from strandloom.functions.flags import DUPLICATE, with_bit
from strandloom.operators.cleaning import clean
from strandloom.operators.contigs import REGION_ORDER
from strandloom.operators.duplicates import (
    IS_CANDIDATE,
    IS_DUPLICATE,
    group_duplicate_sets,
)
from strandloom.operators.qualities import mark_failures, repair
from strandloom.operators.sorting import sort_with_membership_flag


def _repair_and_clean(records: DataFrame) -> DataFrame:
    return clean(
        derive_columns(repair(records), contig_length="IF(failed, NULL, contig_length)")
    )


def preprocess(routed_records: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Preprocess records and sort them by ``failed``, region and position. Records marked ``failed`` are unchanged.

    ``routed_records`` must have the sequence dictionary columns and each region's ``is_illumina``. ``key_columns``
    identify a record within its region. The representative of each duplicate set is selected from a narrow
    projection, so full records are shuffled only once.
    """
    contig_rank, *position_exprs = REGION_ORDER
    records = derive_columns(mark_failures(routed_records), contig_rank=contig_rank)
    candidates = _repair_and_clean(records.filter(f"NOT failed AND {IS_CANDIDATE}"))
    representatives = (
        group_duplicate_sets(
            candidates, [*key_columns, "pos", "contig_rank"], within=["region_id"]
        )
        .selectExpr("false AS failed", "region_id", "contig", "best.*")
        .select("failed", "region_id", "contig_rank", *position_exprs, *key_columns)
    )
    sorted_records = sort_with_membership_flag(records, representatives, "wins")
    return _repair_and_clean(
        derive_columns(
            sorted_records,
            flag=f"IF(failed, flag, {with_bit(DUPLICATE, IS_DUPLICATE)})",
        )
    )
