"""Apply a user-defined rewrite function to each region's sorted records.

The sorted records are range-partitioned evenly, one partition per task, so a skewed region is spread across tasks. The
rewrite declares its lookbehind and lookahead. Neighbouring records from other partitions are replicated into each
partition as context, in sort order, so the result matches a single sequential pass over the whole region.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from strandloom.bounded import broadcast_if_small
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.cigar import END_POS, IS_PLACED
from strandloom.operators.contigs import REGION_ORDER, with_contig_idx
from strandloom.operators.folding import split_by_region
from strandloom.operators.key_ranges import KeyRanges
from strandloom.operators.sorting import sort_globally
from strandloom.storage import stage


@dataclass(frozen=True)
class RegionRewrite:
    """A transformation of a region's sorted records that may modify, drop or add records.

    ``rewrite`` receives one region's records as ordered batches, and yields batches with the same columns plus those in
    the schema ``added``. ``helpers`` defines extra input columns as SQL expressions. Output rows with ``is_context``
    set are dropped, because another task is responsible for them.

    For each record, ``rewrite`` is guaranteed to see, on the same contig, the earlier records that end at most
    ``behind`` bases before its start and the later records that start at most ``ahead`` bases after it. ``None``
    guarantees no context on that side. If it only needs records with equal values in the ``related`` columns, a deep
    pileup costs no more than a shallow one. The output is re-sorted unless ``keeps_places`` declares that every
    record's contig, position and id are preserved.
    """

    rewrite: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]
    behind: int | None = None
    ahead: int | None = None
    related: Sequence[str] = ()
    helpers: Mapping[str, str] = field(default_factory=dict)
    added: str = ""
    keeps_places: bool = False


def _sort_key_expr(pos: str = "pos", rec_id: str = "rec_id") -> str:
    return f"struct(region_id, {REGION_ORDER[0]} AS contig_rank, contig, {pos} AS pos, bigint({rec_id}) AS rec_id)"


def _replicate_context_records(
    records: DataFrame, ranges: KeyRanges, step: RegionRewrite
) -> DataFrame:
    """Replicate each record to every other range partition (``stretch``) that may need it as context."""
    end_pos = f"IF({IS_PLACED}, {END_POS}, pos)"
    lower_key = (
        _sort_key_expr()
        if step.ahead is None
        else _sort_key_expr(f"pos - {step.ahead}", "NULL")
    )
    upper_key = (
        _sort_key_expr()
        if step.behind is None
        else _sort_key_expr(f"{end_pos} + {step.behind} + 1", "NULL")
    )
    with_range_ids = ranges.number(
        records.dropna(subset=["contig", "pos"]),
        home=_sort_key_expr(),
        first=lower_key,
        last=upper_key,
    )
    boundary_records = with_range_ids.filter("first < last")
    if not step.related:
        return derive_columns(
            boundary_records,
            stretch="explode(array_remove(sequence(first, last), home))",
        )
    group_hash = f"xxhash64(region_id, contig, {', '.join(step.related)})"
    boundary_records = stage(
        derive_columns(boundary_records, kin=group_hash), "crossing"
    )
    related_records = derive_columns(records, kin=group_hash).join(
        broadcast_if_small(boundary_records.select("kin").distinct()),
        "kin",
        "left_semi",
    )
    target_ranges = (
        ranges.number(related_records, stretch=_sort_key_expr())
        .select("kin", "stretch")
        .distinct()
    )
    return boundary_records.join(target_ranges, "kin").filter(
        "stretch BETWEEN first AND last AND stretch != home"
    )


def _apply_rewrite(
    batches: Iterator[pa.RecordBatch], step: RegionRewrite, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    for _, region_batches in groupby(split_by_region(batches), itemgetter(0)):
        for batch in step.rewrite(map(itemgetter(1), region_batches)):
            yield batch.filter(pc.invert(batch["is_context"])).select(columns)


def rewrite_regions(
    routed: DataFrame, contigs: DataFrame, step: RegionRewrite
) -> DataFrame:
    """Apply ``step`` to routed records and return the result globally sorted by region, then by ``REGION_ORDER``.

    ``routed`` is scanned several times, mostly for a few columns. With ``keeps_places``, records are shuffled once.
    """
    records = with_contig_idx(routed, contigs)
    ranges = KeyRanges(records, _sort_key_expr())
    rows = derive_columns(
        ranges.number(records, stretch=_sort_key_expr()), is_context="false"
    )
    if (step.behind, step.ahead) != (None, None):
        rows = rows.union(
            derive_columns(
                _replicate_context_records(records, ranges, step), is_context="true"
            ).select(*rows.columns)
        )

    sort_keys = [
        "region_id",
        *named_columns(contig_rank=REGION_ORDER[0]),
        *REGION_ORDER[1:],
        "rec_id",
    ]
    partitioned = derive_columns(
        ranges.partition(rows, "stretch").sortWithinPartitions(*sort_keys),
        **step.helpers,
    )
    schema = StructType(
        [
            *records.schema.toNullable(),
            *(StructType.fromDDL(step.added) if step.added else ()),
        ]
    )
    rewritten = partitioned.drop("stretch").mapInArrow(
        partial(_apply_rewrite, step=step, columns=schema.names), schema
    )
    if step.keeps_places:
        return rewritten.sortWithinPartitions(*sort_keys)
    reindexed = with_contig_idx(
        stage(rewritten.drop("contig_idx"), "rewritten"), contigs
    )
    return sort_globally(reindexed, [*REGION_ORDER, "rec_id"], by="region_id")
