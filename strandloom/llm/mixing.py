"""Mix a corpus's sources to target weights using systematic sampling.

Within a source, documents occupy consecutive intervals whose lengths are their expected copy counts. All intervals are
shifted by one random offset, and a document is sampled once for every integer in its interval. Its copy count is
therefore the expected count, rounded up or down. Documents are sorted by size, so a source deviates from its target by
less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.bounded import broadcast_lookup_table
from strandloom.functions import derive_columns, named_columns
from strandloom.llm.tables import nest_rows, unnest_rows, with_position
from strandloom.operators.key_ranges import KeyRanges
from strandloom.storage import stage

WORD_COUNT = r"regexp_count(text, r'[^\x20\x09-\x0D]++')"

# Fixed-point scale for expected copy counts, so that their sums are exact in any order.
_UNIT = 1 << 32
_SORT_KEY = "struct(source, size, draw)"


@dataclass(frozen=True)
class Mixture:
    """Target composition and sampling settings for a data mixture.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total target size is ``share`` times the corpus
    size. Each source is capped at ``max_copies`` times its own size, and its excess is redistributed to the others.

    Each ``epoch`` shifts every document's sampling interval by its own length. Over any consecutive epochs, a document
    is therefore sampled its expected number of times, rounded, and a downsampled source yields all its documents
    before repeating any.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    epoch: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs weights and a share that aren't negative, and at least one copy"
            )
        if self.epoch < 0:
            raise ValueError("epochs count from 0")


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_index = F.expr(f"int(position % {len(weights)})")
    ranked_sources = with_position(sources, "source_is_null", "source")
    return ranked_sources.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _solve_size_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Find the size per unit of weight by water-filling: sources below their ``cap`` absorb the others' excess."""
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * size_per_weight > cap
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(
            (share * total_size - capped_size) / float(uncapped_weight), size_per_weight
        )
        prev_n_capped = n_capped


def compute_source_targets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``, in the same unit, from rows of ``source`` and ``size``."""
    sources = sizes.groupBy("source").agg(
        *named_columns(source_size="sum(size)", source_is_null="source IS NULL")
    )
    weighted = stage(
        _assign_weights(stage(sources, "sources"), mixture.weights), "weights"
    )
    cap = F.col("source_size") * mixture.max_copies
    target = F.least(
        cap.cast("double"),
        F.col("weight") * _solve_size_per_weight(weighted, cap, mixture.share),
    )
    return weighted.select("source", "source_size", target.alias("target"))


def _compute_sampling_offsets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the sampling ``rate`` and cumulative ``start`` offset for each source within each key range."""
    range_totals = sizes.groupBy("range_no", "source").agg(
        *named_columns(size="sum(size)", members="count_if(size > 0)")
    )
    range_totals = stage(range_totals, "parts")
    targets = compute_source_targets(range_totals, mixture).withColumnRenamed(
        "source", "target_source"
    )
    rates = derive_columns(
        range_totals.join(targets, F.expr("source <=> target_source")),
        rate=f"bigint(round(coalesce(try_divide(target, source_size), 0) * {_UNIT}))",
        earlier=f"sum(members) OVER (PARTITION BY source ORDER BY range_no) - members + {mixture.epoch}",
        offset=f"pmod(xxhash64({mixture.seed}L, 'offset', source), {_UNIT})",
    )
    start_expr = (
        f"bigint((offset + CAST(rate AS decimal(38)) * earlier) % {_UNIT}) AS start"
    )
    return rates.selectExpr(
        "range_no AS part_range",
        "target_source",
        "source_size",
        "target",
        "rate",
        start_expr,
    )


def _sample_copy_counts(
    docs: DataFrame, mixture: Mixture, source: str, size: str
) -> DataFrame:
    """Return the nested rows with their number of ``copies``.

    A first pass over only the sort keys computes totals per key range; a second computes running sums within each.
    """
    keys = {
        "source": source,
        "size": f"coalesce(bigint({size}), 0L)",
        "draw": f"xxhash64({mixture.seed}L, doc_id)",
    }
    nested = nest_rows(docs, **keys)
    sort_keys = stage(nested.drop("row"), "sizes")
    ranges = KeyRanges(sort_keys, _SORT_KEY)
    offsets = broadcast_lookup_table(
        _compute_sampling_offsets(ranges.number(sort_keys, range_no=_SORT_KEY), mixture)
    )

    join_condition = F.expr("range_no = part_range AND source <=> target_source")
    partitioned = ranges.partition(
        ranges.number(nested, range_no=_SORT_KEY).join(offsets, join_condition),
        "range_no",
    )
    window_spec = "PARTITION BY range_no, source ORDER BY size, draw, xxhash64(to_json(row)) ROWS UNBOUNDED PRECEDING"
    cumulative = derive_columns(
        derive_columns(partitioned, expected="IF(size > 0, rate, 0L)"),
        end=f"start + sum(expected) OVER ({window_spec})",
    )
    return derive_columns(
        cumulative, copies=f"int(end div {_UNIT} - (end - expected) div {_UNIT})"
    )


def assign_copy_counts(
    docs: DataFrame, mixture: Mixture, source: str = "source", size: str = WORD_COUNT
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its sampled number of ``copies``.

    ``source`` and ``size`` are SQL expressions. Rows are split into balanced key ranges, so a large source spreads
    over many tasks. The result depends only on the rows and the seed. ``docs`` is read twice and shuffled once.

    Null is treated as a regular source. A null or empty text has size 0 and is never sampled; a very long one is
    counted in full and never split. Rows of equal size are ordered by a seeded hash of the id, then by a hash of the
    whole row, so rows with null or duplicate ids are sampled individually. Empty input returns no rows. The added
    columns replace existing columns of the same name, and all others are preserved.
    """
    added_columns = ("size", "source_size", "target", "copies")
    return unnest_rows(
        _sample_copy_counts(docs, mixture, source, size),
        **dict(zip(added_columns, added_columns)),
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture, source: str = "source", size: str = WORD_COUNT
) -> DataFrame:
    """Return the mixed corpus, with each row repeated according to its count from ``assign_copy_counts``.

    Copies are numbered from 0 in ``copy``, which replaces any existing column of that name. The output is grouped by
    source; shard it to randomize the order.
    """
    sampled = _sample_copy_counts(docs, mixture, source, size).filter("copies > 0")
    return unnest_rows(
        derive_columns(sampled, copy="explode(sequence(0, copies - 1))"), copy="copy"
    )
