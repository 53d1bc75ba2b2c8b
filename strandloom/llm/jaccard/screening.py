"""Build the join's initial regions. Both steps are prefix filters: they never drop a match, and don't confirm any.

If up to ``m`` of a set's shingles may be missing from a matching set, then under any fixed global ordering of
shingles, the first ``j`` shared shingles are among the set's first ``m + j``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions import named_columns
from strandloom.functions.flat import sizes_to_offsets, to_arrow_lists, ranges
from strandloom.llm.jaccard.shingles import Similarity, shingle_sets
from strandloom.llm.tasks import chunk_by_text_size
from strandloom.operators.components import component_labels
from strandloom.operators.salting import join_skewed, with_group_aggregates
from strandloom.storage import stage, staged_result


def profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's keys, ``n_shingles``, a ``fingerprint`` of its set, and its prefix shingles as ``probes``.

    Any matching set has at least ``quorum`` of these among its own probes.
    """

    def compute_quorum(sizes: np.ndarray) -> np.ndarray:
        min_overlap = similarity.least_overlap(sizes)
        return np.minimum((sizes - min_overlap) // 2 + 2, min_overlap)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            shingles, offsets = shingle_sets(chunk["text"], similarity.words)
            sizes = np.diff(offsets)
            num_probes = sizes - similarity.least_overlap(sizes) + compute_quorum(sizes)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "content": chunk["content"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles[start:stop])
                        for start, stop in pairwise(offsets)
                    ],
                    "probes": to_arrow_lists(
                        shingles[ranges(offsets[:-1], num_probes)],
                        sizes_to_offsets(num_probes),
                    ),
                    "quorum": compute_quorum(similarity.least_overlap(sizes)),
                }
            )

    schema = "doc_id bigint, content bigint, n_shingles bigint, fingerprint binary, probes array<bigint>, quorum bigint"
    return texts.mapInArrow(profile_batches, schema)


def find_candidate_ids(distinct_profiles: DataFrame) -> DataFrame:
    """Return the ids of profiles that share at least ``quorum`` probes with any others. Expects one profile per set."""
    by_probe = distinct_profiles.select(
        "doc_id", F.explode("probes").alias("probe")
    ).groupBy("probe")
    unshared_probes = by_probe.agg(
        *named_columns(doc_id="min(doc_id)", holders="count(*)")
    ).filter("holders = 1")
    count_deltas = distinct_profiles.selectExpr(
        "doc_id", "size(probes) AS shared", "quorum"
    ).union(unshared_probes.selectExpr("doc_id", "-1", "NULL"))
    return (
        count_deltas.groupBy("doc_id")
        .agg(*named_columns(enough="sum(shared) >= min(quorum)"))
        .filter("enough")
        .select("doc_id")
    )


def stage_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Stage a table of each row's ``doc_id``, ``shingles`` and shingle count ``size``, keyed by a unique ``set_no``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            shingles, offsets = shingle_sets(chunk["text"], similarity.words)
            columns = [
                chunk["doc_id"],
                np.diff(offsets),
                to_arrow_lists(shingles, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "shingles"])

    sets = texts.mapInArrow(
        shingle_batches, "doc_id bigint, size bigint, shingles array<bigint>"
    )
    return stage(sets.withColumn("set_no", F.monotonically_increasing_id()), "sets")


@staged_result
def _rarest_shingles(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``set_no`` and each ``shingle`` that could be the rarest one the set shares with a matching set.

    In ascending frequency order, the suffix starting at that shingle must be long enough to reach the required
    overlap with the smallest set that contains it.
    """
    numerator, denominator = similarity.at_least.as_integer_ratio()
    postings = sets.select("set_no", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        *named_columns(holders="count(*)", smallest="min(size)")
    )
    shingle_stats = stage(shingle_stats.filter("holders > 1"), "shared-shingles")
    shared_postings = join_skewed(
        postings, shingle_stats, shingle_stats.select("shingle", "holders"), "set_no"
    )
    by_frequency = (
        shared_postings.repartition("set_no")
        .groupBy("set_no", "size")
        .agg(
            *named_columns(
                shared="sort_array(collect_list(struct(holders, shingle, smallest)))"
            )
        )
    )
    prefix_condition = f"""(size(shared) - i) * {denominator} >= {numerator} * size
        AND (size(shared) - i) * {numerator + denominator} >= {numerator} * (size + one.smallest)"""
    return by_frequency.selectExpr(
        "set_no",
        f"explode(filter(shared, (one, i) -> {prefix_condition}).shingle) AS shingle",
    )


def build_initial_regions(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``region`` and ``set_no`` for the sets that are transitively connected by shared prefix shingles."""
    postings = with_group_aggregates(
        _rarest_shingles(sets, similarity),
        ["shingle"],
        "set_no",
        neighbour="min(set_no)",
    )
    labels = component_labels(postings.selectExpr("set_no AS node", "neighbour"))
    return labels.selectExpr(
        "label AS region", "explode(array(node, label)) AS set_no"
    ).distinct()
