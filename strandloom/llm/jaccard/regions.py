"""Distributed recursion of the similarity join, for regions that are too large for a single task.

Regions are narrow tables of members: ``region``, ``set_no``, ``doc_id``, ``size`` and ``is_open``. A region's weight
is its total shingle count. It is oversized if the weight of its open members exceeds the per-task limit, or if it has
more than ``MAX_TASK_PAIRS`` candidate pairs. The shingle sets are joined in only where distances are computed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.flat import (
    sizes_to_offsets,
    to_arrow_lists,
    find_run_offsets,
    flatten_arrow_lists,
)
from strandloom.llm.jaccard.shingles import Similarity
from strandloom.llm.jaccard.voronoi import (
    NUM_PIVOTS,
    ShingleSets,
    assign_cells,
    join_region,
)
from strandloom.llm.tasks import rebatch_by_key
from strandloom.operators.components import component_labels
from strandloom.operators.salting import with_group_aggregates
from strandloom.session import get_shuffle_partitions
from strandloom.storage import stage, staged_result

MAX_TASK_PAIRS = 1 << 16

# The pivots are replicated to every chunk, which adds 1/8 overhead at this chunk size.
_CHUNK_SETS = 8 * NUM_PIVOTS
# A set is replicated to one tile per other block, so cap the number of blocks created only to distribute pairs.
_BLOCKS_FOR_PAIRS = 8
_MEMBER_COLUMNS = ["region", "set_no", "doc_id", "size", "is_open"]
_PIVOT_COMPARISON_SCHEMA = """region bigint, set_no bigint, doc_id bigint, size bigint, is_open boolean, is_pivot boolean,
    home bigint, cells array<bigint>, linked array<bigint>"""


def _add_region_weights(members: DataFrame) -> DataFrame:
    aggregates = {
        "open_weight": "sum(IF(is_open, size, 0))",
        "closed_weight": "sum(IF(is_open, 0, size))",
        "n_sets": "count(*)",
        "n_open": "count_if(is_open)",
        "n_pairs": "double(count_if(is_open)) * count(*)",
    }
    weighted = with_group_aggregates(
        stage(members.select(*_MEMBER_COLUMNS), "members"),
        ["region"],
        "set_no",
        **aggregates,
    )
    return stage(weighted.filter("open_weight > 0"), "weighed")


def _compare_chunk_to_pivots(rows: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare one chunk of a region's members to the pivots replicated into that chunk."""
    rows = rows.sort_by("set_no").combine_chunks().to_batches()[0]
    is_copy = np.asarray(rows["is_copy"])
    set_nos = rows["set_no"].to_numpy()
    members = np.flatnonzero(~is_copy)
    pivots = np.flatnonzero(is_copy)
    distances, is_match = ShingleSets(
        *flatten_arrow_lists(rows["shingles"]), similarity
    ).measure(members, pivots)
    home_cells, in_window = assign_cells(distances, set_nos[members], similarity.radius)
    new_columns = {
        "is_pivot": np.isin(set_nos[members], set_nos[pivots]),
        "home": home_cells,
        "cells": to_arrow_lists(
            np.nonzero(in_window)[1], sizes_to_offsets(in_window.sum(axis=1))
        ),
        "linked": to_arrow_lists(
            rows["doc_id"].to_numpy()[pivots[np.nonzero(is_match)[1]]],
            sizes_to_offsets(is_match.sum(axis=1)),
        ),
    }
    return pa.table(
        {**{name: rows[name].take(members) for name in _MEMBER_COLUMNS}, **new_columns}
    )


@staged_result
def _measured(
    members: DataFrame, sets: DataFrame, similarity: Similarity, max_weight: int
) -> DataFrame:
    """Sample pivots from each region's open members, and compare all of its members to them in chunks."""
    num_chunks_expr = f"ceil(greatest((open_weight + closed_weight) / {max_weight}, n_sets / {_CHUNK_SETS}))"
    members = derive_columns(
        members, chunks=num_chunks_expr, draw="xxhash64(region, set_no)"
    )
    pivot_buckets = members.filter("is_open").groupBy(
        "region", "chunks", F.pmod("draw", NUM_PIVOTS)
    )
    pivots = pivot_buckets.agg(*named_columns(set_no="min_by(set_no, draw)")).join(
        sets, "set_no"
    )
    pivot_replicas = derive_columns(
        pivots, is_copy="true", chunk="explode(sequence(0, chunks - 1))"
    )
    member_sets = derive_columns(
        members.drop("doc_id", "size").join(sets, "set_no"),
        is_copy="false",
        chunk="pmod(draw, chunks)",
    )
    chunks = member_sets.unionByName(pivot_replicas, allowMissingColumns=True).groupBy(
        "region", "chunk"
    )
    return chunks.applyInArrow(
        lambda rows: _compare_chunk_to_pivots(rows, similarity),
        _PIVOT_COMPARISON_SCHEMA,
    )


@staged_result
def _with_fewest_open(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Use the members outside a region's largest component as its open members, if that lowers the open weight."""
    labelled = measured.join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = stage(
        derive_columns(labelled, label="coalesce(label, doc_id)"), "labelled"
    )
    components = stage(
        with_group_aggregates(
            labelled, ["region", "label"], "set_no", class_weight="sum(size)"
        ),
        "classes",
    )
    regions = with_group_aggregates(
        components,
        ["region"],
        "set_no",
        largest="max(struct(class_weight, label)).label",
        is_lighter="max(class_weight) > sum(IF(is_open, 0, size))",
    )
    return derive_columns(
        regions, is_open="IF(is_lighter, label != largest, is_open)"
    ).select(*_MEMBER_COLUMNS, "home", "cells")


def _cut(members: DataFrame, max_weight: int) -> tuple[DataFrame, DataFrame]:
    """Split oversized regions if that more than halves their candidate pairs. Return the cells and unsplit regions."""
    cell_members = members.selectExpr(
        "*", "explode(filter(cells, cell -> NOT is_open OR cell <= home)) AS cell"
    )
    cell_stats = cell_members.groupBy("region", "cell").agg(
        *named_columns(
            weight="double(sum(size))",
            at_home="sum(IF(cell = home, size, 0))",
            open="double(sum(IF(cell = home AND is_open, size, 0)))",
        )
    )
    split_condition = f"sum(open) > {max_weight} AND 2 * sum(open * weight) < sum(open) * sum(at_home)"
    regions_to_split = stage(
        cell_stats.groupBy("region")
        .agg(*named_columns(pays=split_condition))
        .filter("pays"),
        "regions-to-cut",
    )
    split_members = cell_members.join(regions_to_split, "region", "left_semi")
    split_members = derive_columns(
        split_members,
        region="xxhash64(region, cell)",
        is_open="is_open AND cell = home",
    )
    return split_members, members.join(regions_to_split, "region", "left_anti")


def _tiles(members: DataFrame, max_weight: int) -> DataFrame:
    """Partition regions into tiles of bounded weight. A small region is a single tile.

    In a larger region, open members are hashed into the first blocks and closed members into the rest. Every open
    block forms a tile with each other block. A region with many pairs gets several blocks even if it would fit in one.
    """

    def build_block_count_expr(weight_expr: str, count_expr: str) -> str:
        blocks_for_pairs = f"IF(n_pairs > {MAX_TASK_PAIRS}, least(({count_expr}) / {_CHUNK_SETS}, {_BLOCKS_FOR_PAIRS}), 0)"
        return f"ceil(greatest({weight_expr} / {max_weight}, {blocks_for_pairs}))"

    open_blocks = build_block_count_expr("open_weight", "n_open")
    closed_blocks = build_block_count_expr("closed_weight", "n_sets - n_open")
    block_expr = f"IF(is_open, pmod(xxhash64(set_no), {open_blocks}), {open_blocks} + pmod(xxhash64(set_no), {closed_blocks}))"
    assigned = derive_columns(
        members,
        block=block_expr,
        partners=f"IF(is_open, {open_blocks} + {closed_blocks}, {open_blocks})",
    )
    other_blocks = "IF(is_open AND partners = 1, array(block), array_remove(sequence(0, partners - 1), block))"
    return assigned.selectExpr("*", f"explode({other_blocks}) AS other").selectExpr(
        "xxhash64(region, least(block, other), greatest(block, other)) AS tile",
        "set_no",
        "is_open",
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, "tile"):
        (shingles, offsets), is_open = flatten_arrow_lists(
            rows["shingles"]
        ), np.asarray(rows["is_open"])
        labels = [
            start
            + join_region(
                ShingleSets(shingles, offsets[start : stop + 1], similarity),
                is_open[start:stop],
            )
            for start, stop in pairwise(find_run_offsets(rows["tile"].to_numpy()))
        ]
        yield pa.record_batch(
            {
                "node": rows["doc_id"],
                "neighbour": rows["doc_id"].take(np.concatenate(labels)),
            }
        )


def find_spanning_edges(
    regions: DataFrame, sets: DataFrame, similarity: Similarity, max_weight: int
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) with the same connected components as the matches within the regions.

    A dense cluster of near-duplicates merges into one component in the first round of pivots and needs no more work.
    An oversized region that pivots can neither connect nor split falls back to a tiled join. That is also exact, and a
    tile prunes most pairs without comparing them, but each set is replicated once per ``max_weight`` of its region.
    """
    members = _add_region_weights(
        derive_columns(regions.join(sets.drop("shingles"), "set_no"), is_open="true")
    )
    edges = []
    leaf_regions = []
    is_oversized = f"open_weight > {max_weight} OR n_pairs > {MAX_TASK_PAIRS}"
    while True:
        leaf_regions.append(members.filter(f"NOT ({is_oversized})"))
        if (oversized := members.filter(is_oversized)).count() == 0:
            break
        comparisons = _measured(oversized, sets, similarity, max_weight)
        edges.append(
            comparisons.selectExpr("doc_id AS node", "explode(linked) AS neighbour")
        )
        labels = component_labels(reduce(DataFrame.union, edges))
        cells, unsplit = _cut(
            _with_fewest_open(comparisons.filter("NOT is_pivot"), labels), max_weight
        )
        leaf_regions.append(_add_region_weights(unsplit))
        members = _add_region_weights(cells)
    tiles = _tiles(reduce(DataFrame.union, leaf_regions), max_weight).join(
        sets, "set_no"
    )
    tiles = tiles.repartition(
        get_shuffle_partitions(sets.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    edges.append(
        tiles.mapInArrow(
            partial(_join_tiles, similarity=similarity), "node bigint, neighbour bigint"
        )
    )
    return reduce(DataFrame.union, edges)
