"""Approximate maximum inner product search (MIPS) using several shifted Hilbert curves.

Vectors are bucketed into bands of similar norm, within which the inner product depends mostly on direction. Each curve
sorts each band by direction. A query is compared with the vectors in a window around its position on each curve, and
the top matches of all windows are merged. The required window size depends on the data: clustered vectors need a few
blocks, unstructured vectors a large fraction of the table. It is therefore calibrated per band against brute force.

A band with fewer vectors than there are queries is replicated into lanes, and the queries are split between them. This
keeps interleaved queries from spreading the band's vectors apart in the sort order, and from skewing a single block.

Identical queries are deduplicated and searched once, under their index entry id. That search excludes no id and keeps
one extra match, so that each original query can drop its self-match afterwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.flat import (
    iter_batch_slices,
    find_run_offsets,
    flatten_arrow_lists,
)
from strandloom.llm.hilbert import Curve
from strandloom.llm.tables import bounded_sample, with_position
from strandloom.operators.salting import SEEN_SALTS, join_salted, with_salt
from strandloom.session import get_shuffle_partitions
from strandloom.storage import stage, staged_result

_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_BATCH_SCORES = 1 << 20
_BLOCK_ROWS = range(256, 8193)
# Norms have a finite range, so this bounds the number of bands: about two thousand for single precision.
_MIN_BAND_RATIO = 1.1
_BLOCK_KEYS = ["curve", "band", "lane", "block"]
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, value -> value != 0)
    AND forall(embedding, value -> abs(value) < double('inf'))"""


@dataclass(frozen=True)
class SearchConfig:
    """Index parameters and the target recall used to size the search windows.

    The curves are scaled using at most ``sample_vectors`` vectors. Windows are calibrated with at most
    ``probe_queries`` queries, each scored against all vectors. Vectors are shuffled for ``curves_per_pass`` curves at
    a time. Norms within a band differ by at most a factor of ``band_ratio``.
    """

    curves: int = 12
    recall: float = 0.95
    sample_vectors: int = 2048
    probe_queries: int = 256
    curves_per_pass: int = 3
    seed: int = 0
    band_ratio: float = 1.5

    def __post_init__(self):
        if self.band_ratio < _MIN_BAND_RATIO:
            raise ValueError(f"a band must span a factor of at least {_MIN_BAND_RATIO}")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one zero-padded row per vector."""
    values, offsets = flatten_arrow_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def _to_unit_vectors(rows: pa.RecordBatch | pa.Table, dimensions: int) -> np.ndarray:
    vectors = _to_matrix(rows["embedding"], dimensions)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _find_top_k_matches(
    queries: pa.RecordBatch | pa.Table,
    candidates: pa.RecordBatch,
    dimensions: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates for each query, keyed by its ``entry``.

    Rounding in a matrix product varies by position, so it is only used to build a shortlist. Final scores are
    summed in component order, so that identical vectors tie exactly.
    """
    if len(candidates) == 0:
        return
    vec_ids = np.asarray(candidates["vec_id"])
    vectors = _to_matrix(candidates["embedding"], dimensions)
    effective_k = min(k, len(vectors))
    tolerance = (
        4 * dimensions * np.finfo(float).eps * np.linalg.norm(vectors, axis=1).max()
    )
    for query_slice in iter_batch_slices(
        np.full(len(queries), len(vectors)), _MAX_BATCH_SCORES
    ):
        query_ids = np.asarray(queries["entry"][query_slice])
        query_vectors = _to_matrix(queries["embedding"][query_slice], dimensions)
        approx_scores = query_vectors @ vectors.T
        thresholds = np.partition(approx_scores, -effective_k, axis=1)[
            :, -effective_k
        ] - tolerance * np.linalg.norm(query_vectors, axis=1)
        rows, columns = np.nonzero(approx_scores >= thresholds[:, None])
        scores = np.zeros(len(rows))
        for query_component, candidate_component in zip(query_vectors.T, vectors.T):
            scores += query_component[rows] * candidate_component[columns]
        order = np.lexsort([vec_ids[columns], -scores, rows])
        offsets = find_run_offsets(rows)
        top_k = order[
            np.arange(len(rows)) - np.repeat(offsets[:-1], np.diff(offsets)) < k
        ]
        yield pa.record_batch(
            [query_ids[rows[top_k]], vec_ids[columns[top_k]], scores[top_k]],
            schema=_MATCH_ARROW_SCHEMA,
        )


def _merge_and_rerank(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate query-vector pairs by highest score and return the top ``k`` matches per query."""
    pairs = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.filter(_IS_VALID_VECTOR).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )


def _build_entries(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Union the candidates with the deduplicated salted queries, whose occurrences are counted in ``copies``.

    Among identical vectors, only the ``k`` smallest ids can be in any query's top ``k``. Spark also applies that
    limit before the shuffle, so a frequent vector doesn't cause skew.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = (
        vectors.distinct()
        .withColumn("copy", duplicate_rank)
        .filter(f"copy <= {k}")
        .drop("copy")
    )
    distinct_queries = queries.groupBy("embedding").agg(
        *named_columns(
            vec_id="min(vec_id)",
            copies="count(*)",
            draw="min(xxhash64(vec_id))",
            salts=SEEN_SALTS,
        )
    )
    entries = derive_columns(candidates, is_query="false").unionByName(
        derive_columns(distinct_queries, is_query="true"), allowMissingColumns=True
    )
    return entries.withColumn("entry", F.monotonically_increasing_id())


def _band_map_sql(values: dict[int, int]) -> str:
    return f"map({', '.join(f'{band}, {value}L' for band, value in values.items())})"


def _assign_lanes(entries: DataFrame, lane_counts: dict[int, int]) -> DataFrame:
    """Replicate each candidate to every ``lane`` of its band, and each query to one lane of every ``band``."""
    banded = derive_columns(
        entries,
        band=f"explode(IF(is_query, map_keys({_band_map_sql(lane_counts)}), array(band)))",
    )
    lane_count_expr = f"{_band_map_sql(lane_counts)}[band]"
    return derive_columns(
        banded,
        lane=f"explode(IF(is_query, array(pmod(draw, {lane_count_expr})), sequence(0, {lane_count_expr} - 1)))",
    )


@staged_result
def _index(
    entries: DataFrame,
    band_sizes: dict[int, int],
    n_asked: int,
    dimensions: int,
    search: SearchConfig,
) -> DataFrame:
    """Assign entries to lanes and add ``places``, their positions in each curve's sort order.

    ``n_asked`` is the number of entries that are queries.
    """
    sampled_entries = bounded_sample(
        entries,
        "vec_id, is_query",
        search.sample_vectors,
        sum(band_sizes.values()) + n_asked,
    )
    sample = _to_unit_vectors(sampled_entries.toArrow(), dimensions)
    rng = np.random.default_rng(search.seed)
    curves = [Curve.draw(sample, rng) for _ in range(search.curves)]

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_unit_vectors(batch, dimensions)
            metadata = batch.select(["entry", "vec_id", "is_query", "band", "draw"])
            for curve_id, curve in enumerate(curves):
                keys = metadata.append_column("curve", pa.repeat(curve_id, len(batch)))
                yield keys.append_column("key", pa.array(curve.keys(points)))

    lane_counts = {
        band: -(-n_asked // max(size, _BLOCK_ROWS[0]))
        for band, size in band_sizes.items()
    }
    rows_per_curve = sum(
        lane_counts[band] * size + n_asked for band, size in band_sizes.items()
    )
    schema = "entry bigint, vec_id bigint, is_query boolean, band int, draw bigint, curve bigint, key bigint"
    keys = _assign_lanes(
        entries.mapInArrow(compute_curve_keys, schema), lane_counts
    ).drop("draw")
    ordered = with_position(
        stage(keys, "keys"), "curve", "band", "lane", "key", "vec_id", "is_query"
    )
    positions_expr = f"transform(sort_array(collect_list(position)), position -> position % {rows_per_curve})"
    entry_positions = ordered.groupBy("entry", "band", "lane").agg(
        *named_columns(places=positions_expr)
    )
    return entries.drop("salts", "band").join(entry_positions, "entry")


def _estimate_window_radii(
    entries: DataFrame,
    index: DataFrame,
    n_queries: int,
    dimensions: int,
    k: int,
    search: SearchConfig,
) -> dict[int, int]:
    """Estimate the window radius each band needs to reach the target recall on the probe queries.

    A true neighbour counts as found if it is within the radius on any curve. Each probe is weighted by an equal share
    of all queries, or by its own ``copies`` if that is larger. Bands with no true neighbours are omitted; queries are
    still compared with their own block in those bands.
    """
    probes = (
        entries.filter("is_query").orderBy("draw").limit(search.probe_queries).toArrow()
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_matches(probes, batch, dimensions, k)

    candidates = entries.filter("NOT is_query").select("vec_id", "embedding")
    ground_truth = _merge_and_rerank(
        candidates.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
    )
    query_positions = index.filter("is_query").selectExpr(
        "entry AS query_id", "band", "lane", "places AS own", "copies"
    )
    true_neighbours = F.broadcast(
        query_positions.join(F.broadcast(ground_truth), "query_id")
    )
    join_keys = ["vec_id", "band", "lane"]
    pairs = (
        index.filter("NOT is_query")
        .select(*join_keys, "places")
        .join(true_neighbours, join_keys)
    )
    distance_expr = (
        "array_min(zip_with(own, places, (ours, theirs) -> abs(ours - theirs)))"
    )
    weight_expr = f"greatest(copies, {n_queries // search.probe_queries})"
    return dict(
        pairs.groupBy("band")
        .agg(
            F.expr(f"ceil(percentile({distance_expr}, {search.recall}, {weight_expr}))")
        )
        .collect()
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Search rows sorted by block, candidates first. Only a block's candidates are buffered; queries are streamed."""
    current_block, candidate_batches = None, []
    for batch in batches:
        *keys, is_query = (
            np.asarray(batch[name]) for name in (*_BLOCK_KEYS, "is_query")
        )
        for start, stop in pairwise(find_run_offsets(*keys, is_query)):
            if (block := [key[start] for key in keys]) != current_block:
                current_block, candidate_batches = block, []
            if not is_query[start]:
                candidate_batches.append(batch[start:stop])
            elif candidate_batches:
                yield from _find_top_k_matches(
                    batch[start:stop],
                    pa.concat_batches(candidate_batches),
                    dimensions,
                    k,
                )


def _search_windows(
    index: DataFrame,
    curves: tuple[int, ...],
    reaches: dict[int, int],
    dimensions: int,
    k: int,
) -> DataFrame:
    """Split the given curves into blocks and search the blocks that overlap each query's windows."""
    with_radius = derive_columns(
        index, reach=f"coalesce({_band_map_sql(reaches)}[band], 0)"
    )
    block_size_expr = (
        f"least(greatest(reach div 2, {_BLOCK_ROWS[0]}), {_BLOCK_ROWS[-1]})"
    )
    curve_positions = with_radius.selectExpr(
        "*",
        f"posexplode(slice(places, {curves[0] + 1}, {len(curves)})) AS (curve, place)",
    )
    window_blocks_expr = f"sequence(greatest(place - reach, 0) div {block_size_expr}, (place + reach) div {block_size_expr})"
    block_expr = f"explode(IF(is_query, {window_blocks_expr}, array(place div {block_size_expr}))) AS block"
    blocks = curve_positions.selectExpr(
        "entry", "vec_id", "embedding", "is_query", "curve", "band", "lane", block_expr
    )
    ordered = blocks.repartition(
        get_shuffle_partitions(index.sparkSession), *_BLOCK_KEYS
    ).sortWithinPartitions(*_BLOCK_KEYS, "is_query")
    return stage(
        ordered.mapInArrow(
            partial(_search_blocks, dimensions=dimensions, k=k), _MATCH_SCHEMA
        ),
        "matches",
    )


def _expand_to_duplicate_queries(
    matches: DataFrame, entries: DataFrame, queries: DataFrame
) -> DataFrame:
    """Join each distinct query's matches back to all salted queries with that embedding, excluding self-matches."""
    match_lists = matches.groupBy(*named_columns(entry="query_id")).agg(
        *named_columns(found="collect_list(struct(vec_id, score))")
    )
    matches_by_embedding = (
        entries.filter("is_query")
        .join(match_lists, "entry")
        .select("embedding", "salts", "found")
    )
    joined = join_salted(
        queries.withColumnRenamed("vec_id", "query_id"),
        matches_by_embedding,
        ["embedding"],
    )
    return joined.selectExpr("query_id", "inline(found)").filter("vec_id != query_id")


@staged_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the inner product of the original vectors in double
    precision; ties go to the smaller id, and a query never matches its own id. Rows with a null id, and vectors that
    are null, zero or contain a null or non-finite component, are ignored. Shorter vectors are zero-padded.
    Duplicate ids count once, with their best score. Other columns aren't read, and the result is empty if there are
    no valid vectors or no valid queries.
    """
    queries = with_salt(_filter_valid_vectors(queries), "vec_id")
    k_with_self = k + 1
    norm_expr = "sqrt(aggregate(embedding, 0D, (total, value) -> total + double(value) * value))"
    band_expr = f"IF(is_query, NULL, coalesce(try_cast(rint(ln({norm_expr}) / {log(search.band_ratio)}D) AS int), 0))"
    entries = stage(
        derive_columns(
            _build_entries(_filter_valid_vectors(vectors), queries, k_with_self),
            band=band_expr,
        ),
        "entries",
    )
    band_aggs = named_columns(
        entries="count(*)", copies="sum(copies)", dimensions="max(size(embedding))"
    )
    band_stats = {
        row.band: row for row in entries.groupBy("band").agg(*band_aggs).collect()
    }
    dimensions = max((row.dimensions for row in band_stats.values()), default=0)
    query_stats = band_stats.pop(None, None)
    if not (query_stats and band_stats):
        return _merge_and_rerank(
            vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k
        )
    index = _index(
        entries,
        {band: row.entries for band, row in band_stats.items()},
        query_stats.entries,
        dimensions,
        search,
    )
    radii = _estimate_window_radii(
        entries, index, query_stats.copies, dimensions, k_with_self, search
    )
    passes = batched(range(search.curves), search.curves_per_pass)
    matches = (
        _search_windows(index, curves, radii, dimensions, k_with_self)
        for curves in passes
    )
    return _merge_and_rerank(
        _expand_to_duplicate_queries(
            _merge_and_rerank(reduce(DataFrame.union, matches), k_with_self),
            entries,
            queries,
        ),
        k,
    )
