"""Tests for approximate nearest neighbour search on Hilbert curves, compared with brute force."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from strandloom.llm import neighbours
from strandloom.llm.hilbert import hilbert_keys
from strandloom.llm.neighbours import SearchConfig, nearest_neighbours
from strandloom.llm.queries import embedding_neighbours
from strandloom.session import setting
from tests.llm.corpora import documents

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(rows, vectors: np.ndarray, k: int) -> float:
    """Validate the neighbour scores and ranks for every 20th vector and return the mean recall@k."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        actual = sorted(
            (row.rank, row.vec_id, row.score)
            for row in rows
            if row.query_id == query_id
        )
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        actual_ids = {vec_id for _, vec_id, _ in actual}
        assert actual == [
            (rank, key, scores[key])
            for rank, key in enumerate(
                filter(actual_ids.__contains__, exact_ranking), 1
            )
        ]
        assert len(actual) == k
        recalls.append(len(actual_ids.intersection(exact_ranking[:k])) / k)
    return float(np.mean(recalls))


@pytest.mark.parametrize(("axes", "levels"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, levels):
    cells = np.array(list(product(range(1 << levels), repeat=axes)))
    keys = hilbert_keys(cells, levels)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1/embeddings.parquet").sort_by("vec_id")
    rows = embedding_neighbours(spark, str(data_dir / "sf0.1")).collect()
    assert recall(rows, np.stack(table["embedding"].to_numpy()), 20) >= 0.9


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=6000)] + 0.4 * rng.normal(
        size=(6000, 24)
    )
    vectors = (vectors * rng.uniform(0.7, 1.3, (6000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    rows = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, SearchConfig(curves=4, probe_queries=100)
    ).collect()
    assert recall(rows, vectors, 10) >= 0.9


@pytest.fixture
def reaches(monkeypatch) -> dict[int, int]:
    """Capture the window radius used for each band in the most recent search."""

    def spy_search_windows(index, curves, radius_by_band, *args):
        captured_radii.update(radius_by_band)
        return search_windows(index, curves, radius_by_band, *args)

    captured_radii = {}
    search_windows = neighbours._search_windows
    monkeypatch.setattr(neighbours, "_search_windows", spy_search_windows)
    return captured_radii


def test_finds_high_norm_outliers_and_keeps_other_windows_narrow(spark, reaches):
    def run_search() -> list:
        df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
        result_df = nearest_neighbours(
            df,
            df.filter("vec_id % 5 = 0"),
            10,
            SearchConfig(curves=6, curves_per_pass=6),
        )
        return result_df.filter("query_id % 20 = 0").collect()

    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(150, 32))[
        rng.integers(150, size=4000)
    ] + 0.2 * rng.normal(size=(4000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    assert recall(run_search(), vectors, 10) >= 0.9
    baseline_radius = reaches[0]
    vectors[[7, 8, 9, 11]] *= np.array([[10], [1000], [1.2], [1e-6]], np.float32)
    rows = run_search()
    assert recall(rows, vectors, 10) >= 0.9 and reaches[0] <= 2 * baseline_radius < 200
    expected_query_ids = {
        query_id
        for query_id in range(0, 4000, 20)
        if vectors[query_id] @ vectors[8] > 10
    }
    assert len(
        expected_query_ids & {row.query_id for row in rows if row.vec_id == 8}
    ) >= 0.9 * len(expected_query_ids)


def test_duplicate_queries_keep_windows_narrow_with_blocks_spanning_batches(
    spark, reaches
):
    angles = np.random.default_rng(2).uniform(0, 2 * np.pi, 3000)
    angles[::3] = angles[0]
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        rows = nearest_neighbours(df, df, 5, SearchConfig(curves=3)).collect()
    assert len(rows) == 5 * len(vectors) and recall(rows, vectors, 5) >= 0.9
    assert max(reaches.values()) < 100


def test_duplicate_rows_appear_once_in_top_k(spark):
    df = documents(
        spark, [(0, [1.0]), *[(1, [3.0])] * 9, (2, [2.0]), (3, [0.5])], SCHEMA
    )
    result_df = nearest_neighbours(
        df, df.filter("vec_id < 2"), 2, SearchConfig(curves=1)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 2.0),
        (1, 1, 2, 6.0),
        (1, 2, 0, 3.0),
    ]


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, [-1.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    df = documents(spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    result_df = nearest_neighbours(
        df, df.filter("vec_id = 1 OR vec_id >= 10"), 20, SearchConfig(curves=2)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    df = documents(spark, rows, SCHEMA)
    assert nearest_neighbours(df, df, 5, SearchConfig(curves=1)).collect() == []
