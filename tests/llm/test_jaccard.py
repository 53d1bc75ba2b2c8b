"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strandloom.llm.jaccard import regions
from strandloom.llm.jaccard.classes import (
    deduplicate_by_similarity,
    find_similarity_components,
)
from strandloom.llm.jaccard.regions import find_spanning_edges
from strandloom.llm.jaccard.screening import stage_shingle_sets
from strandloom.llm.jaccard.shingles import Similarity, shingle_sets
from strandloom.llm.jaccard.voronoi import NUM_PIVOTS, ShingleSets, join_region
from strandloom.llm.queries import near_copy_classes
from strandloom.operators.salting import MIN_SHARE_ROWS
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    edge_case_rows,
    prose,
    split_words,
)

STRICT_SIMILARITY = Similarity(3, Fraction(9, 10))


def connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force(rows, similarity: Similarity) -> list[tuple]:
    sets = []
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        sets.append(
            (
                doc_id,
                {tuple(words[start : start + similarity.words]) for start in starts},
            )
        )

    def are_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= similarity.at_least * (
            len(left) + len(right) - overlap
        )

    sets_with_id = [entry for entry in sets if entry[0] is not None]
    edges = [
        (left[0], right[0])
        for left, right in combinations(sets_with_id, 2)
        if are_similar(left[1], right[1])
    ]
    labels = connected_components([doc_id for doc_id, _ in sets_with_id], edges)
    return sort_rows(
        (doc_id, len(shingles), labels.get(doc_id)) for doc_id, shingles in sets
    )


def make_near_duplicates(seed: int) -> list[str]:
    """Generate near-duplicates around the threshold: star clusters, a long edit chain, prefixes and repetitive texts."""
    rng = Random(seed)
    texts = []
    for num_words in (40, 120, 300):
        template = prose(rng, num_words)
        texts += [
            replace_random_words(rng, template, rng.randrange(num_words // 20))
            for _ in range(30)
        ]
    chain = [prose(rng, 150)]
    for _ in range(80):
        chain.append(replace_random_words(rng, chain[-1], rng.choice([1, 2, 2, 2, 4])))
    texts += [
        *chain,
        *(" ".join(chain[0].split()[:length]) for length in range(1, 150, 7)),
    ]
    texts += [prose(rng, rng.randint(8, 40), vocabulary=2) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [STRICT_SIMILARITY, Similarity(), Similarity(1, Fraction(1, 2)), Similarity(2, 1)],
)
@pytest.mark.parametrize("seed", range(2))
def test_single_task_recursion_matches_brute_force(similarity, seed):
    texts = make_near_duplicates(seed)
    sets = ShingleSets(*shingle_sets(pa.array(texts), similarity.words), similarity)
    actual = zip(
        range(len(texts)),
        sets.sizes.tolist(),
        join_region(sets, np.ones(len(texts), bool)).tolist(),
    )
    assert sort_rows(actual) == brute_force(list(enumerate(texts)), similarity)


class DistanceCountingSets(ShingleSets):
    """ShingleSets subclass that counts pairwise distance computations."""

    pairs = 0

    def measure(self, members, pivots):
        self.pairs += len(members) * len(pivots)
        return super().measure(members, pivots)


def template_pages(
    seed: int, num_pages: int, num_words: int, edit_counts: list[int]
) -> list[str]:
    rng = Random(seed)
    template = prose(rng, num_words)
    return [
        replace_random_words(rng, template, rng.choice(edit_counts))
        for _ in range(num_pages)
    ]


@pytest.mark.parametrize("similarity", [STRICT_SIMILARITY, Similarity()])
def test_distance_computations_scale_linearly_for_template_pages(similarity):
    costs = []
    for num_pages in (1000, 2000):
        sets = DistanceCountingSets(
            *shingle_sets(
                pa.array(template_pages(1, num_pages, 300, [5])), similarity.words
            ),
            similarity,
        )
        join_region(sets, np.ones(num_pages, bool))
        costs.append(sets.pairs)
    assert costs[1] < 2.2 * costs[0] and costs[1] < 2 * NUM_PIVOTS * 2000


@pytest.mark.parametrize(
    "similarity",
    [
        STRICT_SIMILARITY,
        Similarity(),
        Similarity(1, Fraction(19, 20)),
        Similarity(2, 1),
    ],
)
@pytest.mark.parametrize("changes", [[2], [1, 2, 3], [0, 2, 2, 2, 3, 3, 4, 9]])
def test_centre_based_pruning_preserves_connectivity_of_active_nodes(
    similarity, changes
):
    texts = template_pages(2, 300, 110, changes)
    sets = ShingleSets(*shingle_sets(pa.array(texts), similarity.words), similarity)
    nodes = np.arange(len(texts))
    is_active, (_, is_similar) = nodes % 3 > 0, sets.measure(nodes, nodes)
    candidates = [
        (src, dst)
        for src, neighbours in sets.family(nodes).possible_links(is_active)
        for dst in neighbours
    ]
    labels = connected_components(
        nodes, [pair for pair in candidates if is_similar[pair]]
    )
    assert all(
        labels[src] == labels[dst] for src, dst in np.argwhere(is_similar & is_active)
    )
    actual = zip(
        nodes.tolist(),
        sets.sizes.tolist(),
        join_region(sets, np.ones(len(texts), bool)).tolist(),
    )
    assert sort_rows(actual) == brute_force(list(enumerate(texts)), similarity)


def test_small_region_of_many_near_duplicates_is_resolved_before_tiling(
    spark, monkeypatch
):
    def spy_on_tiles(members, max_weight):
        input_counts.append(members.count())
        return original_tiles(members, max_weight)

    input_counts, original_tiles = [], regions._tiles
    monkeypatch.setattr(regions, "_tiles", spy_on_tiles)
    components = find_similarity_components(
        documents(spark, list(enumerate(template_pages(3, 400, 200, [1])))),
        STRICT_SIMILARITY,
    )
    assert [row.component_id for row in components.collect()] == [
        0
    ] * 400 and input_counts == [0]


def test_cluster_that_pivots_cannot_connect_or_split_is_distributed_across_tiles(
    spark, monkeypatch
):
    def spy_on_tiles(members, max_weight):
        tiled_df = original_tiles(members, max_weight)
        tile_sizes.extend(
            count for _, count in tiled_df.groupBy("tile").count().collect()
        )
        return tiled_df

    tile_sizes, original_tiles = [], regions._tiles
    monkeypatch.setattr(regions, "_tiles", spy_on_tiles)
    rows = list(enumerate(template_pages(4, 700, 110, [2])))
    assert sort_rows(
        find_similarity_components(documents(spark, rows), STRICT_SIMILARITY)
    ) == brute_force(rows, STRICT_SIMILARITY)
    assert max(tile_sizes) < len(rows) / 2


def test_edit_chain_is_partitioned_into_cells_across_tasks(spark, monkeypatch):
    def spy_on_cut(members, max_weight):
        cells, unsplit = original_cut(members, max_weight)
        cell_counts.append(cells.select("region").distinct().count())
        return cells, unsplit

    cell_counts = []
    original_cut = regions._cut
    rng = Random(9)
    monkeypatch.setattr(regions, "_cut", spy_on_cut)
    chain = [prose(rng, 150)]
    for _ in range(150):
        chain.append(replace_random_words(rng, chain[-1], 2))
    rows = list(enumerate(chain))
    assert sort_rows(
        find_similarity_components(documents(spark, rows), STRICT_SIMILARITY, 10_000)
    ) == brute_force(rows, STRICT_SIMILARITY)
    assert max(cell_counts) > 1


def test_dense_cluster_needs_only_one_set_of_pivots():
    rng = Random(8)
    template = prose(rng, 300)
    sets = DistanceCountingSets(
        *shingle_sets(
            pa.array([replace_random_words(rng, template, 1) for _ in range(2000)]), 3
        ),
        STRICT_SIMILARITY,
    )
    assert not join_region(sets, np.ones(2000, bool)).any()
    assert sets.pairs == 2000 * NUM_PIVOTS


@pytest.mark.parametrize("similarity", [STRICT_SIMILARITY, Similarity()])
def test_components_match_brute_force(spark, similarity):
    duplicates = ["Ten Words of A text that is in many a copy"] * 100 + [
        "ten  words of a TEXT that is in many a copy\n"
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(
            [*make_near_duplicates(3), *duplicates, "É a", "é a", "é A", None], 1000
        ),
    ]
    assert sort_rows(
        find_similarity_components(documents(spark, rows), similarity)
    ) == brute_force(rows, similarity)


def test_distributed_recursion_matches_brute_force_without_prefiltering(spark):
    rows = list(enumerate(make_near_duplicates(4)))
    sets = stage_shingle_sets(
        documents(spark, rows).select("doc_id", "text"), STRICT_SIMILARITY
    )
    edges = find_spanning_edges(
        sets.selectExpr("0L AS region", "set_no"),
        sets,
        STRICT_SIMILARITY,
        max_weight=2500,
    ).collect()
    expected = {
        doc_id: label for doc_id, _, label in brute_force(rows, STRICT_SIMILARITY)
    }
    assert connected_components(range(len(rows)), edges) == expected


def test_deduplication_uses_inclusive_threshold_and_keeps_smallest_id(spark):
    words = [f"w{i}" for i in range(14)]
    docs = documents(
        spark,
        [
            (5, " ".join(words)),
            (9, " ".join(words[:12])),
            (2, " ".join(words[3:])),
            (7, None),
        ],
    )
    deduped_df = deduplicate_by_similarity(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [2, 5, 7]


def test_keeps_one_row_per_component_with_duplicate_rows_or_ids(spark):
    rng = Random(7)
    first, second, third = (prose(rng, 60) for _ in range(3))
    expected = [
        (1, first),
        (5, second),
        (7, third),
        (8, None),
        (8, None),
        (None, first),
    ]
    docs = documents(
        spark, [*expected, (5, first), (9, second), (7, third), (7, third), (9, second)]
    )
    deduped_df = deduplicate_by_similarity(docs)
    assert deduped_df.columns == docs.columns and sort_rows(
        deduped_df.select("doc_id", "text")
    ) == sort_rows(expected)


def test_shared_boilerplate_causes_no_missed_or_false_matches(spark):
    rng = Random(5)
    boilerplate = prose(rng, 60)
    rows = [
        (doc_id, f"{boilerplate} {prose(rng, rng.randint(1, 12))}")
        for doc_id in range(3 * MIN_SHARE_ROWS)
    ]
    assert sort_rows(
        find_similarity_components(documents(spark, rows), STRICT_SIMILARITY)
    ) == brute_force(rows, STRICT_SIMILARITY)


def test_empty_table(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


def test_sample_corpus_components_match_brute_force(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pydict()
    expected = brute_force(list(zip(docs["doc_id"], docs["text"])), STRICT_SIMILARITY)
    assert sort_rows(near_copy_classes(spark, str(data_dir / "sf0.001"))) == expected
