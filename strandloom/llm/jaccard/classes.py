"""Connected components of the document similarity graph, and deduplication to one document per component."""

from pyspark.sql import DataFrame

from strandloom.functions import named_columns
from strandloom.llm.jaccard.regions import find_spanning_edges
from strandloom.llm.jaccard.screening import (
    build_initial_regions,
    profiles,
    stage_shingle_sets,
    find_candidate_ids,
)
from strandloom.llm.jaccard.shingles import Similarity
from strandloom.llm.tables import CONTENT_HASH, nest_rows, filter_by_keys, unnest_rows
from strandloom.operators.components import component_labels
from strandloom.operators.salting import SEEN_SALTS, join_salted, with_salt
from strandloom.storage import stage, staged_result

MAX_TASK_SHINGLES = 2_000_000

_KEYS = {"doc_id": "bigint(doc_id)", "content": CONTENT_HASH}


@staged_result
def _classes(
    docs: DataFrame, similarity: Similarity, max_task_shingles: int
) -> DataFrame:
    texts = docs.select(*named_columns(**_KEYS), "text")
    salted_profiles = with_salt(
        stage(profiles(texts, similarity), "profiles"), "doc_id"
    )
    fingerprint_groups = salted_profiles.filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    ).groupBy("fingerprint")
    distinct_sets = stage(
        fingerprint_groups.agg(
            *named_columns(
                doc_id="min(doc_id)",
                probes="first(probes)",
                quorum="first(quorum)",
                salts=SEEN_SALTS,
            )
        ),
        "distinct-sets",
    )
    candidate_docs = filter_by_keys(
        texts.filter("doc_id IS NOT NULL"),
        find_candidate_ids(distinct_sets),
        ["doc_id"],
        "left_semi",
    )
    shingle_sets = stage_shingle_sets(candidate_docs, similarity)
    labels = component_labels(
        find_spanning_edges(
            build_initial_regions(shingle_sets, similarity),
            shingle_sets,
            similarity,
            max_task_shingles,
        )
    )
    components = (
        distinct_sets.withColumnRenamed("doc_id", "node")
        .join(labels, "node", "left")
        .selectExpr("fingerprint", "salts", "coalesce(label, node) AS label")
    )
    return join_salted(salted_profiles, components, ["fingerprint"], "left").selectExpr(
        *_KEYS,
        "n_shingles",
        "nvl2(doc_id, coalesce(label, doc_id), NULL) AS component_id",
    )


def find_similarity_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    max_task_shingles: int = MAX_TASK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Identical shingle sets are deduplicated before the join, so a group of duplicates costs the same as one document.
    A task holds at most about twice ``max_task_shingles``; this setting does not affect the result.

    The similarity threshold is inclusive. A text that is null or has no words matches nothing. A row with a null id
    also matches nothing, and its component is null. Rows that share an id each get the component of their own text,
    although the shared id may merge those components. A very long text is still one set, which a task holds in full.
    Other columns are not read, and empty input produces no rows.
    """
    return _classes(docs, similarity, max_task_shingles).drop("content")


def deduplicate_by_similarity(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Remove near-duplicates, keeping the rows with the smallest id in each component, with all their columns.

    Rows with a null id or no words are always kept. Rows that share an id are each evaluated by their own text.
    Among rows with the same id and text, only one is kept, chosen deterministically.
    """
    components = _classes(docs, similarity, MAX_TASK_SHINGLES)
    nested_rows = nest_rows(docs, **_KEYS)
    keys = list(_KEYS)
    key_groups = components.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
        *keys
    )
    key_stats = key_groups.agg(
        *named_columns(leads="min(component_id) = doc_id", copies="count(*)")
    )
    duplicate_keys = stage(key_stats.filter("NOT leads OR copies > 1"), "surplus")
    deduplicated = filter_by_keys(nested_rows, duplicate_keys, keys, "left_anti")
    if not (repeated_representatives := duplicate_keys.filter("leads")).isEmpty():
        duplicate_groups = filter_by_keys(
            nested_rows, repeated_representatives, keys, "left_semi"
        ).groupBy(*keys)
        deduplicated = deduplicated.unionByName(
            duplicate_groups.agg(
                *named_columns(row="min_by(row, xxhash64(to_json(row)))")
            )
        )
    return unnest_rows(deduplicated)
