"""Test the manifest and its inclusion proofs against an in-memory Merkle tree."""

from hashlib import sha256
from itertools import batched, groupby

import pytest

from strandloom.llm.merkle import (
    Manifest,
    TreeShape,
    diff_against_manifest,
    verify_documents,
    verify_proofs,
    write_manifest,
)
from strandloom.llm.queries import audit_copy
from strandloom.session import setting
from tests.llm.corpora import sort_rows, documents, edge_case_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def hash_texts(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row: tuple) -> str:
    return hash_texts(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_proof(
    nodes: list[str], index: int, fan_out: int
) -> tuple[str, list[tuple]]:
    """Return the Merkle root and the proof path for ``nodes[index]``: the child index and siblings at each level."""
    path = []
    while len(nodes) > 1:
        groups, (index, child_index) = list(batched(nodes, fan_out)), divmod(
            index, fan_out
        )
        path.append(
            (
                child_index,
                groups[index][:child_index] + groups[index][child_index + 1 :],
            )
        )
        nodes = [hash_texts(*group) for group in groups]
    return nodes[0], path


def root_from_proof(node_hash: str, path: list[tuple]) -> str:
    for child_index, siblings in path:
        node_hash = hash_texts(
            *siblings[:child_index], node_hash, *siblings[child_index:]
        )
    return node_hash


def brute_force(rows: list[tuple], replacements: dict, fan_out: int = 8) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_hash(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    leaves = [[leaf_hash(row) for row in group] for group in groups]
    subroots = [
        build_merkle_proof(group_leaves, 0, fan_out)[0] for group_leaves in leaves
    ]
    results = []
    for i, group in enumerate(groups):
        root, upper_path = build_merkle_proof(subroots, i, fan_out)
        for row in set(group):
            path = (
                build_merkle_proof(leaves[i], group.index(row), fan_out)[1] + upper_path
            )
            proof_hash = hash_texts(
                *(sibling for _, siblings in path for sibling in siblings)
            )
            computed_root = root_from_proof(leaf_hash(replacements.get(row, row)), path)
            results.append(
                (
                    row[0],
                    leaf_hash(row),
                    subroots[i],
                    root,
                    proof_hash,
                    computed_root,
                    computed_root == root,
                    group.count(row),
                )
            )
    return sort_rows(results)


def test_audit_of_modified_rows_matches_brute_force_across_tree_shapes(spark):
    sizes = {
        "en": 513,
        "de": 64,
        "fr": 65,
        None: 9,
        "": 8,
        "Z": 1,
        "é": 2,
        "｡": 7,
        "😀": 1,
        "zz": 3,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 7919 % 1000 - 5, "web", lang, i, f"Text {i}")
        for i, lang in enumerate(langs)
    ]
    replacements = {row: (*row[:4], row[4].lower()) for row in rows[::3]} | {
        rows[1]: (*rows[1][:2], "de", *rows[1][3:])
    }
    copy_df = documents(spark, [replacements.get(row, row) for row in rows], SCHEMA)
    # Spark's row limit for recursive CTEs must not apply.
    with (
        setting(spark, "spark.sql.cteRecursionRowLimit", 10),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        assert sort_rows(
            audit_copy(documents(spark, rows, SCHEMA), copy_df)
        ) == brute_force(rows, replacements)


def test_saved_manifest_yields_self_contained_proofs_for_edge_cases(spark, tmp_path):
    rows_with_length = [
        (doc_id, len(text or ""), text) for doc_id, text in edge_case_rows()
    ]
    rows = [
        (doc_id, [None, "", "-"][length % 3], "en", length or None, text)
        for doc_id, length, text in rows_with_length
    ]
    docs = documents(spark, rows, SCHEMA).selectExpr(
        "*", *(f"'x' AS {name}" for name in ("hash", "leaf", "label"))
    )
    write_manifest(docs, f"{tmp_path}/manifest", TreeShape(fan_out=3))
    manifest = Manifest.load(spark, f"{tmp_path}/manifest")
    actual = verify_documents(docs, manifest, with_proofs=True).collect()
    assert manifest.leaves == len(rows) and sort_rows(
        row[:-1] for row in actual
    ) == brute_force(rows, {}, fan_out=3)
    for row in actual:
        path = [
            (
                step.place,
                [bytes(sibling).hex() for sibling in batched(step.siblings, 32)],
            )
            for step in row.proof
        ]
        assert root_from_proof(row.leaf, path) == manifest.root
    with pytest.raises(FileExistsError):
        write_manifest(docs, f"{tmp_path}/manifest")


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> tuple[list[tuple], Manifest]:
    rows = [
        (doc_id, "web", [None, "en"][len(text or "") % 2], None, text)
        for doc_id, text in edge_case_rows()
    ]
    return rows, write_manifest(
        documents(spark, rows, SCHEMA), f"{tmp_path_factory.mktemp('odd')}/manifest"
    )


def test_proof_verification_needs_only_the_root(spark, odd_corpus):
    rows, manifest = odd_corpus
    proofs_df = verify_documents(
        documents(spark, rows, SCHEMA), manifest, with_proofs=True
    )
    proofs = {row.leaf: row.proof for row in proofs_df.collect()}
    genuine = [(*row, proofs[leaf_hash(row)], True) for row in rows]
    *first_row, proof, _ = genuine[0]
    # Deliberate forgeries: modified text, and proofs that are from another row, truncated, missing or malformed.
    invalid_proofs = [
        genuine[1][5],
        proof[:-1],
        [],
        None,
        [None],
        [(1, 2**31 - 1, b"x")],
        [(1, -3, b"x"), (2, None, None)],
    ]
    forged = [
        (*first_row[:4], "forged", proof, False),
        *((*first_row, invalid, False) for invalid in invalid_proofs),
    ]
    schema = f"{SCHEMA}, proof array<struct<step: int, place: int, siblings: binary>>, is_genuine boolean"
    docs = documents(spark, genuine + forged, schema).selectExpr(
        "*", "1 AS step", "2 AS folded", "3 AS verified"
    )
    actual = verify_proofs(docs, manifest.root)
    assert actual.columns == docs.columns
    assert sort_rows(actual.groupBy("is_genuine", "verified").count()) == [
        (False, False, 8),
        (True, True, len(rows)),
    ]
    assert (
        verify_proofs(docs, None).filter("verified").isEmpty()
        and verify_proofs(docs.limit(0), "").isEmpty()
    )


def test_diff_reports_removed_duplicated_and_changed_rows(spark, odd_corpus):
    rows, manifest = odd_corpus
    ids = [row[0] for row in rows]
    removed, duplicated, changed, *_ = (
        row for row in rows if row[0] is not None and ids.count(row[0]) == 1
    )
    existing_duplicate = next(row for row in rows if rows.count(row) > 1)
    null_id_row = rows[ids.index(None)]
    copy_rows = [
        row
        for row in rows
        if row not in (removed, changed, existing_duplicate, null_id_row)
    ]
    copy_rows += [
        duplicated,
        (*changed[:4], "another text"),
        existing_duplicate,
        (10**12, None, None, None, None),
    ]
    expected = [
        (row[0], 1, 0, "removed") for row in (removed, existing_duplicate, null_id_row)
    ]
    expected += [
        (duplicated[0], 0, 1, "added"),
        (10**12, 0, 1, "added"),
        (changed[0], 1, 1, "changed"),
    ]
    assert sort_rows(
        diff_against_manifest(documents(spark, copy_rows, SCHEMA), manifest)
    ) == sort_rows(expected)
    assert diff_against_manifest(
        documents(spark, rows, SCHEMA).selectExpr("*", "1 AS hash", "2 AS side"),
        manifest,
    ).isEmpty()
    assert diff_against_manifest(documents(spark, [], SCHEMA), manifest).count() == len(
        set(ids)
    )


def test_single_leaf_is_root_and_unknown_row_fails_verification(spark):
    row = (1, None, None, None, None)
    unknown_row = (2, "web", "en", 1, "a")
    actual = audit_copy(
        documents(spark, [row], SCHEMA), documents(spark, [row, unknown_row], SCHEMA)
    )
    root = hash_texts("1:1----")
    assert sort_rows(actual) == [
        (1, root, root, root, hash_texts(), root, True, 1),
        (2, None, None, root, None, None, False, 1),
    ]


def test_empty_corpus_has_no_root(spark, tmp_path):
    manifest = write_manifest(documents(spark, [], SCHEMA), f"{tmp_path}/manifest")
    assert (manifest.root, manifest.leaves) == (None, 0)
    assert verify_documents(documents(spark, [], SCHEMA), manifest).count() == 0
