"""Build a Merkle tree whose root hash covers every row of a corpus, and verify individual rows against it.

Each group of rows, such as a language, has its own subtree, and a top-level tree combines their subroots. The levels
are built bottom-up and stored in one node table with parent pointers. To verify rows, a recursive query follows these
pointers from all their leaves at once. Each step appends the sibling hashes to the leaf's inclusion proof and combines
them with the running hash; a row is verified if the final hash equals the root.

All hashes are SHA-256. A parent's hash is computed over its children's hashes, concatenated in lower-case hex.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom import storage
from strandloom.counters import counted
from strandloom.functions import derive_columns, named_columns
from strandloom.llm.tables import with_position
from strandloom.operators.salting import with_group_aggregates
from strandloom.session import setting

_MANIFEST_FILE = "manifest.json"
_HASH_BYTES = 32
# A node id stores its level in the low bits; levels above the subroots use the upper half of that range.
_LEVEL_BITS = 7
_FIRST_TOP_LEVEL = 1 << (_LEVEL_BITS - 1)
# Consecutive leaves per lane. Ancestors are replicated per lane to cap the leaves per join key and avoid skew.
_LANE_LEAVES = 64

_NODE_SCHEMA = """node bigint, parent bigint, place int, hash binary, children binary, is_subroot boolean,
    first_leaf bigint, last_leaf bigint, doc_id bigint"""
_LEAF_RANGE_AGGS = {"first_leaf": "min(first_leaf)", "last_leaf": "max(last_leaf)"}
_SUBTREE_COLUMNS = ("node", "hash", "children", "first_leaf", "last_leaf", "doc_id")

_CHILD_HASH_SLICE = f"climb.place * {_HASH_BYTES} + 1, {_HASH_BYTES}"
# Each step emits its siblings as a separate row. Accumulating them in one value would reshuffle them at every level.
_PROOF_PATH_SQL = f"""
    WITH RECURSIVE climb AS (
        SELECT claim, lane, parent, place, 0 AS step, claimed AS folded, 0 AS own_place, X'' AS siblings,
            IF(is_subroot, hash, NULL) AS subroot
        FROM {{claims}}
        UNION ALL
        SELECT claim, climb.lane, above.parent, above.place, step + 1,
            unhex(sha2(lower(hex(overlay(children, folded, {_CHILD_HASH_SLICE}))), 256)),
            climb.place, overlay(children, X'', {_CHILD_HASH_SLICE}),
            IF(above.is_subroot, above.hash, NULL)
        FROM climb JOIN {{ancestors}} AS above ON above.lane = climb.lane AND above.node = climb.parent)
    SELECT claim, step, own_place, siblings, subroot, IF(parent IS NULL, folded, NULL) AS top FROM climb"""


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: the ``fields`` to hash, the column to ``group`` by, and the maximum children per parent."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8

    def __post_init__(self):
        if self.fan_out < 2 or not self.fields:
            raise ValueError(
                "a tree needs a field to hash, and at least two nodes under a parent"
            )

    @property
    def leaf_hash(self) -> str:
        """SQL expression for a row's hash. Each field is encoded as ``<byte length>:<text>``, or ``-`` if null."""
        string_exprs = (f"string(`{field}`)" for field in self.fields)
        encoded_fields = ", ".join(
            f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
            for expr in string_exprs
        )
        return f"unhex(sha2(concat({encoded_fields}), 256))"


@dataclass(frozen=True)
class Manifest:
    """A saved Merkle tree: its ``nodes``, hex ``root`` hash (None for an empty corpus) and number of ``leaves``."""

    nodes: DataFrame
    shape: TreeShape
    root: str | None
    leaves: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a manifest saved by ``write_manifest``."""
        metadata = json.loads(storage.read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
        nodes = storage.read_table(spark, _NODE_SCHEMA, f"{folder}/nodes")
        return cls(
            nodes, TreeShape(**metadata["shape"]), metadata["root"], metadata["leaves"]
        )


def _to_hex(expr: str) -> str:
    return f"lower(hex({expr}))"


def _build_trees(
    nodes: DataFrame, level: int, fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Build trees bottom-up from nodes that each have a ``position`` among the ``width`` nodes of their ``tree``.

    Returns the nodes that were assigned a ``parent``, and the roots. Each aggregation group holds only one parent's
    children.
    """
    child_dfs, root_dfs = [], []
    while True:
        nodes, observation = counted(nodes, grows="coalesce(max(width) > 1, false)")
        nodes = storage.stage(nodes, "level")
        level = level + 1
        parent_expr = (
            f"shiftleft(tree + position div {fan_out}, {_LEVEL_BITS}) + {level}"
        )
        child_dfs.append(
            derive_columns(
                nodes.filter("width > 1"),
                parent=parent_expr,
                place=f"int(position % {fan_out})",
            )
        )
        root_dfs.append(nodes.filter("width = 1").select(*_SUBTREE_COLUMNS))
        if not observation.get["grows"]:
            return reduce(DataFrame.unionByName, child_dfs), reduce(
                DataFrame.union, root_dfs
            )
        keys = named_columns(
            node="parent",
            position=f"position div {fan_out}",
            width=f"(width + {fan_out - 1}) div {fan_out}",
        )
        child_hashes_expr = f"array_join(transform(sort_array(collect_list(struct(place, hash))), one -> {_to_hex('one.hash')}), '')"
        parents = (
            child_dfs[-1]
            .groupBy("tree", *keys)
            .agg(*named_columns(run=child_hashes_expr, **_LEAF_RANGE_AGGS))
        )
        nodes = derive_columns(
            parents,
            hash="unhex(sha2(run, 256))",
            children="unhex(run)",
            doc_id="bigint(NULL)",
        ).drop("run")


def _build_nodes(docs: DataFrame, shape: TreeShape) -> DataFrame:
    hashed = docs.select(
        *named_columns(
            label=f"`{shape.group}`", doc_id="bigint(doc_id)", hash=shape.leaf_hash
        )
    )
    ordered = with_position(storage.stage(hashed, "leaves"), "label", "doc_id", "hash")
    leaves = with_group_aggregates(
        ordered, ["label"], "position", tree="min(position)", width="count(*)"
    )
    leaves = derive_columns(
        leaves.drop("label"),
        node=f"shiftleft(position, {_LEVEL_BITS})",
        children="binary(NULL)",
        first_leaf="position",
        last_leaf="position",
        position="position - tree",
    )
    subtree_nodes, subroots = _build_trees(leaves, 0, shape.fan_out)
    ranked_subroots = derive_columns(
        with_position(subroots, "first_leaf"), tree="0L", width=f"{subroots.count()}L"
    )
    top_nodes, root = _build_trees(ranked_subroots, _FIRST_TOP_LEVEL, shape.fan_out)
    is_subroot = f"node % {1 << _LEVEL_BITS} < {_FIRST_TOP_LEVEL}"
    top_tree = derive_columns(
        top_nodes.unionByName(root, allowMissingColumns=True), is_subroot=is_subroot
    )
    return (
        derive_columns(subtree_nodes, is_subroot="false")
        .unionByName(top_tree)
        .drop("tree", "position", "width")
    )


def write_manifest(
    docs: DataFrame, folder: str, shape: TreeShape = TreeShape()
) -> Manifest:
    """Build the Merkle tree over all rows and write it atomically to ``folder``, which must not exist.

    Leaves are sorted by ``doc_id`` within a group, and groups in byte order, both with nulls first. Every ``fan_out``
    consecutive nodes, and any remainder, get a parent until one node is left. Texts of any length are read once and
    only their hashes are shuffled. Range partitioning spreads a large group over many tasks.

    Null and empty fields hash differently. Every row becomes a leaf, including duplicates; ties on id are broken by
    hash. Empty input produces a manifest without a root. Columns not listed in ``shape`` are neither read nor covered.
    """
    spark = docs.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"the folder {folder} exists already")

    def write(path: str) -> None:
        summary_aggs = {
            "root": f"max({_to_hex('hash')}) FILTER (WHERE parent IS NULL)",
            "leaves": "count_if(children IS NULL)",
        }
        with storage.staging_scope():
            nodes = storage.write_table(_build_nodes(docs, shape), f"{path}/nodes")
        metadata = {
            "shape": asdict(shape),
            **nodes.agg(*named_columns(**summary_aggs)).first().asDict(),
        }
        storage.write_text(
            spark, f"{path}/{_MANIFEST_FILE}", json.dumps(metadata, indent=2) + "\n"
        )

    storage.publish_once(spark, folder, write)
    return Manifest.load(spark, folder)


def _match_rows_to_leaves(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each distinct id and ``claimed`` hash, with its count in ``rows`` and the corresponding stored leaf."""
    input_hashes = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{manifest.shape.leaf_hash} AS claimed"
    )
    stored_leaves = manifest.nodes.filter("children IS NULL").selectExpr(
        "doc_id",
        "hash AS claimed",
        "struct(first_leaf, parent, place, hash, is_subroot) AS leaf",
    )
    grouped = input_hashes.unionByName(stored_leaves, allowMissingColumns=True).groupBy(
        "doc_id", "claimed"
    )
    matched = storage.stage(
        grouped.agg(*named_columns(equal="min(leaf)", rows="count_if(leaf IS NULL)")),
        "matched",
    )
    claims = with_group_aggregates(
        matched, ["doc_id"], "claimed", first="min(equal)"
    ).filter("rows > 0")
    resolved = derive_columns(claims, leaf="coalesce(equal, first)").select(
        "doc_id", "claimed", "rows", "leaf.*"
    )
    numbered = derive_columns(
        resolved,
        lane=f"first_leaf div {_LANE_LEAVES}",
        claim="monotonically_increasing_id()",
    )
    return storage.stage(numbered, "claims")


@storage.staged_result
def _verify_against_manifest(
    docs: DataFrame, manifest: Manifest, with_proofs: bool
) -> DataFrame:
    claims = _match_rows_to_leaves(docs, manifest)
    lane_expr = f"explode(sequence(first_leaf div {_LANE_LEAVES}, last_leaf div {_LANE_LEAVES}))"
    ancestors = storage.stage(
        derive_columns(manifest.nodes.filter("children IS NOT NULL"), lane=lane_expr),
        "ancestors",
    )
    steps = docs.sparkSession.sql(
        _PROOF_PATH_SQL, claims=claims.filter("hash IS NOT NULL"), ancestors=ancestors
    )
    proof_expr = "sort_array(collect_list(struct(step, own_place AS place, siblings)) FILTER (WHERE step > 0))"
    steps_by_claim = steps.repartition("claim").groupBy("claim")
    results = claims.join(
        steps_by_claim.agg(
            *named_columns(subroot="max(subroot)", proof=proof_expr, top="max(top)")
        ),
        "claim",
        "left",
    )
    root_literal = f"'{manifest.root}'" if manifest.root else "string(NULL)"
    return results.selectExpr(
        "doc_id",
        f"{_to_hex('hash')} AS leaf",
        f"{_to_hex('subroot')} AS subroot",
        f"{root_literal} AS root",
        f"sha2(array_join(transform(proof, one -> {_to_hex('one.siblings')}), ''), 256) AS proof_sha256",
        f"{_to_hex('top')} AS folded_root",
        f"coalesce({_to_hex('top')} = {root_literal}, false) AS verified",
        "rows",
        *(["proof"] if with_proofs else []),
    )


def verify_documents(
    docs: DataFrame, manifest: Manifest, with_proofs: bool = False
) -> DataFrame:
    """Verify rows against a manifest, each with its own proof, so that one modified row doesn't invalidate others.

    A row's hash is combined with the siblings on the path from the stored ``leaf`` for its ``doc_id``, through its
    ``subroot``, to compute ``folded_root``. The row is ``verified`` if that equals ``root``. ``proof_sha256`` is the
    hash of those siblings. ``with_proofs`` also returns them as ``proof``: for each ``step``, the node's index among
    its parent's children (``place``) and the sibling hashes, 32 bytes each.

    Duplicate rows are verified once and counted in ``rows``. If several leaves share a row's id, which may be null,
    the first with a matching hash is used, or the first overall if none matches. A row whose id has no leaf is not
    verified and has null hashes. Texts are hashed in full, empty input returns no rows, and no other column is read.
    """
    with setting(docs.sparkSession, "spark.sql.cteRecursionRowLimit", -1):
        return _verify_against_manifest(docs, manifest, with_proofs)


def verify_proofs(
    docs: DataFrame, root: str | None, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Add ``verified`` to rows that have a ``proof`` from ``verify_documents``, using only the ``root`` hash.

    Intended for consumers who receive part of the corpus without the manifest. Each row is hashed in full and checked
    with its own proof, so there is no shuffle, and null fields and duplicates need no special handling. A null or
    malformed proof fails verification. An existing ``verified`` column is replaced, all others are preserved, and
    empty input returns no rows.
    """
    child_hashes_expr = f"overlay(step.siblings, folded, try_multiply(step.place, {_HASH_BYTES}) + 1, 0)"
    computed_root_expr = f"aggregate(proof, {shape.leaf_hash}, (folded, step) -> unhex(sha2({_to_hex(child_hashes_expr)}, 256)))"
    return docs.withColumn(
        "verified",
        F.coalesce(F.expr(_to_hex(computed_root_expr)) == F.lit(root), F.lit(False)),
    )


def diff_against_manifest(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the ids for which a full copy of the corpus differs from the manifest.

    Unlike inclusion proofs, this detects missing and duplicated rows. Per id, ``missing`` counts leaves without a
    matching row and ``surplus`` counts rows without a matching leaf, including duplicates. ``change`` is "removed",
    "added", or "changed" if both occur. Null is treated as a regular id.

    Texts are hashed in full, and only hashes are shuffled. An exact copy returns no rows, and an empty one returns
    every id in the manifest. Columns that the manifest doesn't cover aren't read.
    """
    input_hashes = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{manifest.shape.leaf_hash} AS hash", "1 AS side"
    )
    stored_leaves = manifest.nodes.filter("children IS NULL").selectExpr(
        "doc_id", "hash", "-1 AS side"
    )
    mismatches = (
        input_hashes.union(stored_leaves)
        .groupBy("doc_id", "hash")
        .agg(*named_columns(net="sum(side)"))
        .filter("net != 0")
    )
    diff_counts = mismatches.groupBy("doc_id").agg(
        *named_columns(
            missing="sum(greatest(-net, 0))", surplus="sum(greatest(net, 0))"
        )
    )
    return derive_columns(
        diff_counts,
        change="CASE WHEN surplus = 0 THEN 'removed' WHEN missing = 0 THEN 'added' ELSE 'changed' END",
    )
