"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from strandloom.functions import named_columns
from strandloom.operators.salting import with_group_aggregates
from strandloom.storage import stage, staged_result


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node as ``label``, omitting the minimum nodes themselves.

    ``edges`` has ``node`` and ``neighbour`` columns of any orderable type. The iteration count grows with the logarithm
    of a component's size rather than with its diameter, and no single task has to hold all of a node's edges.
    """
    directed_edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS label"
    )
    links = stage(directed_edges.filter("node > label").distinct(), "links")
    while not _is_star_forest(links):
        links = _contracted(links)
    return links


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, label, label, node) AS (node, label)")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(*named_columns(degree="count(*)", smallest="min(label)"))
    )
    return nodes.filter("degree > 1 AND smallest < node").count() == 0


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return with_group_aggregates(
        links, ["node"], "label", smallest="min(least(node, label))"
    )


@staged_result
def _contracted(links: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star links each node's larger neighbours to the minimum of its neighbourhood. Small-star does the same for
    its smaller neighbours and the node itself.
    """
    large_star = (
        _with_min_neighbour(_symmetrize_edges(links))
        .filter("label > node")
        .selectExpr("label AS node", "smallest AS label")
    )
    stars = _with_min_neighbour(stage(large_star.distinct(), "large-star"))
    return stars.selectExpr(
        "IF(label = smallest, node, label) AS node", "smallest AS label"
    ).distinct()
