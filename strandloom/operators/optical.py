"""Detect optical duplicates: copies that are adjacent on the flow cell and so come from imaging, not amplification."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.text import matches
from strandloom.operators.components import component_labels
from strandloom.operators.duplicates import pair_ends
from strandloom.operators.salting import join_salted, with_salt, with_group_aggregates
from strandloom.storage import stage

MAX_PIXEL_DISTANCE = 100

_CELL = ("field", "cell_x", "cell_y")


def _assign_grid_cells(records: DataFrame, max_distance: int) -> DataFrame:
    """Assign a grid cell to each pair that shares its ``field`` (duplicate set and flow cell tile) with another."""
    has_coordinates = matches("read_name", "(?:[^:]*:){5}[0-9]{1,9}:[0-9]{1,9}")
    pairs = pair_ends(records.filter(has_coordinates)).selectExpr(
        "read_name",
        "struct(lib, ends, substring_index(read_name, ':', 5) AS tile) AS field",
    )
    candidates = with_group_aggregates(
        stage(pairs, "pairs"), ["field"], "read_name", pairs="count(*)"
    ).filter("pairs > 1")
    points = derive_columns(
        candidates,
        x="int(split_part(read_name, ':', 6))",
        y="int(split_part(read_name, ':', 7))",
    )
    return with_salt(
        derive_columns(
            points,
            cell_x=f"x div {max_distance + 1}",
            cell_y=f"y div {max_distance + 1}",
        ),
        "read_name",
    )


def _aggregate_cells(points: DataFrame) -> DataFrame:
    """Return one row per cell, with its smallest read name as ``node`` and the y range per pixel column as ``outline``."""
    pixel_columns = points.groupBy(*_CELL, "x").agg(
        *named_columns(
            node="min(read_name)",
            low="min(y)",
            high="max(y)",
            salts="collect_set(salt)",
        )
    )
    return pixel_columns.groupBy(*_CELL).agg(
        *named_columns(
            node="min(node)",
            outline="collect_list(struct(x, low, high))",
            salts="array_distinct(flatten(collect_list(salts)))",
        )
    )


def _link_adjacent_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return the edges between adjacent cells whose outlines are within ``max_distance`` of each other."""
    neighbours = cells.selectExpr(
        "*", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (step_x, step_y)"
    ).selectExpr(
        "field",
        "cell_x + step_x AS cell_x",
        "cell_y + step_y AS cell_y",
        "node AS neighbour",
        "outline AS other",
    )
    is_within_distance = f"""exists(outline, ours -> exists(other, theirs ->
        greatest(abs(ours.x - theirs.x), ours.low - theirs.high, theirs.low - ours.high) <= {max_distance}))"""
    return (
        cells.join(neighbours, list(_CELL))
        .filter(is_within_distance)
        .select("node", "neighbour")
    )


def optical_clusters(
    records: DataFrame, max_distance: int = MAX_PIXEL_DISTANCE
) -> DataFrame:
    """Return ``read_name``, ``cluster_name`` and ``cluster_size`` for pairs with a duplicate within ``max_distance``.

    Cells are ``max_distance + 1`` pixels wide, so all points in a cell are connected without pairwise comparison, and
    each cell is compared only with adjacent cells. The cost stays linear however large a duplicate set is.
    """
    points = stage(_assign_grid_cells(records, max_distance), "spots")
    cells = _aggregate_cells(points)
    labels = component_labels(_link_adjacent_cells(cells, max_distance))
    labelled_cells = cells.join(labels, "node", "left").selectExpr(
        *_CELL, "salts", "coalesce(label, node) AS cluster_name"
    )
    members = join_salted(points, labelled_cells, _CELL).select(
        "read_name", "cluster_name"
    )
    return with_group_aggregates(
        members, ["cluster_name"], "read_name", cluster_size="count(*)"
    ).filter("cluster_size > 1")
