"""Distributed prefix sums over numbered rows, such as the lines of a file, without shuffling them to one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns, named_columns

STRETCH_ROWS = 1 << 16


def with_exclusive_prefix_sums(
    rows: DataFrame, row_number: str, within: Sequence[str] = (), **values: str
) -> DataFrame:
    """Add one column per keyword argument with the sum of its expression over rows with a lower ``row_number``.

    ``row_number`` must be unique in each ``within`` group. Sums are computed per chunk of consecutive row numbers, and
    only one total per chunk enters the group-wide window. ``rows`` is scanned twice.
    """
    keys = [*within, "stretch"]
    chunked = derive_columns(
        rows, stretch=f"({row_number}) div {STRETCH_ROWS}", **values
    )
    group_window = (
        f"OVER (PARTITION BY {', '.join(within)} ORDER BY stretch)"
        if within
        else "OVER (ORDER BY stretch)"
    )
    chunk_totals = chunked.groupBy(*keys).agg(
        *named_columns(**{name: f"sum({name})" for name in values})
    )
    offsets = chunk_totals.selectExpr(
        *keys,
        *(f"sum({name}) {group_window} - {name} AS {name}_shift" for name in values),
    )
    chunk_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {row_number})"
    prefix_sums = {
        name: f"{name}_shift + sum({name}) {chunk_window} - {name}" for name in values
    }
    return derive_columns(
        chunked.hint("merge").join(offsets, keys), **prefix_sums
    ).select(*dict.fromkeys([*rows.columns, *values]))
