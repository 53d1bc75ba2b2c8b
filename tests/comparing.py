"""Helpers for comparing a job's output with its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom import catalog


def expected(folder: str | Path, name: str, **substitutions: str) -> pa.Table:
    """Run the named ``.sql`` file in DuckDB against the tables in ``folder`` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(
            catalog.build_result_sql(name, **substitutions)
        ).to_arrow_table()


def _normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = (
        field for field in table.schema if not pa.types.is_nested(field.type)
    )
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(
            *(
                _normalize_timestamps(column).to_pylist()
                for column in sorted_table.columns
            )
        )
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def assert_tables_equal(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, reference = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, reference)
    )
    schemas = [
        [(name, _normalize_timestamps(table[name]).type) for name in table.column_names]
        for table in (actual, reference)
    ]
    assert schemas[0] == schemas[1], schemas
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(reference)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == reference.num_rows
    ), f"got {actual.num_rows} rows, expected {reference.num_rows}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return [
        tuple(row)
        for row in df.select(*columns or df.columns)
        .orderBy(*columns or df.columns)
        .collect()
    ]
