"""Row-level Spark SQL expression strings for use with ``selectExpr``, ``where`` and ``F.expr``.

Upper-case constants assume the alignment record columns (``flag``, ``contig``, ``pos``, ``cigar``,
``seq``, ``qual``). Functions take their input expressions as arguments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, aliased by keyword: ``agg(*named_columns(records="count(*)"))``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def derive_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, evaluating every expression against the original input columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def derive_columns_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    A single-row generator blocks this predicate pushdown, so each expression is evaluated once per row.
    """
    temp_columns = {f"_{name}": expression for name, expression in expressions.items()}
    fields = ", ".join(f"_{name} AS {name}" for name in expressions)
    return (
        derive_columns(rows, **temp_columns)
        .selectExpr("*", f"inline(array(struct({fields})))")
        .drop(*temp_columns)
    )
