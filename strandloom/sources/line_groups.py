"""Read text with a fixed number of lines per record into one row per record.

Lines in a DataFrame can be in any partition, so grouping them requires a shuffle. Lines in a file are read in order,
so they are grouped within each split, and only the few lines of records that span a split boundary are shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.bounded import collect_metadata
from strandloom.functions import derive_columns, named_columns
from strandloom.sources import schemas
from strandloom.sources.lines import (
    FILE_NAME,
    number_in_splits,
    scan_splits,
    get_unsplittable_files,
)
from strandloom.storage import stage

_SPLIT_KEY = ["encoded_name", "split_start"]


class TextFiles(NamedTuple):
    """Plain or compressed text files that haven't been opened yet."""

    spark: SparkSession
    paths: Sequence[str]


# Text files, or a DataFrame with ``file_name``, ``line_no`` and ``line_text`` columns.
Text = TextFiles | DataFrame


def _by_shuffle(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    size = len(columns)
    agg_exprs = {
        column: f"max(line_text) FILTER (WHERE line_no % {size} = {i})"
        for i, column in enumerate(columns)
    }
    return lines.groupBy(
        "file_name", *named_columns(group_no=f"line_no div {size}")
    ).agg(*named_columns(**agg_exprs))


def _pivot_lines(lines: pa.RecordBatch, columns: Sequence[str]) -> pa.RecordBatch:
    """Pivot lines into one row per group and split. The batch must start at a group or split boundary."""
    scan_nos = lines["scan_no"].to_numpy()
    group_nos, column_indexes = np.divmod(
        scan_nos + lines["shift"].to_numpy(), len(columns)
    )
    is_row_start = (column_indexes == 0) | (scan_nos == 0)
    line_indexes = np.full((len(columns), is_row_start.sum()), -1)
    line_indexes[column_indexes, np.cumsum(is_row_start) - 1] = np.arange(len(lines))
    arrays = {
        column: lines["line_text"].take(pa.array(indexes, mask=indexes < 0))
        for column, indexes in zip(columns, line_indexes)
    }
    return pa.record_batch(
        {
            "encoded_name": lines["encoded_name"].filter(is_row_start),
            "group_no": group_nos[is_row_start],
            **arrays,
        }
    )


def _group_line_batches(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in number_in_splits(batches):
        lines = pa.concat_batches([*buffered, batch])
        split_line_count = batch["scan_no"][-1].as_py() + 1
        flush_count = len(lines) - min(
            (split_line_count + batch["shift"][-1].as_py()) % len(columns),
            split_line_count,
        )
        buffered = [lines[flush_count:]]
        yield _pivot_lines(lines[:flush_count], columns)
    for lines in buffered:
        yield _pivot_lines(lines, columns)


def _group_within_splits(text: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group lines within each split, keeping partial groups. ``shift`` is the number of lines before the split."""
    schema = ", ".join(
        [
            "encoded_name string, group_no bigint",
            *(f"{column} string" for column in columns),
        ]
    )
    groups = text.mapInArrow(partial(_group_line_batches, columns=columns), schema)
    return groups.selectExpr(f"{FILE_NAME} AS file_name", "group_no", *columns)


def _edges(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Yield each split's first ``size`` lines, plus its last ``size`` lines within each batch."""
    for batch in number_in_splits(batches):
        scan_nos = batch["scan_no"].to_numpy()
        is_interior = np.zeros(len(batch), bool)
        is_interior[:-size] = (scan_nos[:-size] >= size) & (
            scan_nos[size:] == scan_nos[:-size] + size
        )
        yield batch.filter(~is_interior)


def _group_across_splits(text: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group lines into records, including those that span split boundaries.

    A first pass stages the boundary lines, which give each split's line count and contain all partial groups.
    """
    size = len(columns)
    boundary_lines = stage(
        text.mapInArrow(
            partial(_edges, size=size), f"{text.schema.toDDL()}, scan_no bigint"
        ),
        "edges",
    )
    splits = boundary_lines.groupBy(*_SPLIT_KEY).agg(
        *named_columns(lines="max(scan_no) + 1")
    )
    splits = derive_columns(
        splits,
        shift="sum(lines) OVER (PARTITION BY encoded_name ORDER BY split_start) - lines",
    )
    # A broadcast join is required to preserve line order.
    splits = F.broadcast(
        text.sparkSession.createDataFrame(
            collect_metadata(splits, "splits"), splits.schema
        )
    )

    split_groups = _group_within_splits(
        text.join(splits, _SPLIT_KEY).drop("lines"), columns
    )
    complete_groups = split_groups.filter(
        f"{columns[0]} IS NOT NULL AND {columns[-1]} IS NOT NULL"
    )
    numbered_lines = derive_columns(
        boundary_lines.join(splits, _SPLIT_KEY),
        file_name=FILE_NAME,
        line_no="scan_no + shift",
    )
    partial_group_lines = numbered_lines.filter(
        f"scan_no - line_no % {size} NOT BETWEEN 0 AND lines - {size}"
    )
    return complete_groups.union(_by_shuffle(partial_group_lines, columns))


def read_line_groups(text: Text, columns: Sequence[str]) -> DataFrame:
    """Pivot consecutive lines into ``columns``, keyed by ``file_name`` and ``group_no``. Missing lines are null.

    Unsplittable compressed files are read once and staged so that downstream steps can process them in parallel.
    """
    if isinstance(text, DataFrame):
        return _by_shuffle(text, columns)
    spark, dfs = text.spark, []
    if unsplittable_paths := get_unsplittable_files(text.paths):
        dfs.append(
            stage(
                _group_within_splits(
                    derive_columns(scan_splits(spark, unsplittable_paths), shift="0L"),
                    columns,
                ),
                "groups",
            )
        )
    if splittable_paths := sorted(set(text.paths) - set(unsplittable_paths)):
        dfs.append(_group_across_splits(scan_splits(spark, splittable_paths), columns))
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else _by_shuffle(spark.createDataFrame([], schemas.LINES), columns)
    )
