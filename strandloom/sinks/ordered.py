"""Write globally sorted output and read it back with row numbers.

No window function ranks the rows: a row number is the row's index in its file plus the row counts of preceding files.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandloom import storage
from strandloom.bounded import broadcast_lookup_table
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.text import join_with_tabs
from strandloom.operators.sorting import sort_globally
from strandloom.sources.lines import read_numbered_lines

PART_FILE_EXPR = "_metadata.file_name"
# Spark part file names contain the task's partition ID and a per-task file counter.
_PART_NAME_PATTERN = r"part-([0-9]+)-.*[.-]c([0-9]+)\."


def part_sort_key(file_name_expr: str) -> str:
    """Return SQL for the (partition ID, file counter) key that orders the part files of a sorted output."""
    return ", ".join(
        f"int(regexp_extract({file_name_expr}, r'{_PART_NAME_PATTERN}', {group}))"
        for group in (1, 2)
    )


def read_ordered(
    spark: SparkSession, path: str, schema: StructType, by: str | None = None
) -> DataFrame:
    """Read sorted Parquet, adding the 1-based row number ``sort_no`` (per ``by`` partition) and file name ``part``."""
    df = derive_columns(
        storage.read_table(spark, schema, path),
        part=PART_FILE_EXPR,
        row_index="_metadata.row_index",
    )
    part_key = [by, "part"] if by else ["part"]
    window = f"{f'PARTITION BY {by}' if by else ''} ORDER BY {part_sort_key('part')}"
    row_counts = df.groupBy(*part_key).agg(*named_columns(size="count(*)"))
    offsets = broadcast_lookup_table(
        row_counts.selectExpr(
            *part_key, f"sum(size) OVER ({window}) - size AS rows_before"
        )
    )
    return derive_columns(
        df.join(offsets, part_key), sort_no="rows_before + row_index + 1"
    ).drop("rows_before", "row_index")


def write_numbered(df: DataFrame, path: str, sort_keys: Sequence[str]) -> DataFrame:
    """Write sorted Parquet and read it back with the row number ``sort_no``."""
    sort_globally(df, sort_keys).write.parquet(path)
    return read_ordered(df.sparkSession, path, df.schema)


def _as_lines(
    df: DataFrame, sort_keys: Sequence[str], by: str | None = None, **line_exprs: str
) -> DataFrame:
    """Evaluate ``line_exprs``, then sort. Projecting first means only the lines and sort keys are shuffled."""
    key_exprs = {f"key{index}": key for index, key in enumerate(sort_keys)}
    lines_df = df.select(
        *([by] if by else []), *named_columns(**key_exprs, **line_exprs)
    )
    return (
        sort_globally(lines_df, list(key_exprs), by).drop(*key_exprs)
        if key_exprs
        else lines_df
    )


def write_partitioned_lines(
    df: DataFrame, path: str, by: str, sort_keys: Sequence[str], line_expr: str
) -> None:
    """Write ``line_expr`` as sorted text partitioned by ``by``. Only values with rows get a directory."""
    _as_lines(df, sort_keys, by, line=line_expr).write.options(
        **storage.MANY_FILES_OPTIONS
    ).partitionBy(by).text(path)


def _part_file_name(part_number: int, suffix: str) -> str:
    return f"part-{part_number:08d}{suffix}"


def _rename_part_files(spark: SparkSession, path: str, suffix: str) -> None:
    parts = sorted(
        storage.list_names(spark, path),
        key=lambda name: [*map(int, re.match(_PART_NAME_PATTERN, name).groups())],
    )
    storage.move_entries(
        spark,
        path,
        path,
        {name: _part_file_name(n, suffix) for n, name in enumerate(parts, 1)},
    )


def write_lines(
    df: DataFrame,
    path: str,
    sort_keys: Sequence[str],
    line_expr: str,
    suffix: str,
    header: str | None = None,
) -> None:
    """Write text part files to ``path`` that form the full output when concatenated in name order.

    The header, if any, is part 0. Sorting is skipped if ``sort_keys`` is empty.
    """

    def write(output_dir: str) -> None:
        _as_lines(df, sort_keys, line=line_expr).write.text(output_dir)
        _rename_part_files(df.sparkSession, output_dir, suffix)
        if header is not None:
            storage.write_text(
                df.sparkSession, f"{output_dir}/{_part_file_name(0, suffix)}", header
            )

    storage.publish_once(df.sparkSession, path, write)


def write_parallel_lines(
    df: DataFrame, folder: str, sort_keys: Sequence[str], suffix: str, **line_exprs: str
) -> None:
    """Write one sorted text output per keyword in a single shuffle, so same-named part files hold the same rows."""
    stack_args = ", ".join(f"'{name}', {name}" for name in line_exprs)
    lines_df = (
        derive_columns(df, **line_exprs)
        .select(*sort_keys, *line_exprs)
        .repartitionByRange(*sort_keys)
        .selectExpr(
            *sort_keys, f"stack({len(line_exprs)}, {stack_args}) AS (goes_to, line)"
        )
        .sortWithinPartitions("goes_to", *sort_keys)
        .drop(*sort_keys)
    )
    output_paths = {name: f"{folder}/{name}" for name in line_exprs}
    storage.publish_parts(lines_df, "goes_to", output_paths, file_format="text")
    for output_path in output_paths.values():
        _rename_part_files(df.sparkSession, output_path, suffix)


def write_tab_separated(
    df: DataFrame,
    path: str,
    sort_keys: Sequence[str],
    suffix: str,
    titles: bool = False,
) -> None:
    """Write all columns as sorted, unquoted TSV, with nulls as empty fields."""
    line_expr = join_with_tabs(
        *(f"coalesce(string({column}), '')" for column in df.columns)
    )
    write_lines(
        df,
        path,
        sort_keys,
        line_expr,
        suffix,
        "\t".join(df.columns) + "\n" if titles else None,
    )


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_lines`` as ``sort_no`` and ``line_text``, skipping the header."""
    part_paths = [
        f"{path}/{name}"
        for name in storage.list_names(spark, path)
        if not name.startswith(_part_file_name(0, ""))
    ]
    return read_numbered_lines(
        spark, part_paths, separator="\n", as_one_text=True
    ).selectExpr("line_no + 1 AS sort_no", "line_text")
