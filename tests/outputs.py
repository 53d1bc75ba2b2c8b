"""Helpers for inspecting job output without Spark."""

import json
from pathlib import Path

import pyarrow.parquet as pq


def list_data_files(folder: Path) -> list[Path]:
    """List a directory's data files sorted by name, skipping hidden and metadata files."""
    return sorted(
        path for path in folder.iterdir() if path.is_file() and path.name[0] not in "._"
    )


def text_lines(folder: Path) -> list[str]:
    """Concatenate the text part files in a directory and return their lines."""
    return "".join(path.read_text() for path in list_data_files(folder)).split("\n")[
        :-1
    ]


def read_table_rows(folder: Path) -> list[dict]:
    """Read the rows of a Parquet directory in file order."""
    return [
        row
        for path in list_data_files(folder)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def region_folders(folder: Path) -> dict[int, Path]:
    """Map each region ID to its partition directory."""
    return {
        int(path.name.partition("=")[2]): path for path in folder.glob("region_id=*")
    }


def report(folder: Path) -> dict:
    """Read the job's counters from ``report.json``."""
    return json.loads((folder / "report.json").read_text())


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file in a directory tree to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
