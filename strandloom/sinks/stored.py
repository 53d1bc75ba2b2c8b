"""Write-once datasets that are reused across runs, described by a manifest and bucketed for joins."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom import storage
from strandloom.functions.text import literal

MANIFEST = "manifest.json"

# Spark names part files by the task's partition ID, and parses the bucket ID after the last underscore.
_TASK_FILE = r"^(part-([0-9]+)-.*)[.-](c[0-9]+\.)"
_BUCKET_FILE = r"\1_\2.\3"


def _get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    return {entry.name: entry.size for entry in storage.list_files(spark, folder)}


def write_manifest(
    spark: SparkSession,
    folder: str,
    kind: str,
    tables: Sequence[str] = (),
    **metadata: object,
) -> None:
    """Finalize a dataset by writing a manifest with its ``kind``, ``metadata`` and the files of its ``tables``."""
    file_sizes = {
        table: _get_file_sizes(spark, f"{folder}/{table}") for table in tables
    }
    storage.write_text(
        spark,
        f"{folder}/{MANIFEST}",
        json.dumps({"kind": kind, **metadata, "files": file_sizes}) + "\n",
    )


def read_manifest(spark: SparkSession, folder: str, kind: str) -> dict:
    """Read a dataset's manifest. Raise if it is missing, has the wrong kind, or doesn't match the stored files."""
    if not storage.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileNotFoundError(f"{folder} doesn't hold a finished {kind}")
    manifest = json.loads(storage.read_text(spark, f"{folder}/{MANIFEST}"))
    if manifest.get("kind") != kind:
        raise ValueError(f"{folder} doesn't hold a {kind}")
    for table, expected_sizes in manifest["files"].items():
        if _get_file_sizes(spark, f"{folder}/{table}") != expected_sizes:
            raise FileNotFoundError(
                f"the {kind} at {folder} is incomplete: the files of {table} have changed"
            )
    return manifest


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name, as bucketing needs a catalog table. It is external, so dropping it keeps the files."""
    table_name = f"strandloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write a new Parquet table with one sorted file per hash bucket of ``keys``.

    Each task writes one bucket. ``bucketBy`` would still sort by bucket ID first, which is several times slower.
    """
    spark = df.sparkSession
    df.repartitionById(
        num_buckets, F.pmod(F.hash(*keys), F.lit(num_buckets))
    ).sortWithinPartitions(*keys).write.parquet(path)
    renames = {
        name: re.sub(_TASK_FILE, _BUCKET_FILE, name)
        for name in storage.list_names(spark, path)
    }
    storage.move_entries(spark, path, path, renames)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read ``write_bucketed`` output. A join on ``keys`` shuffles only the other side, into one task per bucket."""
    with _temp_table_name(spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) SORTED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS"
        location = literal(storage.qualify_path(spark, path))
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {location}"
        )
        return spark.table(table_name)
