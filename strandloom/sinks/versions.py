"""Versioned tables. Each write adds a new snapshot, so readers of earlier versions are unaffected."""

import json

from pyspark.sql import DataFrame, SparkSession

from strandloom import storage
from strandloom.counters import counted
from strandloom.sinks.output import REPORT, log

_VERSION_PREFIX = "version-"


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in storage.list_names(spark, path)
        if name.startswith(_VERSION_PREFIX)
    ]


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the table's next version without creating it."""
    latest_version = max(
        (
            int(name.removeprefix(_VERSION_PREFIX))
            for name in _list_versions(spark, path)
        ),
        default=0,
    )
    return f"{path}/{_VERSION_PREFIX}{latest_version + 1:06d}"


def save_version(
    df: DataFrame, path: str, **counter_exprs: str
) -> tuple[DataFrame, dict]:
    """Save ``df`` as a new version with a report of the ``counter_exprs`` aggregates; return the table and counters."""
    spark = df.sparkSession
    version_path = next_version_path(spark, path)
    observed_df, observation = counted(df, **counter_exprs)

    def write(output_dir: str) -> None:
        observed_df.write.parquet(output_dir)
        storage.write_text(
            spark, f"{output_dir}/_{REPORT}", json.dumps(observation.get) + "\n"
        )

    storage.publish_once(spark, version_path, write)
    log.info("%s: %s", version_path, observation.get)
    return spark.read.schema(df.schema).parquet(version_path), observation.get


def load_latest(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table."""
    versions = _list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table has been saved at {path}")
    return spark.read.parquet(f"{path}/{versions[-1]}")
