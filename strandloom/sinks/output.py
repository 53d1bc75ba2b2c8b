"""Manage a job's output directory."""

import json
import logging
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from strandloom import storage
from strandloom.counters import counted

log = logging.getLogger("strandloom")

QUARANTINE = "quarantine"
REPORT = "report.json"
HEADER = "header.sam"
SETTINGS = "settings.json"


@dataclass(frozen=True)
class Output:
    """A job's output: datasets in subdirectories, rejected rows in ``quarantine`` and counters in ``report.json``."""

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, path: str | None) -> Self:
        """Open a new or existing directory. Without a path, use scratch space that lasts until the application ends."""
        return cls(
            spark,
            str(path).rstrip("/") if path else storage.scratch_path(spark, "output"),
        )

    @classmethod
    def create(cls, spark: SparkSession, path: str | None) -> Self:
        """Open a new directory, raising if it already exists so that earlier results can't be overwritten."""
        if path and storage.exists(spark, str(path)):
            raise FileExistsError(f"the output folder {path} exists already")
        return cls.open(spark, path)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write a Parquet table and read it back."""
        return storage.write_table(df, self / name)

    def set_aside(self, df: DataFrame, name: str = QUARANTINE) -> int:
        """Quarantine rejected rows and return the row count."""
        df, observation = counted(df, rows="count(*)")
        df.write.parquet(self / name)
        return observation.get["rows"]

    def sift(
        self, df: DataFrame, name: str, predicate: str, rejects: str = QUARANTINE
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows by ``predicate`` into accepted and rejected tables, written in one pass, and return both."""
        storage.publish_parts(
            df,
            f"IF({predicate}, 'yes', 'no')",
            {"yes": self / name, "no": self / rejects},
        )
        reader = self.spark.read.schema(df.schema)
        return reader.parquet(self / name), reader.parquet(self / rejects)

    def note(self, name: str, text: str) -> None:
        """Write a small text file unless an earlier run already published it."""
        storage.publish_once(
            self.spark,
            self / name,
            lambda path: storage.write_text(self.spark, path, text),
        )

    def insist_on(self, **settings: object) -> None:
        """Save a resumable job's settings on the first run, and raise if a later run's settings differ."""
        settings_json = json.dumps(settings, indent=2, default=asdict) + "\n"
        self.note(SETTINGS, settings_json)
        saved_settings = json.loads(storage.read_text(self.spark, self / SETTINGS))
        if changed := [
            name
            for name, value in json.loads(settings_json).items()
            if saved_settings.get(name) != value
        ]:
            raise ValueError(
                f"{self.path} was started with another value of {', '.join(changed)}"
            )

    def report(self, **counters: object) -> None:
        """Log the job's counters and save them in the output directory."""
        log.info("%s: %s", self.path, counters)
        self.note(REPORT, json.dumps(counters, indent=2) + "\n")
