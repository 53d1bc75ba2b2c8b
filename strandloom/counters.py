"""Collect metrics during a write using Spark's Observation API."""

from pyspark.sql import DataFrame, Observation

from strandloom.functions import named_columns


def counted(rows: DataFrame, /, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed while ``rows`` is written, avoiding a second pass.

    Call this immediately before a write: Spark counts each task of the final stage only once, even if it is retried.
    """
    observation = Observation()
    return rows.observe(observation, *named_columns(**metrics)), observation
