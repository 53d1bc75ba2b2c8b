"""Usage examples for jobs that take read group options."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.plans.preprocess.jobs import set_read_group
from strandloom.plans.region_files.jobs import sam_to_region_files
from strandloom.sources.inputs import Source


def tag_example_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Call ``set_read_group`` with a run ID, library and sample. Keys are case-insensitive."""
    return set_read_group(
        spark, source, output, read_group="id:run7 LB:libS Sm:donor_1"
    )


def example_run_to_region_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Call ``sam_to_region_files`` with a run ID and library, using defaults for the other read group fields."""
    return sam_to_region_files(spark, source, output, read_group="ID:run7 LB:libS")
