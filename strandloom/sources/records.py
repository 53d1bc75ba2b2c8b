"""Read alignment records saved as Parquet by a job or an external program."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strandloom import storage
from strandloom.bounded import broadcast_lookup_table
from strandloom.functions import derive_columns, named_columns
from strandloom.sources.schemas import ALIGNMENTS, SAM_FIELDS

# Fallback expressions for missing non-SAM columns. Unlisted columns default to null.
_FALLBACK_COLUMNS = {
    "file_name": "_metadata.file_name",
    "written_at": "_metadata.file_modification_time",
}
_ROW_BITS = 36
# Record keys in the region output of jobs with aligned, FASTQ and SAM text input, respectively.
_CANDIDATE_KEYS = (("rec_id",), ("file_name", "read_no"), ("file_name", "line_no"))


def check_columns(
    df: DataFrame, path: str, required: tuple[str, ...] = SAM_FIELDS
) -> None:
    """Raise ``ValueError`` if a ``required`` column is missing, since the Parquet reader would fill it with nulls."""
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(f"the records at {path} lack {', '.join(missing)}")


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep each record's home-region copy, or the copy with the lowest region ID if its home region was quarantined.

    Only records without a home-region copy are ranked, so few full records are shuffled.
    """
    home_records = records.filter("copy.is_home")
    unmatched_records = records.filter("NOT copy.is_home").join(
        home_records.select("record"), "record", "left_anti"
    )
    ranked = derive_columns(
        unmatched_records,
        choice="row_number() OVER (PARTITION BY record ORDER BY copy.region_id)",
    )
    return home_records.unionByName(ranked.filter("choice = 1").drop("choice"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table into the ``ALIGNMENTS`` schema, with one row per record and a unique ``rec_id``.

    If the table has no ``rec_id``, it is derived deterministically from each record's file and row index.
    The ``regions`` output of a region job contains duplicates, which are removed the same way as when merging regions.
    """
    if not storage.list_names(spark, path):
        return storage.read_table(spark, ALIGNMENTS)
    df = spark.read.parquet(path)
    schema = StructType.fromDDL(ALIGNMENTS)
    check_columns(df, path)
    columns = [
        F.expr(
            field.name
            if field.name in df.columns
            else _FALLBACK_COLUMNS.get(field.name, "NULL")
        )
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    metadata_columns = (
        [] if "rec_id" in df.columns else ["_metadata.file_path", "_metadata.row_index"]
    )
    records = df.select(*columns, *metadata_columns)
    if {"region_id", "is_home"} <= set(df.columns):
        dedup_key = next(
            (key for key in _CANDIDATE_KEYS if set(key) <= set(df.columns)),
            _CANDIDATE_KEYS[0],
        )
        check_columns(df, path, dedup_key)
        dedup_columns = named_columns(
            record=f"struct({', '.join(dedup_key)})", copy="struct(region_id, is_home)"
        )
        records = _deduplicate_records(
            df.select(*columns, *metadata_columns, *dedup_columns)
        )
    if metadata_columns:
        file_paths = df.select(metadata_columns[0]).distinct()
        with_file_no = records.join(
            broadcast_lookup_table(
                derive_columns(
                    file_paths, file_no="row_number() OVER (ORDER BY file_path)"
                )
            ),
            "file_path",
        )
        records = derive_columns(
            with_file_no, rec_id=f"shiftleft(bigint(file_no), {_ROW_BITS}) + row_index"
        )
    return records.select(*schema.names)
