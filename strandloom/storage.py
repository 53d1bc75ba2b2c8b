"""Files and folders on the file system that the cluster shares, reached through Hadoop as Spark does."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strandloom.session import setting

HIDDEN_PREFIXES = ("_", ".")

# For writes with a file per region: on a mounted disk, Hadoop would add a checksum file to each one.
MANY_FILES_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# A rename mostly waits for the file system's answer, and a large output needs one per file or region.
_MAX_CONCURRENT_RENAMES = 16

# The tables that were staged in the innermost open ``staging_scope``.
_staged_in_scope: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "staged_in_scope"
)


class FileEntry(NamedTuple):
    """One file of a listing."""

    path: str
    name: str
    size: int
    modified_ms: int


def _hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve(spark: SparkSession, path: str):
    location = _hadoop_path_class(spark)(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at ``path``."""
    system, location = _resolve(spark, path)
    return system.exists(location)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder lies at ``path``."""
    system, location = _resolve(spark, path)
    return system.isDirectory(location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and from the root, so that it means the same on every machine."""
    system, location = _resolve(spark, path)
    return system.makeQualified(location).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents; one that exists is left as it is."""
    system, location = _resolve(spark, path)
    system.mkdirs(location)


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """The single file at ``path``, or the visible files directly inside it, by name."""
    system, location = _resolve(spark, path)
    if not system.exists(location):
        raise FileNotFoundError(path)
    files = []
    for status in system.listStatus(location):
        full_path = status.getPath().toString()
        name = full_path.rpartition("/")[2]
        if status.isFile() and not name.startswith(HIDDEN_PREFIXES):
            files.append(
                FileEntry(
                    full_path, name, status.getLen(), status.getModificationTime()
                )
            )
    return sorted(files, key=lambda entry: entry.name)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of the visible entries of a folder; none if it doesn't exist."""
    system, location = _resolve(spark, folder)
    if not system.exists(location):
        return []
    names = (status.getPath().getName() for status in system.listStatus(location))
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def escape_globs(path: str) -> str:
    """Escape a listed file's path, so that Spark's readers take it literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    system, location = _resolve(spark, target)
    if system.exists(location):
        raise FileExistsError(target)
    system.mkdirs(location.getParent())
    if not system.rename(_hadoop_path_class(spark)(source), location):
        raise OSError(f"could not rename {source} to {target}")


def move_entries(
    spark: SparkSession, source: str, target: str, new_names: Mapping[str, str]
) -> None:
    """Rename entries of one folder to unused names in another, several at a time and in no fixed order."""
    system, _ = _resolve(spark, target)
    path_type = _hadoop_path_class(spark)

    def rename(name: str, new_name: str) -> None:
        location = path_type(f"{target}/{new_name}")
        if system.exists(location) or not system.rename(
            path_type(f"{source}/{name}"), location
        ):
            raise OSError(f"could not rename {source}/{name} into {target}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, new_names, new_names.values()))


def move_missing(spark: SparkSession, source: str, target: str) -> None:
    """Rename into the folder ``target`` those entries of ``source`` that it doesn't hold yet."""
    if not exists(spark, source):
        return
    if exists(spark, target):
        missing = set(list_names(spark, source)) - set(list_names(spark, target))
        move_entries(spark, source, target, {name: name for name in sorted(missing)})
    else:
        move(spark, source, target)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    system, location = _resolve(spark, folder)
    system.delete(location, True)
    system.cancelDeleteOnExit(location)


def _temp_sibling_path(target: str) -> str:
    return posixpath.join(posixpath.dirname(target), f"_attempt-{uuid.uuid4().hex}")


@contextmanager
def attempt(spark: SparkSession, target: str) -> Iterator[str]:
    """An unused hidden path beside ``target`` to build in. What the block leaves there is removed after it."""
    folder = _temp_sibling_path(target)
    yield folder
    delete_folder(spark, folder)


def publish_once(
    spark: SparkSession, target: str, write: Callable[[str], object]
) -> None:
    """Make ``target`` appear whole or not at all; do nothing if an earlier attempt has published it."""
    if not exists(spark, target):
        unfinished = _temp_sibling_path(target)
        write(unfinished)
        move(spark, unfinished, target)


def publish_parts(
    rows: DataFrame, part: str, targets: Mapping[str, str], file_format: str = "parquet"
) -> None:
    """Divide rows among several tables in one pass: the expression ``part`` gives a row's key in ``targets``.

    Each table appears whole, also if it is empty. One that an earlier attempt has published is left as it is.
    """
    spark = rows.sparkSession
    with attempt(spark, next(iter(targets.values()))) as folder:
        rows.withColumn("goes_to", F.expr(part)).write.save(
            folder, file_format, partitionBy="goes_to"
        )
        for name, target in targets.items():
            if not exists(spark, target):
                make_folder(spark, f"{folder}/goes_to={name}")
                move(spark, f"{folder}/goes_to={name}", target)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file."""
    system, location = _resolve(spark, path)
    stream = system.create(location, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file whole."""
    system, location = _resolve(spark, path)
    stream = system.open(location)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text, such as a header or a report."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text whole."""
    return read_bytes(spark, path).decode()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Have readers list their paths with one task per core, instead of one per file or subfolder."""
    cores = spark.sparkContext.defaultParallelism
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def read_table(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Open any number of Parquet folders of a known schema."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    with limit_listing_parallelism(spark):
        return spark.read.schema(schema).parquet(*paths)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return it as read from there."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``. Only a session that runs in one process may do without it."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in a new folder under ``spark.checkpoint.dir``; that folder goes when the application ends."""
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/strandloom-{uuid.uuid4().hex}"
    system, location = _resolve(spark, folder)
    system.mkdirs(location)
    system.deleteOnExit(location)
    return f"{folder}/{label}"


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Cut the lineage of a result that is read several times; the copy outlives any executor.

    Nothing can need the shuffles that led to it again, so Spark is told to drop their files at once.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    _staged_in_scope.get([]).append((spark, posixpath.dirname(path)))
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return write_table(rows, path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Remove, when the block ends, the tables that ``stage`` has made inside it."""
    staged: list[tuple[SparkSession, str]] = []
    token = _staged_in_scope.set(staged)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for spark, folder in staged:
            delete_folder(spark, folder)


def staged_result[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Have a function stage its result and then free every table that it has staged on the way."""

    @wraps(build)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer = _staged_in_scope.get([])
        with staging_scope():
            result = stage(build(*args, **kwargs), build.__name__.strip("_"))
            outer.append(_staged_in_scope.get().pop())
        return result

    return run
