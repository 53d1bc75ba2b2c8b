"""Run external programs inside Spark tasks, for tools that the library doesn't reimplement."""

import os
import select
import subprocess
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.arrays import text_bytes

MAX_CHUNK_BYTES = 1 << 30
MAX_LEAD_BYTES = 256 << 20
_OUTPUT_BYTES_PER_BATCH = 4 << 20
_STDERR_TAIL_BYTES = 4096


def pipe_text(rows: DataFrame, text_expr: str, command: Sequence[str]) -> DataFrame:
    """Pipe each row's ``text_expr`` through one process per partition and return the output as ``line_text``.

    A row may contain several lines and is never split. Input and output are streamed, so memory use is independent of
    partition size. A nonzero exit status fails the task, and Spark discards the partial output.
    """
    return rows.selectExpr(rf"concat({text_expr}, '\n')").mapInArrow(
        partial(_pipe, list(command)), "line_text string"
    )


def pipe_streams(
    rows: DataFrame,
    command: Sequence[str],
    max_lead: int = MAX_LEAD_BYTES,
    **streams: str,
) -> DataFrame:
    """Like ``pipe_text``, for a program that reads several inputs concurrently, each in one sequential pass.

    Each keyword names a pipe and gives the expression to write per row. A ``{name}`` argument expands to the pipe's path.
    The program starts once per partition. Rows are fetched only when a pipe's buffer is drained, so memory holds one
    batch plus the backlog of the other inputs. A backlog of more than ``max_lead`` bytes fails the task.
    """
    inputs = rows.selectExpr(
        *(
            rf"concat({text_expr}, '\n') AS {name}"
            for name, text_expr in streams.items()
        )
    )
    return inputs.mapInArrow(
        partial(_pipe_streams, list(command), max_lead), "line_text string"
    )


def pipe_files(
    rows: DataFrame,
    commands: Sequence[Sequence[str]],
    max_chunk_bytes: int = MAX_CHUNK_BYTES,
    **files: str | None,
) -> DataFrame:
    """Like ``pipe_text``, for programs that require files and may read them more than once.

    Each keyword names a file and gives the expression to write per row, or ``None`` for an initially empty file. A
    ``{name}`` argument expands to the file's path. The commands run sequentially, and all their output is returned.
    The files are anonymous and held in memory, so each partition is processed in chunks of bounded size.
    """
    inputs = rows.selectExpr(
        *(
            rf"concat({text_expr}, '\n') AS {name}"
            for name, text_expr in files.items()
            if text_expr
        )
    )
    return inputs.mapInArrow(
        partial(_pipe_chunks, commands, list(files), max_chunk_bytes),
        "line_text string",
    )


def _memory_file() -> BinaryIO:
    return os.fdopen(os.memfd_create("strandloom"), "w+b")


@contextmanager
def _managed_process(command: Sequence[str], **options) -> Iterator[subprocess.Popen]:
    with _memory_file() as stderr_file:
        with subprocess.Popen(
            command, stdout=subprocess.PIPE, stderr=stderr_file, **options
        ) as process:
            try:
                yield process
            except BaseException:
                process.kill()
                raise
        if process.returncode:
            stderr_file.seek(
                max(stderr_file.seek(0, os.SEEK_END) - _STDERR_TAIL_BYTES, 0)
            )
            message = stderr_file.read().decode(errors="replace")
            raise RuntimeError(
                f"{' '.join(command)} exited with status {process.returncode}: {message}"
            )


def _output_lines(process: subprocess.Popen) -> Iterator[pa.RecordBatch]:
    while lines := process.stdout.readlines(_OUTPUT_BYTES_PER_BATCH):
        text = b"".join(lines).decode(errors="replace")
        yield pa.record_batch({"line_text": text.removesuffix("\n").split("\n")})


def _feed_stdin(process: subprocess.Popen, batches: Iterator[pa.RecordBatch]) -> None:
    # A command may close stdin early; its exit status determines whether that is an error.
    with suppress(BrokenPipeError), process.stdin:
        for batch in batches:
            process.stdin.write(text_bytes(batch[0]))


def _pipe(
    command: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    with ThreadPoolExecutor(1) as pool, _managed_process(
        command, stdin=subprocess.PIPE
    ) as process:
        writer_future = pool.submit(_feed_stdin, process, chain([first_batch], batches))
        yield from _output_lines(process)
        writer_future.result()


def _write_ready_pipes(pipes: dict[BinaryIO, bytearray]) -> None:
    """Wait until any pipe is writable, then write as much of each backlog as fits. Close broken pipes."""
    poller = select.poll()
    for pipe in pipes:
        poller.register(pipe, select.POLLOUT)
    poller.poll()
    for pipe, backlog in pipes.items():
        try:
            del backlog[: pipe.write(backlog) or 0]
        except BrokenPipeError:
            pipe.close()


def _feed_pipes(
    pipes: Sequence[BinaryIO], batches: Iterator[pa.RecordBatch], max_lead: int
) -> None:
    """Write one column to each pipe. Writes are non-blocking, so the program may interleave its reads in any order."""
    backlogs = {pipe: bytearray() for pipe in pipes}
    with ExitStack() as stack:
        for pipe in pipes:
            os.set_blocking(stack.enter_context(pipe).fileno(), False)
        while backlogs := {
            pipe: backlog for pipe, backlog in backlogs.items() if not pipe.closed
        }:
            if all(backlogs.values()):
                _write_ready_pipes(backlogs)
            elif (batch := next(batches, None)) is None:
                next(pipe for pipe, backlog in backlogs.items() if not backlog).close()
            elif max(map(len, backlogs.values())) > max_lead:
                raise RuntimeError(
                    f"the program has read one input over {max_lead} bytes further than another"
                )
            else:
                for pipe, backlog in backlogs.items():
                    backlog += text_bytes(batch[pipes.index(pipe)]).data


def _pipe_streams(
    command: Sequence[str], max_lead: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    with ExitStack() as stack:
        fd_pairs = [os.pipe() for _ in first_batch.columns]
        read_ends = [
            stack.enter_context(open(read_fd, "rb", buffering=0))
            for read_fd, _ in fd_pairs
        ]
        write_ends = [
            stack.enter_context(open(write_fd, "wb", buffering=0))
            for _, write_fd in fd_pairs
        ]
        paths = {
            f"{{{name}}}": f"/dev/fd/{read_end.fileno()}"
            for name, read_end in zip(first_batch.column_names, read_ends)
        }
        args = [paths.get(arg, arg) for arg in command]
        inherited_fds = [read_end.fileno() for read_end in read_ends]
        with ThreadPoolExecutor(1) as pool, _managed_process(
            args, stdin=subprocess.DEVNULL, pass_fds=inherited_fds
        ) as process:
            # Leave the child process as each pipe's only reader, so its exit unblocks the writer thread.
            for read_end in read_ends:
                read_end.close()
            writer_future = pool.submit(
                _feed_pipes, write_ends, chain([first_batch], batches), max_lead
            )
            yield from _output_lines(process)
            writer_future.result()


def _fill(
    files: dict[str, BinaryIO], batches: Iterator[pa.RecordBatch], max_bytes: int
) -> None:
    bytes_written = 0
    for batch in batches:
        bytes_written += sum(
            files[name].write(text_bytes(batch[name])) for name in batch.schema.names
        )
        if bytes_written >= max_bytes:
            break
    for file in files.values():
        file.flush()


def _pipe_chunks(
    commands: Sequence[Sequence[str]],
    names: Sequence[str],
    max_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        with ExitStack() as stack:
            files = {name: stack.enter_context(_memory_file()) for name in names}
            _fill(files, chain([first_batch], batches), max_bytes)
            paths = {
                f"{{{name}}}": f"/dev/fd/{file.fileno()}"
                for name, file in files.items()
            }
            inherited_fds = [file.fileno() for file in files.values()]
            for command in commands:
                args = [paths.get(arg, arg) for arg in command]
                with _managed_process(
                    args, stdin=subprocess.DEVNULL, pass_fds=inherited_fds
                ) as process:
                    yield from _output_lines(process)
