"""Test piping data through subprocesses. The aligner is a stub that only echoes its reads and arguments."""

import sys

import pytest
from pyspark.errors import PythonException

from strandloom.operators.aligners import ExternalAligner
from strandloom.operators.pipe import pipe_files, pipe_streams, pipe_text
from strandloom.plans.align.jobs import align_reads_external, pipe_reads_through_command
from strandloom.plans.region_files.jobs import align_only_output, fastq_to_region_files
from strandloom.session import setting
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows
from tests.outputs import report

ECHO_ALIGNER = """
import sys

arguments = sys.argv[1:]
files = [argument for argument in arguments if argument.startswith("/dev/fd/")]
call = " ".join("FILE" if argument in files else argument for argument in arguments)
if arguments[0] == "aln":
    open(files[0], "w").write(call + "; ")
    sys.exit()
texts = [open(path).read() for path in files]
earlier_calls = "".join(text for text in texts if not text.startswith("@"))
print("@HD\\tVN:1.6\\nloading the index")
for lines in (text.splitlines() for text in texts if text.startswith("@")):
    for name, seq, qual in zip(lines[0::4], lines[1::4], lines[3::4]):
        tag = f"XC:Z:{earlier_calls}{call}"
        print(name[1:], 0, "chr1", 5, 60, f"{len(seq)}M", "*", 0, 0, seq, qual, tag, sep="\\t")
"""

LOCKSTEP_READER_SCRIPT = """
import sys

print("started")
for one, other in zip(*map(open, sys.argv[1:]), strict=True):
    print(len(other) - 1 == 30 * len(one.strip()))
"""

BWA_ALN_COMMAND = "aln -t 2 -k 9 -f FILE idx FILE; "


@pytest.fixture
def bin_dir(tmp_path):
    for name in ("bwa", "bowtie2", "cushaw2"):
        (tmp_path / name).write_text(f"#!{sys.executable}{ECHO_ALIGNER}")
        (tmp_path / name).chmod(0o755)
    return str(tmp_path)


@pytest.mark.parametrize(
    ("number", "single_end", "call"),
    [
        (
            0,
            False,
            f"{BWA_ALN_COMMAND}{BWA_ALN_COMMAND}sampe -P idx FILE FILE FILE FILE",
        ),
        (1, False, "mem -t 2 -k 9 idx FILE FILE"),
        (2, False, "-p 2 -x idx -1 FILE -2 FILE -k 9"),
        (3, False, "-t 2 -r idx -q FILE FILE -k 9"),
        (2, True, "-p 2 -x idx -U FILE -k 9"),
        (9, True, f"{BWA_ALN_COMMAND}samse -P idx FILE FILE"),
    ],
)
def test_each_aligner_receives_every_read_once(
    spark, awkward, bin_dir, tmp_path, number, single_end, call
):
    aligner = ExternalAligner(
        number, "idx", bin_dir, threads=2, extra_args=" -k\t9 ", pairing_args="-P"
    )
    records = align_reads_external(
        spark, awkward, str(tmp_path / "out"), aligner=aligner, single_end=single_end
    )
    if single_end:
        reads = [
            (row["read_name"], row["seq"])
            for row in expected(awkward, "read_fastq").to_pylist()
            if row["seq"]
        ]
    else:
        pairs = expected(awkward, "split_mates").to_pylist()
        reads = [
            (row["read_name"], row[seq_col])
            for row in pairs
            for seq_col in ("seq1", "seq2")
        ]
    assert collect_sorted_rows(records, "read_name", "seq") == sorted(reads)
    assert collect_sorted_rows(records.select("tags").distinct()) == [(f"XC:Z:{call}",)]
    assert report(tmp_path / "out")["malformed"] >= 1


def test_missing_aligner_raises_without_fallback(spark, awkward):
    with pytest.raises(ValueError, match="needs an external aligner"):
        align_reads_external(spark, awkward)


def test_pipeline_runs_with_external_aligner(spark, awkward, bin_dir, tmp_path):
    result = fastq_to_region_files(
        spark,
        awkward,
        str(tmp_path / "out"),
        aligner=ExternalAligner(1, "idx", bin_dir),
    )
    counters = report(tmp_path / "out")
    assert counters["kept"] == 2 * expected(awkward, "split_mates").num_rows
    assert result.count() == counters["kept"] - counters["failed_repairs"]


def test_align_only_mode_runs_external_aligner(spark, awkward, bin_dir):
    result = align_only_output(
        spark, awkward, aligner=ExternalAligner(2, "idx", bin_dir)
    )
    assert collect_sorted_rows(result.groupBy("contig_idx").count()) == [
        (2, 2 * expected(awkward, "split_mates").num_rows)
    ]


def test_extra_arguments_are_appended(spark, awkward):
    result = pipe_reads_through_command(
        spark, awkward, command="paste - - -", extra_args=" -  -\t- - - "
    )
    assert_tables_equal(result, expected(awkward, "pipe_reads_through_command"))


def test_command_failure_propagates_exit_status_and_stderr(spark, awkward):
    with pytest.raises(PythonException, match="status 3: no index"):
        pipe_reads_through_command(
            spark, awkward, command="sh -c 'cat; echo no index >&2; exit 3'"
        ).collect()


def test_streams_input_larger_than_pipe_buffer(spark):
    df = spark.range(300_000, numPartitions=2)
    assert pipe_text(df, "repeat(string(id), 9)", ["cat"]).distinct().count() == 300_000
    assert pipe_text(df, "string(id)", ["head", "-n", "1"]).count() == 2


def test_pipe_files_splits_input_into_chunks(spark):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 10):
        commands = [["grep", "-c", "", "{numbers}"]]
        chunk_sizes = pipe_files(
            spark.range(25, numPartitions=1),
            commands,
            max_chunk_bytes=1,
            numbers="string(id)",
        )
        assert collect_sorted_rows(chunk_sizes) == [("10",), ("10",), ("5",)]


def test_one_process_per_partition_reads_two_pipes_in_bounded_memory(spark):
    command = [sys.executable, "-c", LOCKSTEP_READER_SCRIPT, "{one}", "{other}"]
    stream_exprs = {"one": "id", "other": "repeat(id, 30)"}
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1000):
        result = pipe_streams(
            spark.range(400_000, numPartitions=2),
            command,
            max_lead=4 << 20,
            **stream_exprs,
        )
        assert collect_sorted_rows(result.groupBy("line_text").count()) == [
            ("True", 400_000),
            ("started", 2),
        ]


def test_early_exit_or_unread_pipe_does_not_deadlock(spark):
    df = spark.range(300_000, numPartitions=1)
    stream_exprs = {"one": "id", "other": "id"}
    assert collect_sorted_rows(
        pipe_streams(df, ["head", "-qn1", "{one}", "{other}"], **stream_exprs)
    ) == [("0",), ("0",)]
    with pytest.raises(PythonException, match="further than another"):
        pipe_streams(
            df, ["cat", "{one}", "{other}"], max_lead=1 << 18, **stream_exprs
        ).count()
    with pytest.raises(PythonException, match="status 2"):
        pipe_streams(df, ["sh", "-c", "exit 2"], **stream_exprs).count()
