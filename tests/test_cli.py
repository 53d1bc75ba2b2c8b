"""Test the command-line interface."""

import pytest

from strandloom import catalog, cli
from tests.comparing import assert_tables_equal, expected
from tests.outputs import read_table_rows


@pytest.mark.parametrize("name", catalog.jobs())
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "--tables" in capsys.readouterr().out


def test_job_runs_with_options_and_fails_if_output_exists(
    spark, awkward, tmp_path, capsys
):
    args = [
        "filter_alignments",
        "--tables",
        awkward,
        "--output",
        str(tmp_path / "out"),
        "--mode",
        "drop_split",
    ]
    assert cli.main([*args, "--result", str(tmp_path / "result")]) == 0
    expected_table = expected(awkward, "filter_alignments")
    assert_tables_equal(spark.read.parquet(str(tmp_path / "result")), expected_table)
    assert len(read_table_rows(tmp_path / "out/kept")) == expected_table[
        "drop_split"
    ].to_pylist().count("kept")
    assert cli.main(args) == 1
    assert "exists already" in capsys.readouterr().err


def test_pipeline_stops_and_resumes(spark, awkward, tmp_path):
    args = [
        "aligned_to_region_files",
        "--tables",
        awkward,
        "--output",
        str(tmp_path / "out"),
    ]
    args += ["--mode", "drop_split", "--split-by-bed"]
    assert cli.main([*args, "--waves", "2", "--stop-after-waves", "1"]) == 0
    assert not (tmp_path / "out/report.json").exists()
    assert cli.main([*args, "--resume", "--result", str(tmp_path / "result")]) == 0
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "result")),
        expected(awkward, "bed_split_to_region_files"),
    )


@pytest.mark.parametrize(
    ("mistake", "message"),
    [("--dictionary=gone.dict", "gone.dict"), ("--waves=0", "waves")],
)
def test_invalid_argument_leaves_no_output_directory(
    spark, awkward, tmp_path, capsys, mistake, message
):
    assert (
        cli.main(
            [
                "aligned_to_region_files",
                "--tables",
                awkward,
                "--output",
                str(tmp_path / "out"),
                mistake,
            ]
        )
        == 1
    )
    assert message in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_external_aligner_requires_index(tmp_path, capsys):
    assert (
        cli.main(
            [
                "fastq_to_region_files",
                "--output",
                str(tmp_path / "out"),
                "--aligner-number",
                "1",
            ]
        )
        == 1
    )
    assert "--aligner-index" in capsys.readouterr().err
