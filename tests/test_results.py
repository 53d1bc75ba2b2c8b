"""Check that every job with a reference SQL query matches that query's result exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from strandloom import catalog
from strandloom.examples import example_run_to_region_files, tag_example_run
from strandloom.plans.regions.options import Routing
from tests.comparing import assert_tables_equal, expected
from tests.tables import lines, write_tables

# For the two jobs that take a read group, the reference SQL describes their examples, so run those instead.
# Skip external alignment because no aligner executable is available.
JOBS = catalog.jobs() | {
    "set_read_group": tag_example_run,
    "sam_to_region_files": example_run_to_region_files,
}
del JOBS["align_reads_external"]
JOBS_WITH_RESULT_SQL = [name for name in JOBS if catalog.has_result_sql(name)]


@pytest.fixture(scope="class")
def running(request, spark, tables):
    """Submit the jobs for the class's selected tests and yield their futures, keyed by job name.

    Jobs run four at a time because a single job leaves most cores idle.
    """
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, tables).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def tables(data_dir):
        return str(data_dir / "sf0.001")

    @pytest.mark.parametrize("name", JOBS_WITH_RESULT_SQL)
    def test_matches_reference_sql(self, running, tables, name):
        assert_tables_equal(running[name].result(), expected(tables, name))


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def tables(awkward, many_tasks):
        return awkward

    @pytest.mark.parametrize("name", JOBS_WITH_RESULT_SQL)
    def test_matches_reference_sql(self, running, tables, name):
        expected_table = expected(tables, name)
        assert expected_table.num_rows > 0
        assert_tables_equal(running[name].result(), expected_table)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def tables(tmp_path_factory):
        return write_tables(
            tmp_path_factory.mktemp("empty"), vcf_lines=lines({"a.vcf": ["#CHROM"]})
        )

    @pytest.mark.parametrize("name", JOBS)
    def test_handles_empty_input(self, running, name):
        assert running[name].result().num_rows == (2 if name == "dry_run_plan" else 0)


@pytest.mark.parametrize(
    "name",
    ["assign_regions", "covered_ranges", "region_gene_counts", "region_custom_step"],
)
def test_single_end_bed_routing_matches_reference_sql(spark, awkward, name):
    result = catalog.jobs()[name](
        spark, awkward, routing=Routing("single_end", split_by_bed=True)
    )
    assert_tables_equal(
        result,
        expected(
            awkward, name, job_regions="bed_regions", job_records="single_end_records"
        ),
    )
