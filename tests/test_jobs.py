"""Tests that run every job on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from sensorweir.cli import jobs
from sensorweir.plans import sql
from tests import awkward_tables
from tests.support import assert_same_rows, get_physical_plan, run_sql, write_tables

JOBS = jobs()


@dataclass(frozen=True)
class JobResult:
    rows: pa.Table
    plan: str


@dataclass(frozen=True)
class JobResults:
    data_dir: str
    outcomes: dict[str, Future]

    def __getitem__(self, job: str) -> JobResult:
        return self.outcomes[job].result()


def run_selected_jobs(request, spark, data_dir: str) -> JobResults:
    """Run the selected tests' jobs concurrently, since a single job would leave most cores idle."""

    def run_job(name: str) -> JobResult:
        result_df = JOBS[name](spark.newSession(), data_dir)
        plan = get_physical_plan(result_df)
        return JobResult(result_df.toArrow(), plan)

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["job"] for item in tests)
    with ThreadPoolExecutor(6) as pool:
        return JobResults(
            data_dir, {name: pool.submit(run_job, name) for name in job_names}
        )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir) -> JobResults:
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, tmp_path_factory) -> JobResults:
    data_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables(seed=1)
    )
    return run_selected_jobs(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory) -> JobResults:
    return run_selected_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


def assert_matches_reference_sql(results: JobResults, job: str) -> None:
    expected = run_sql(results.data_dir, sql.build_job_sql(job))
    actual = results[job].rows.drop_columns(
        list(sql.NONDETERMINISTIC_COLUMNS.get(job, ()))
    )
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_matches_reference_sql_on_sample_tables(on_sample, job):
    assert_matches_reference_sql(on_sample, job)


@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_matches_reference_sql_on_edge_case_tables(on_awkward, job):
    assert_matches_reference_sql(on_awkward, job)


@pytest.mark.parametrize("job", ["compact_landed_table"])
def test_compacts_each_small_partition_to_one_file(on_sample, job):
    counts = on_sample[job].rows.to_pydict()
    assert max(counts["files_before"]) >= 3
    assert set(counts["files_after"]) == {1}


@pytest.mark.parametrize("job", JOBS)
def test_handles_empty_tables(on_empty, job):
    expected_row_count = 2 if job == "stack_health_report" else 0
    assert on_empty[job].rows.num_rows == expected_row_count


@pytest.mark.parametrize("job", JOBS)
def test_plan_has_no_cross_join_or_row_at_a_time_python_udf(on_sample, job):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in on_sample[job].plan
