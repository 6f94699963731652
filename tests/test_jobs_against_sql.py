"""Compare each SQL-expressible job with its reference query on typical and edge-case data."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from metricframes.plans import jobs_with_sql, load_result_sql
from metricframes.plans.catalog import all_jobs
from tests.comparison import assert_same_rows, run_sql

JOBS = all_jobs()


@pytest.fixture(scope="module")
def finished() -> dict[tuple[str, str], dict[str, Future]]:
    return {}


@pytest.fixture
def result_of(spark, request, finished):
    """Return a function that fetches a job's result.

    Query planning dominates the runtime on small tables, so a test's jobs run concurrently.
    """
    test_name = request.node.originalname
    cases = [item for item in request.session.items if item.originalname == test_name]

    def get_result(job: str, data_dir: str):
        if (test_name, data_dir) not in finished:
            with ThreadPoolExecutor(4) as pool:
                finished[test_name, data_dir] = {
                    name: pool.submit(
                        lambda job_fn: job_fn(spark, data_dir).toArrow(), JOBS[name]
                    )
                    for name in dict.fromkeys(
                        case.callspec.params["job"] for case in cases
                    )
                }
        return finished[test_name, data_dir][job].result()

    return get_result


def assert_matches_sql(result_of, job: str, data_dir: str) -> None:
    expected = run_sql(load_result_sql(job), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_of(job, data_dir), expected)


@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_reference_sql(result_of, data_dir, job):
    assert_matches_sql(result_of, job, data_dir)


@pytest.mark.parametrize(
    "job", ["retention_compaction", "series_churn", "slowest_timers"]
)
def test_result_is_independent_of_session_time_zone(
    result_of, awkward_dir, configure, job
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_sql(result_of, job, awkward_dir)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(result_of, empty_dir, job):
    assert result_of(job, empty_dir).num_rows == 0
