"""Test that task count scales with table size so that rows per task stay bounded."""

import pytest

from metricframes.plans.catalog import all_jobs
from tests.builders import at, observation, point, write_tables
from tests.task_figures import task_figures

ROWS_PER_TASK = 500


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory) -> str:
    """Write 40 gauge readings, 40 points, a request and a failed write for each of 200 processes."""
    registry_ids = range(200)
    readings = list(
        enumerate((10 * n, reg_id) for n in range(40) for reg_id in registry_ids)
    )
    failed_attempt = dict(
        report_time=at(300), sent_at=at(300), attempt_no=1, http_status=500
    )
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        observations=[
            observation(n, t, "gauge", "a.b", n, reg_id) for n, (t, reg_id) in readings
        ],
        metric_points=[
            point(n, t + reg_id / 100, f"g{reg_id}", {"value": n}, registry_id=reg_id)
            for n, (t, reg_id) in readings
        ],
        report_requests=[
            dict(request_id=n, registry_id=n, requested_at=at(300))
            for n in registry_ids
        ],
        write_attempts=[
            dict(attempt_id=n, registry_id=n, **failed_attempt) for n in registry_ids
        ],
        filter_rules=[
            dict(rule_id=1, verdict="allow", match_on="prefix", match_text="a")
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        "gauge_report",
        "downsample_points",
    ],
)
def test_rows_per_task_stay_below_twice_the_target(spark, fleet_dir, configure, job):
    configure("spark.metricframes.rowsPerTask", ROWS_PER_TASK)
    with task_figures(spark) as task_metrics:
        assert all_jobs()[job](spark, fleet_dir).toArrow().num_rows >= 200
    assert task_metrics.most_rows_in_a_task < 2 * ROWS_PER_TASK
