"""Test rerunning jobs into the same output directory after the input has changed."""

import json

import pytest

import metricframes as mf
from metricframes.plans import intake, shipping
from metricframes.sources.folders import replace_table
from tests.builders import at, observation, point, collect_rows, write_tables
from tests.comparison import assert_same_rows

DAY = 86_400
REGISTRIES = [
    dict(registry_id=n, process_role="worker", started_at=at(0), stopped_at=at(20))
    for n in (1, 2)
]
UPDATES = [observation(n, 1, "counter", "c", 1, n) for n in (1, 2)]


def run_job(job, spark, tmp_path, **tables) -> list[dict]:
    return collect_rows(
        job(spark, write_tables(tmp_path, **tables), str(tmp_path / "out"))
    )


def test_late_arriving_rows_merge_into_event_date_partition(spark, tmp_path):
    first_day = [observation(n, n, "counter", "c", 1) for n in range(5)]
    first_day.append(observation(5, 5, "Counter", "c", 1))
    next_day = [
        observation(6, 9, "counter", "c", 1, 1, DAY),
        observation(7, DAY, None, "c", 1),
    ]
    for batch in (first_day, next_day, first_day[3:] + next_day):
        counts = run_job(intake.observation_intake, spark, tmp_path, observations=batch)
    assert {row["verdict"]: row["n_rows"] for row in counts} == {
        "accepted": 6,
        "unknown_kind": 2,
    }
    assert (
        spark.read.parquet(
            f"{tmp_path}/out/accepted/kind=counter/day=2024-01-01"
        ).count()
        == 6
    )


def test_export_summary_counts_only_current_run(spark, tmp_path):
    for day in (0, 1):
        points = [point(1, day * DAY, "g", {"value": 1}), point(2, day * DAY, "g", {})]
        run_job(shipping.export_lines, spark, tmp_path, metric_points=points)
    summary = json.loads((tmp_path / "out/summary.json").read_text())
    assert summary == {"n_written": 1, "n_skipped": 1}


def test_rerun_completes_partial_load(spark, small_dir, tmp_path):
    source_df = mf.read_table(spark, small_dir, "observations")
    partial_df = source_df.where("received_at < timestamp '2025-03-11 00:30:00Z'")
    partial_df.write.parquet(f"{tmp_path}/early/observations.parquet")
    intake.incremental_series_state(spark, f"{tmp_path}/early", f"{tmp_path}/out")
    assert_same_rows(
        intake.incremental_series_state(spark, small_dir, f"{tmp_path}/out").toArrow(),
        intake.incremental_series_state(spark, small_dir).toArrow(),
    )


def test_replace_table_keeps_old_output_on_failure_and_backs_it_up_on_success(
    spark, tmp_path
):
    path = f"{tmp_path}/numbers"
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="half way"):
        replace_table(
            spark.range(9).selectExpr("if(id < 5, id, raise_error('half way')) id"),
            path,
        )
    assert spark.read.parquet(path).count() == 3
    assert replace_table(spark.range(2), path).count() == 2
    [backup_dir] = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3
