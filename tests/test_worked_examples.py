"""Test jobs on small inputs against hand-computed expected results."""

import math
from datetime import datetime

import pytest

from metricframes.plans import analyses, intake, upkeep
from tests.builders import (
    at,
    observation,
    point,
    collect_rows,
    seconds_since_start,
    write_tables,
)

MILLI = 1_000_000
METER = "SparkMetrics-Meter"
COUNTER = "SparkMetrics-Counter"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that returns sorted rows, with timestamps converted to seconds."""

    def normalise_value(value: object) -> object:
        value = seconds_since_start(value) if isinstance(value, datetime) else value
        return round(value, 9) if isinstance(value, float) else value

    def run_job(job, updates=(), columns="*", **tables) -> list[tuple]:
        rows = [observation(seq, *update) for seq, update in enumerate(updates)]
        # Write every update twice to simulate duplicate delivery.
        data_dir = write_tables(tmp_path, observations=rows * 2, **tables)
        result_rows = collect_rows(job(spark, data_dir).select(*columns.split()))
        return sorted(tuple(map(normalise_value, row.values())) for row in result_rows)

    return run_job


def executor(
    registry_id: int, app_id: str = "a", started: int = 0, stopped=None
) -> dict:
    lifetime = dict(
        started_at=at(started), stopped_at=None if stopped is None else at(stopped)
    )
    metadata = dict(app_id=app_id, app_name="n", process_role="executor")
    return dict(registry_id=registry_id) | metadata | lifetime


def task(task_id: int, registry_id: int, launched: int, finished: int | None) -> dict:
    times = dict(
        launched_at=at(launched), finished_at=None if finished is None else at(finished)
    )
    return dict(task_id=task_id, registry_id=registry_id, stage_no=0) | times


def test_shadowed_filter_rule_has_zero_usage(run):
    rules = [
        dict(rule_id=1, verdict="deny", match_on="prefix", match_text="a"),
        dict(rule_id=2, verdict="allow", match_on="equals", match_text="ab"),
    ]
    updates = [(0, "gauge", name, 1) for name in ("ab", "ab", "ac", "b")]
    usage = run(
        intake.filter_rule_usage, updates, "rule_id n_series n_rows", filter_rules=rules
    )
    assert usage == [(1, 2, 6), (2, 0, 0)]


def test_utilisation_merges_overlapping_tasks_and_clips_to_executor_lifetime(run):
    executors = [
        executor(1, "a", 10, 110),
        executor(2),
        executor(3, stopped=7),
        executor(4, "a", 5, 1),
    ]
    intervals = [
        (0, 20),
        (15, 30),
        (30, 40),
        (50, 50),
        (60, 55),
        (100, None),
        (110, 120),
    ]
    tasks = [task(n, 1, *interval) for n, interval in enumerate(intervals)] + [
        task(9, 2, 6, 8)
    ]
    assert run(
        analyses.executor_utilisation, registries=executors, task_runs=tasks * 2
    ) == [
        (1, "a", 4, 2, 45, 100, 40, 60, 0.4),
        (2, "a", 1, 1, 2, 8, 2, 6, 0.25),
        (3, "a", 0, 0, 0, 7, 0, 7, 0),
        (4, "a", 0, 0, 0, 0, 0, 0, None),
    ]


def test_series_catalog_reports_gaps_idle_time_and_delays(run):
    updates = [(0, "meter", "m", None, 1, 10), (7.5, "meter", "m", 1, 1, 11)]
    assert run(analyses.series_catalog, [*updates, (9, "gauge", "g", 1, 1, -2)]) == [
        (1, "gauge", "g", 1, 9, 9, None, 0, -2, 0),
        (1, "meter", "m", 2, 0, 7.5, 7.5, 1.5, 11, 1),
    ]


def test_series_churn_assigns_boundary_tick_to_new_hour(run):
    updates = [
        (3_575, "gauge", "a", 1),
        (3_590, "gauge", "b", 1),
        (3_605, None, None, 1),
    ]
    assert run(analyses.series_churn, updates) == [
        (0, 2, 1, 1, 0, 1),
        (3_600, 4, 2, 1, 2, 2),
    ]


def test_parses_metric_names_into_tags_and_hierarchy_paths(run):
    names = ["app-1.2.jvm.heap.used", "jvm.", "app-1"]
    updates = [(0, None, name, 1, n) for n, name in enumerate(names)]
    assert run(analyses.names_to_tags, updates) == [
        ("app-1", None, None, None, "app-1"),
        ("app-1.2.jvm.heap.used", "app-1", "2", "jvm", "heap.used"),
        ("jvm.", None, None, "jvm", ""),
    ]
    assert run(analyses.name_tree_rollup, updates) == [
        ("app-1", 1, 1, 1, 1),
        ("jvm", 1, 2, 2, 2),
        ("jvm.", 2, 1, 1, 1),
        ("jvm.heap", 2, 1, 1, 1),
        ("jvm.heap.used", 3, 1, 1, 1),
    ]


def test_app_timer_percentiles_aggregate_samples_across_processes(run):
    samples = [(1, 1), (1, 2), (1, 3), (2, 10), (3, 99)]
    updates = [
        (5, "timer", f"app-a.{n}.rpc", millis * MILLI, n) for n, millis in samples
    ]
    assert run(
        analyses.app_timer_percentiles, updates, registries=[executor(1), executor(2)]
    ) == [("a", "rpc", 0, 4, 2, 4, 10, 3, 10, 10)]


def test_slowest_timers_require_twenty_samples_and_break_ties_by_registry_id(run):
    timers = [(1, 19, 9), (2, 20, 5), (3, 21, 5), (4, 20, 7)]
    updates = [
        (t, "timer", "t", ms * MILLI, n)
        for n, count, ms in timers
        for t in range(count)
    ]
    ranking = run(analyses.slowest_timers, updates, "position registry_id p99")
    assert ranking == [(1, 4, 7), (2, 2, 5), (3, 3, 5)]


def test_flags_stragglers_above_twice_the_app_median(run):
    medians = dict(enumerate([1, 2, 3, 6, 7]))
    updates = [
        (0, "timer", "x.task.runTime", ms * MILLI, n) for n, ms in medians.items()
    ] * 5
    columns = "median_ms app_median_ms is_straggler"
    executors = list(map(executor, medians))
    assert run(analyses.straggler_executors, updates, columns, registries=executors)[
        -2:
    ] == [
        (6, 3, False),
        (7, 3, True),
    ]


def test_latency_bucket_upper_bound_is_inclusive(run):
    updates = [(299, "timer", "t", nanos) for nanos in (0, 1_000, 1_001, 8_000)]
    buckets = run(analyses.latency_heatmap, updates, "bucket n_samples share_within")
    assert buckets == [(0, 2, 0.5), (1, 1, 0.75), (3, 1, 1)]


def test_flags_minutes_with_anomaly_score_above_five(run):
    updates = [
        (60 * n, "timer", "t", v) for n, v in enumerate([8, 8, 9, 9, 10, 11, 20, 22])
    ]
    columns = "median_nanos baseline_nanos spread_nanos score is_anomaly"
    scores = run(analyses.timer_anomaly_scores, updates, columns)
    assert scores[-2:] == [(20, 10, 2, 5, False), (22, 10, 2, 6, True)]


def test_compares_runs_in_start_time_order(run):
    executors = [executor(1, "z", 0), executor(2, "y", 10), executor(3, "x", 20)]
    updates = [(30, "timer", "t", ms * MILLI, n) for n, ms in [(1, 0), (2, 4), (3, 6)]]
    columns = "p95 previous_app_id ratio"
    assert run(
        analyses.run_over_run_latency, updates, columns, registries=executors
    ) == [
        (0, None, None),
        (4, "z", None),
        (6, "y", 1.5),
    ]


def test_app_heap_totals_include_executor_until_it_stops(run):
    readings = [(1, 100, 1), (10, 5, 2), (20, 7, 2)]
    updates = [
        (time, "gauge", "x.jvm.heap.used", used, n) for time, used, n in readings
    ]
    executors = [executor(1, stopped=29), executor(2)]
    assert run(analyses.app_heap_totals, updates, registries=executors) == [
        ("a", 10, 1, 100, 100),
        ("a", 20, 2, 105, 100),
        ("a", 30, 1, 7, 7),
    ]


def test_heap_headroom_uses_limit_as_of_each_reading(run):
    limits = [(1, 100), (3, 200), (5, -1)]
    usage = [(0, 99), (1, 90), (3, 190), (4, 20), (5, 1)]
    updates = [(time, "gauge", "x.jvm.heap.used", used) for time, used in usage]
    updates += [(time, "gauge", "x.jvm.heap.max", limit) for time, limit in limits]
    assert run(analyses.heap_headroom, updates, registries=[]) == [
        (1, None, 3, 0.65, 0.95, 3, 1)
    ]


def test_gc_overhead_uses_current_value_as_delta_after_counter_reset(run):
    updates = [
        (t, "gauge", "x.jvm.gc.time", total) for t, total in enumerate([500, 600, 40])
    ]
    overhead = run(analyses.gc_overhead, updates, registries=[executor(1)])
    assert overhead == [("a", 1, 1, 140, 2_000, 0.07)]


def test_heap_growth_trend_fits_linear_and_constant_usage_exactly(run):
    updates = [
        (t, "gauge", "jvm.heap.used", 50 + 3 * t * n, n)
        for t in range(10)
        for n in (0, 1)
    ]
    assert run(analyses.heap_growth_trend, updates) == [
        (0, 10, 0, 50, None),
        (1, 10, 3, 77, 1),
    ]


def test_treats_count_decrease_as_restart_except_for_counters(run):
    counts = [(0, 9), (10, 99), (10, 4)]
    points = [
        point(n, time, "x", {"count": count}, kind)
        for n, (kind, (time, count)) in enumerate(
            (k, c) for k in (METER, COUNTER) for c in counts
        )
    ]
    columns = "measurement increase rate restarted"
    assert run(upkeep.count_increase, columns=columns, metric_points=points) == [
        (COUNTER, -5, -0.5, False),
        (METER, 4, 0.4, True),
    ]


def test_drops_unchanged_points_except_heartbeats(run):
    readings = [
        (0, math.nan),
        (10, math.nan),
        (20, 1.0),
        (299, 1.0),
        (300, 1.0),
        (310, 1),
    ]
    points = [
        point(n, time, "g", {"value": value})
        for n, (time, value) in enumerate(readings)
    ]
    retained_rows = run(
        upkeep.change_only_points, columns="point_id reason", metric_points=points
    )
    assert retained_rows == [
        (0, "first"),
        (2, "changed"),
        (4, "heartbeat"),
        (5, "changed"),
    ]


def test_downsampling_uses_latest_write_and_only_finite_numeric_values(run):
    readings = [(20, 5), (0, 1.0), (20, 3), (30, math.inf), (40, "text")]
    points = [
        point(n, time, "g", {"value": value})
        for n, (time, value) in enumerate(readings)
    ]
    columns = "n_values min max mean last_value"
    assert run(upkeep.downsample_points, columns=columns, metric_points=points) == [
        (2, 1, 3, 2, 3)
    ]


def test_detects_report_gaps_longer_than_one_and_a_half_periods(run):
    points = [point(n, time, "g", {}) for n, time in enumerate([0, 15, 15, 40, 50])]
    settings = [dict(registry_id=1)]
    gaps = run(upkeep.report_gaps, metric_points=points, sink_settings=settings)
    assert gaps == [(1, 15, 40, 10, 2)]


def test_detects_series_collisions_and_field_type_conflicts(run):
    readings = [(1, 0, 1.5), (1, 0, 1), (2, 0, 1), (2, 60, 1)]
    points = [
        point(n, time, "g", {"value": value}, registry_id=registry_id)
        for n, (registry_id, time, value) in enumerate(readings)
    ]
    [collision] = run(upkeep.shared_series, metric_points=points)
    assert collision[1:] == ("g", 2, 3, 1, 1)
    assert [
        row[2:] for row in run(upkeep.field_type_conflicts, metric_points=points)
    ] == [
        ("double", 1, 1, 0, True),
        ("long", 3, 2, 1, False),
    ]
