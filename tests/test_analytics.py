"""Test analyses with no SQL equivalent against brute-force results or synthetic ground truth."""

import math
import re
from collections import defaultdict
from itertools import combinations
from random import Random
from statistics import fmean

import pytest

import metricframes as mf
from metricframes.analytics import gauge_history, root_cause, templates
from metricframes.operators.components import connected_components
from metricframes.plans import analyses
from tests.builders import at, observations, collect_rows, read_stored_rows, table
from tests.comparison import assert_same_rows
from tests.task_figures import task_figures


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_incidents_match_brute_force_pairwise_grouping(spark, data_dir):
    delivered = defaultdict(bool)
    for attempt in read_stored_rows(data_dir, "write_attempts"):
        report = attempt["report_time"], attempt["registry_id"]
        delivered[report] |= attempt["http_status"] in range(200, 300)
    registries = {
        row["registry_id"]: row for row in read_stored_rows(data_dir, "registries")
    }

    def get_group_keys(registry_id: int) -> set:
        registry = registries.get(registry_id, {})
        keys = {(name, registry.get(name)) for name in ("app_id", "node_name")}
        return {registry_id} | {key for key in keys if key[1] is not None}

    incident_by_report = {
        report: {report} for report, succeeded in delivered.items() if not succeeded
    }
    for a, b in combinations(incident_by_report, 2):
        if abs((a[0] - b[0]).total_seconds()) <= 60 and get_group_keys(
            a[1]
        ) & get_group_keys(b[1]):
            merged = incident_by_report[a] | incident_by_report[b]
            incident_by_report.update(dict.fromkeys(merged, merged))

    rows = collect_rows(analyses.failure_incidents(spark, data_dir))
    assert len(rows) == len(incident_by_report)
    assert max(row["n_registries"] for row in rows) > 2
    for row in rows:
        reports = incident_by_report[row["report_time"], row["registry_id"]]
        assert (row["incident_start"], row["incident_registry_id"]) == min(reports)
        assert (row["incident_end"], row["n_reports"]) == (
            max(reports)[0],
            len(reports),
        )
        assert row["n_registries"] == len({registry_id for _, registry_id in reports})


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = spark.range(3_000).selectExpr("id as a", "id + 1 as b")
    star = spark.range(5_001, 6_000).selectExpr("id as a", "5000L as b")
    members = defaultdict(set)
    for node, component in connected_components(chain.union(star)).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(3_001)),
        set(range(5_000, 6_000)),
    ]


def brute_force_segments(series: list[tuple]) -> list[list[tuple]]:
    def cost(segment: list[tuple]) -> float:
        mean_load = fmean(load for _, load in segment)
        return sum((load - mean_load) ** 2 for _, load in segment)

    splits = range(3, len(series) - 2)
    gains = [
        cost(series) - cost(series[:split]) - cost(series[split:]) for split in splits
    ]
    if max(gains, default=0) <= 0.1:
        return [series]
    split = next(
        split for split, gain in zip(splits, gains) if gain >= max(gains) - 1e-9
    )
    return brute_force_segments(series[:split]) + brute_force_segments(series[split:])


def test_change_points_match_brute_force_segmentation(spark, data_dir):
    readings = defaultdict(lambda: defaultdict(list))
    for row in {
        row["seq"]: row for row in read_stored_rows(data_dir, "observations")
    }.values():
        is_load = row["kind"] == "gauge" and (row["metric_name"] or "").endswith(
            ".jvm.cpu.load"
        )
        load = row["value_double"]
        if is_load and row["ts"] and load is not None and math.isfinite(load):
            readings[row["registry_id"]][
                row["ts"].replace(second=0, microsecond=0)
            ].append(load)

    expected = []
    for registry_id, loads in sorted(readings.items()):
        series = sorted((minute, fmean(values)) for minute, values in loads.items())
        for segment_no, segment in enumerate(brute_force_segments(series), 1):
            mean_load = pytest.approx(fmean(load for _, load in segment))
            expected.append(
                (
                    registry_id,
                    segment_no,
                    segment[0][0],
                    segment[-1][0],
                    len(segment),
                    mean_load,
                )
            )
    result = analyses.gauge_change_points(spark, data_dir).orderBy(
        "registry_id", "segment_no"
    )
    assert [tuple(row.values()) for row in collect_rows(result)] == expected
    assert len(expected) > len(readings)


def test_correlation_is_independent_of_tile_size(spark, awkward_dir):
    source_df = mf.read_table(spark, awkward_dir, "observations")
    tiled_df = gauge_history.compute_gauge_correlation(source_df, gauges_per_tile=2)
    assert_same_rows(
        tiled_df.toArrow(), gauge_history.compute_gauge_correlation(source_df).toArrow()
    )


def test_injected_root_cause_outranks_noise_and_monotonic_metrics(spark):
    rng, updates, registries = Random(4), [], []
    for registry_id in range(12):
        reason = {0: "out_of_memory", 1: "preempted"}.get(registry_id, "finished")
        base_fields = dict(
            app_id=f"app-{registry_id}",
            node_name=f"node-{registry_id}",
            started_at=at(0),
        )
        exit_fields = dict(stopped_at=at(590), exit_reason=reason)
        registries.append(
            dict(registry_id=registry_id, process_role="executor")
            | base_fields
            | exit_fields
        )
        registries.append(
            dict(registry_id=100 + registry_id, process_role="worker") | base_fields
        )
        registries[-1]["app_id"] = None
        for time in range(0, 590, 10):
            heap_spike = 8 * (registry_id == 0 and time >= 480)
            slot_drop = 8 * (registry_id == 1 and time >= 480)
            updates += [
                (
                    time,
                    "gauge",
                    f"app-{registry_id}.1.heap",
                    rng.gauss() + heap_spike,
                    registry_id,
                ),
                (time, "gauge", f"app-{registry_id}.1.uptime", time, registry_id),
                (time, "gauge", f"app-{registry_id}.1.constant", 5, registry_id),
                (
                    time,
                    "gauge",
                    "slots.free",
                    rng.gauss() - slot_drop,
                    100 + registry_id,
                ),
            ]
        updates += [
            (t, "gauge", "aftermath", 9 * (t > 590), 100 + registry_id)
            for t in range(600)
        ]
    ranked_df = root_cause.rank_root_causes(
        observations(spark, updates), table(spark, "registries", registries)
    )
    top_causes = {
        row["registry_id"]: row
        for row in collect_rows(ranked_df)
        if row["position"] == 1
    }
    assert {
        key: (row["short_name"], row["shift"] > 0) for key, row in top_causes.items()
    } == {
        0: ("heap", True),
        1: ("slots.free", False),
    }
    assert top_causes[1]["scope"] == "node"
    assert ranked_df.where("short_name = 'aftermath'").isEmpty()


def test_heap_usage_ranks_first_more_often_for_oom_than_preemption(spark, large_dir):
    top_causes_df = analyses.incident_root_cause(spark, large_dir).where("position = 1")
    heap_df = top_causes_df.selectExpr(
        "exit_reason", "int(short_name = 'jvm.heap.used') as is_heap"
    )
    heap_ratios = dict(heap_df.groupBy("exit_reason").avg("is_heap").collect())
    assert heap_ratios["out_of_memory"] > 0.6 and heap_ratios["preempted"] < 0.15


def test_exits_are_not_broadcast_or_duplicated_per_time_bucket(
    spark, monkeypatch, capsys
):
    def explain_and_return(df):
        df.explain()
        return df

    exit_fields = dict(
        process_role="executor", stopped_at=at(1_030), exit_reason="preempted"
    )
    registries = table(
        spark, "registries", [dict(registry_id=1, app_id="app-1", **exit_fields)]
    )
    readings = [
        (9, 1_000),
        (10, 1),
        (11, 1),
        (12, 1),
        (1_027, 5),
        (1_028, 5),
        (1_029, 5),
    ]
    source_df = observations(
        spark, [(time, "gauge", "g", value) for time, value in readings]
    )
    monkeypatch.setattr(root_cause, "checkpoint", explain_and_return)
    ranked_df = explain_and_return(root_cause.rank_root_causes(source_df, registries))
    assert not re.search(r"Broadcast\w*Join.*member_of", capsys.readouterr().out)
    assert ranked_df.select("baseline_mean", "recent_mean").collect() == [(1, 5)] * 2


def test_ranks_root_causes_only_for_failed_executors(spark, data_dir):
    failed_ids = {
        row["registry_id"]
        for row in read_stored_rows(data_dir, "registries")
        if row["process_role"] == "executor"
        and row["exit_reason"] not in (None, "finished")
    }
    scores_by_registry = defaultdict(list)
    for row in collect_rows(
        analyses.incident_root_cause(spark, data_dir).orderBy("position")
    ):
        scores_by_registry[row["registry_id"]].append(row["score"])
        assert row["position"] == len(scores_by_registry[row["registry_id"]]) <= 10
    assert set(scores_by_registry) == failed_ids
    assert all(
        scores == sorted(scores, reverse=True) for scores in scores_by_registry.values()
    )


def test_templates_mask_ids_without_merging_distinct_metrics(spark):
    rng = Random(5)
    words = {"".join(rng.choices("ghijklmnop", k=7)) for _ in range(80)}
    expected = {
        f"app-2024-{app:04}.{process}.{metric}": f"*.*.{metric}"
        for app in range(5)
        for process in range(1, 12)
        for metric in ("rpc.p50", "rpc.p95", "rpc.p99", "s3.reads")
    }
    expected |= {f"app-2024-{app:04}.main.jobs": "*.main.jobs" for app in range(5)}
    expected |= {
        f"query.{rng.getrandbits(64):016x}.rows": "query.*.rows" for _ in range(4)
    }
    expected |= {f"user.{word}.logins": "user.*.logins" for word in words}
    expected |= {name: name for name in ("", ".", "uptime", "user.total", *words)}
    names_df = spark.createDataFrame(
        [(name,) for name in expected], "metric_name string"
    )
    assert dict(templates.assign_templates(names_df).collect()) == expected


def test_id_detection_avoids_shuffling_all_name_segments(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    names_df = spark.range(2_000).selectExpr(
        "concat('a.b.c.d.job', id, '.e.f.g') as metric_name"
    )
    with task_figures(spark) as stats:
        actual = [
            row.template for row in templates.assign_templates(names_df).collect()
        ]
    assert actual == ["a.b.c.d.*.e.f.g"] * 2_000
    assert stats.shuffled_rows < 5 * 2_000


def test_template_counts_match_source_totals(spark, data_dir):
    observed_names = [
        row["metric_name"] for row in read_stored_rows(data_dir, "observations")
    ]
    points = read_stored_rows(data_dir, "metric_points")
    point_names = [(point["tags"] or {}).get("metricsTag") for point in points]
    rows = collect_rows(analyses.metric_name_templates(spark, data_dir))
    assert (
        len(rows)
        < sum(row["n_names"] for row in rows)
        == len({*observed_names, *point_names} - {None})
    )
    assert sum(row["n_observations"] for row in rows) == len(
        observed_names
    ) - observed_names.count(None)
    assert sum(row["n_points"] for row in rows) == len(point_names) - point_names.count(
        None
    )


def test_templates_group_registered_names_and_expose_high_cardinality(spark, large_dir):
    series = {
        (row["registry_id"], row["metric_name"])
        for row in read_stored_rows(large_dir, "metric_registrations")
        if row["metric_name"] is not None
    }
    rows = analyses.runaway_name_templates(spark, large_dir).collect()
    by_template = {row.template: row for row in rows}
    series_counts = sorted(row.n_series for row in by_template.values())
    assert sum(series_counts) == len(series) and sum(series_counts[-150:]) > 0.99 * len(
        series
    )
    assert (
        by_template["*.driver.account.*.session.*.openCursors"].most_in_one_registry
        > 20
    )
    assert by_template["*.*.codec.utf8.calls"].most_in_one_registry == 1
