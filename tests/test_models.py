"""Evaluate the models on held-out registries and check that saved models give the same scores."""

import json
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

import metricframes as mf
from metricframes.analytics import models
from metricframes.plans import learning
from tests.builders import at, observations, collect_rows, read_stored_rows, table
from tests.comparison import assert_same_rows


def load_saved_model(output_dir) -> tuple[PipelineModel, dict]:
    summary = json.loads((output_dir / "summary.json").read_text())
    return PipelineModel.load(str(output_dir / summary["model"])), summary


def read_fleet_tables(spark, data_dir: str):
    return [
        mf.read_table(spark, data_dir, name) for name in ("observations", "registries")
    ]


def executors(spark, exit_reasons: dict):
    common_fields = dict(process_role="executor", started_at=at(0))
    rows = [
        dict(registry_id=k, exit_reason=v, **common_fields)
        for k, v in exit_reasons.items()
    ]
    return table(spark, "registries", rows)


def test_forecast_beats_previous_minute_baseline_on_test_split(
    spark, large_dir, tmp_path
):
    result = learning.cpu_load_forecast(spark, large_dir, str(tmp_path))
    held_out = [row for row in collect_rows(result) if row["split"] == "test"]
    assert len(held_out) >= 1_000 and all(
        row["registry_id"] % 4 == 0 for row in held_out
    )

    def rmse(column: str) -> float:
        return math.sqrt(
            np.mean([(row[column] - row["actual"]) ** 2 for row in held_out])
        )

    model, summary = load_saved_model(tmp_path)
    assert rmse("predicted") < rmse("previous")
    assert summary["test_rmse"] == pytest.approx(rmse("predicted"))
    assert summary["previous_minute_rmse"] == pytest.approx(rmse("previous"))
    features = models.build_load_features(
        mf.read_table(spark, large_dir, "observations")
    )
    assert_same_rows(models.forecast_load(model, features).toArrow(), result.toArrow())


@pytest.mark.parametrize(("registry_id", "predicted"), [(4, 0.3), (5, 0.5)])
def test_forecast_requires_three_lags_and_handles_single_example(
    spark, registry_id, predicted
):
    loads = [
        (0, 0.1),
        (60, 0.2),
        (120, 0.3),
        (180, 0.4),
        (181, 0.6),
        (240, math.nan),
        (300, 0.9),
    ]
    updates = [
        (time, "gauge", "a.jvm.cpu.load", load, registry_id) for time, load in loads
    ]
    [row] = collect_rows(
        models.train_load_forecast(observations(spark, updates)).scored
    )
    assert (row["minute_start"], row["actual"], row["previous"]) == (at(180), 0.5, 0.3)
    assert row["predicted"] == pytest.approx(predicted)


def test_memory_risk_meets_auc_threshold_on_test_split(spark, large_dir, tmp_path):
    result = learning.executor_oom_model(spark, large_dir, str(tmp_path))
    rows = collect_rows(result)
    negative_scores, positive_scores = (
        np.array(
            [
                row["risk"]
                for row in rows
                if (row["split"], row["label"]) == ("test", label)
            ]
        )
        for label in (0, 1)
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    model, summary = load_saved_model(tmp_path)
    assert auc >= 0.85
    assert summary["test_area_under_roc"] == pytest.approx(auc)
    features = models.build_early_features(*read_fleet_tables(spark, large_dir))
    assert_same_rows(
        models.score_memory_risk(model, features).toArrow(), result.toArrow()
    )


def test_memory_features_use_only_first_two_minutes(spark):
    early = [(time, "gauge", "a.jvm.heap.used", time) for time in (10, 60, 119)]
    later = [
        (120, "gauge", "a.jvm.heap.used", 10**9),
        (120, "gauge", "a.jvm.heap.max", 10**9),
    ]
    features = [
        models.build_early_features(
            observations(spark, updates), executors(spark, {1: reason})
        ).first()
        for updates, reason in ((early, "finished"), (early + later, "out_of_memory"))
    ]
    assert features[0].features == features[1].features


def test_risk_is_constant_when_training_data_has_one_class(spark):
    registries = executors(
        spark, {1: "finished", 2: None, 4: "out_of_memory", 5: "preempted"}
    )
    rows = collect_rows(
        models.train_memory_risk(observations(spark, []), registries).scored
    )
    assert sorted(tuple(row.values()) for row in rows) == [
        (1, "train", 0, 0.5),
        (2, "unlabelled", None, 0.5),
        (4, "test", 1, 0.5),
        (5, "train", 0, 0.5),
    ]


def test_edge_case_rows_get_finite_scores(spark, awkward_dir):
    risks = [
        row["risk"]
        for row in collect_rows(learning.executor_oom_model(spark, awkward_dir))
    ]
    roles = [row["process_role"] for row in read_stored_rows(awkward_dir, "registries")]
    assert len(risks) == roles.count("executor") and all(
        0 <= risk <= 1 for risk in risks
    )
    forecasts = collect_rows(learning.cpu_load_forecast(spark, awkward_dir))
    assert forecasts and all(math.isfinite(row["predicted"]) for row in forecasts)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "large_dir"])
def test_profile_clustering_converges(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    result = learning.executor_profiles(spark, data_dir, str(tmp_path))
    rows = collect_rows(result)
    points = np.array([[row[name] for name in models.PROFILE_FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = np.array([row["cluster"] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert np.square(points - centroids[clusters]).sum() <= np.square(points).sum() / 2
    rescored = load_saved_model(tmp_path)[0].transform(
        models.build_workload_features(*read_fleet_tables(spark, data_dir))
    )
    assert_same_rows(rescored.select(*result.columns).toArrow(), result.toArrow())


@pytest.mark.parametrize(
    ("loads", "n_clusters"),
    [([0.5] * 3, 1), ([0.1, 0.1, 0.7], 2), ([0.1] * 60 + [0.100001, 0.100002, 0.9], 4)],
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, loads, n_clusters):
    updates = []
    for registry_id, load in enumerate(loads):
        updates += [
            (0, "gauge", "a.jvm.cpu.load", load, registry_id),
            (0, "gauge", "a.jvm.heap.used", 30, registry_id),
            (0, "gauge", "a.jvm.heap.max", 60, registry_id),
            (1, "gauge", "a.jvm.heap.max", -1, registry_id),
            (0, "histogram", "a.fetch.blockBytes", 8, registry_id),
        ]
    registries = executors(spark, dict.fromkeys(range(len(loads) + 1)))
    rows = collect_rows(
        models.train_profiles(observations(spark, updates), registries).scored
    )
    assert [(row["heap_share"], row["fetch_bytes"]) for row in rows] == [
        (0.5, 8)
    ] * len(loads)
    assert {row["cluster"] for row in rows} == set(range(n_clusters))
