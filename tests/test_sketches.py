"""Test that approximate jobs stay within their error bounds relative to exact results."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from metricframes.analytics.sketches import sample_decaying_reservoirs
from metricframes.model import KINDS
from metricframes.plans import analyses, load_result_sql
from tests.builders import (
    arrow_table,
    observation,
    observations,
    collect_rows,
    read_stored_rows,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a dataset with far more samples and metric names than any sketch can retain."""
    rng = Random(3)
    output_dir = tmp_path_factory.mktemp("busy")
    rows = []
    for seq in range(0, 180_000, 3):
        seconds = seq / 20
        rows.append(
            observation(seq, seconds, "timer", "t", int(rng.lognormvariate(14, 2)))
        )
        rows.append(
            observation(seq + 1, seconds, "histogram", "h", seq - rng.randrange(9_999))
        )
        name = f"name-{int(rng.paretovariate(0.5)) if seq % 2 else seq}"
        rows.append(observation(seq + 2, seconds, "gauge", name, 1))
    pq.write_table(
        arrow_table("observations", rows), output_dir / "observations.parquet"
    )
    return str(output_dir)


@pytest.fixture(params=["awkward_dir", "busy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_valid_samples(data_dir: str, *kinds: str) -> list[dict]:
    rows = {
        row["seq"]: row for row in read_stored_rows(data_dir, "observations")
    }.values()
    return [
        row
        for row in rows
        if row["kind"] in kinds
        and None not in (row["ts"], row["metric_name"], row["value_long"])
        and (row["kind"] != "timer" or row["value_long"] >= 0)
    ]


def hour_of(row: dict):
    return row["ts"].replace(minute=0, second=0, microsecond=0)


def assert_within_rank_error(
    row: dict, values: list, quantiles: dict[str, float], rank_error: float
) -> None:
    values, n = sorted(values), len(values)
    assert (row["n_samples"], row["min"], row["max"]) == (n, values[0], values[-1])
    for name, quantile in quantiles.items():
        min_rank = min(max(math.floor((quantile - rank_error) * n), 1), n)
        max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
        assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]
    assert [row[name] for name in quantiles] == sorted(row[name] for name in quantiles)


def test_timer_percentiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in read_valid_samples(data_dir, "timer"):
        groups[row["registry_id"], row["metric_name"], hour_of(row)].append(
            row["value_long"] / 1e6
        )
    rows = collect_rows(analyses.approx_timer_percentiles(spark, data_dir))
    assert len(rows) == len(groups)
    quantiles = {
        "p50": 0.5,
        "p75": 0.75,
        "p95": 0.95,
        "p98": 0.98,
        "p99": 0.99,
        "p999": 0.999,
    }
    for row in rows:
        values = groups[row["registry_id"], row["metric_name"], row["hour_start"]]
        assert_within_rank_error(row, values, quantiles, 0.001)


def test_merged_sketches_are_within_size_and_rank_error_bounds(
    spark, data_dir, tmp_path
):
    groups = defaultdict(list)
    for row in read_valid_samples(data_dir, "histogram"):
        parts = row["metric_name"].split(".", 2)
        name = (
            parts[2]
            if len(parts) == 3 and parts[0].startswith("app-")
            else row["metric_name"]
        )
        groups[name, row["ts"].date()].append(row)
    rows = collect_rows(
        analyses.mergeable_histogram_rollup(spark, data_dir, str(tmp_path))
    )
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row["short_name"], row["sample_day"]]
        assert row["n_hours"] == len(set(map(hour_of, group)))
        values = [sample["value_long"] for sample in group]
        assert_within_rank_error(
            row, values, {"p50": 0.5, "p95": 0.95, "p99": 0.99}, 0.02
        )
    assert (
        max(map(len, pq.read_table(tmp_path / "sketches")["sketch"].to_pylist()))
        < 25_000
    )


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    names = defaultdict(set)
    for row in read_stored_rows(data_dir, "observations"):
        if row["kind"] in KINDS and None not in (row["ts"], row["metric_name"]):
            names[row["kind"], hour_of(row)].add(row["metric_name"])
    rows = collect_rows(analyses.approx_series_cardinality(spark, data_dir))
    assert len(rows) == len(names)
    for row in rows:
        kind, hour = row["kind"], row["hour_start"]
        cumulative = set().union(
            *(v for (k, h), v in names.items() if k == kind and h <= hour)
        )
        assert row["names_in_hour"] == pytest.approx(len(names[kind, hour]), rel=0.05)
        assert row["names_so_far"] == pytest.approx(len(cumulative), rel=0.05)


def test_finds_heavy_hitters_among_many_infrequent_names(spark, busy_dir):
    expected = run_sql(load_result_sql("heavy_metric_names"), busy_dir)
    assert expected.num_rows > 5
    assert_same_rows(analyses.heavy_metric_names(spark, busy_dir).toArrow(), expected)


def test_reservoirs_fill_to_capacity_with_recent_unmodified_rows(
    spark, data_dir, either_plan
):
    series = defaultdict(list)
    for row in read_valid_samples(data_dir, "histogram", "timer"):
        series[row["registry_id"], row["kind"], row["metric_name"]].append(row)
    sampled_rows = collect_rows(analyses.decaying_reservoir_sample(spark, data_dir))
    sampled_by_seq = {row["seq"]: row for row in sampled_rows}
    assert len(sampled_rows) == sum(min(len(rows), 1_028) for rows in series.values())
    for rows in series.values():
        reservoir = [row for row in rows if row["seq"] in sampled_by_seq]
        assert len(reservoir) == min(len(rows), 1_028)
        assert all(
            sampled_by_seq[row["seq"]].items() <= row.items() for row in reservoir
        )
        oldest_sampled_time = min(row["ts"] for row in reservoir)
        dropped_times = [row["ts"] for row in rows if row["seq"] not in sampled_by_seq]
        offset_seconds = [
            (time - oldest_sampled_time).total_seconds() for time in dropped_times
        ]
        assert max(offset_seconds, default=0) <= 2_400


def test_reservoir_recency_bias_matches_weighted_sampling(spark):
    times, size = np.arange(4_000) / 10, 500
    weights = np.exp(0.015 * times)
    rng = np.random.default_rng(0)
    samples = [
        rng.choice(times, size, False, weights / weights.sum()) for _ in range(200)
    ]
    reference_n_older = [np.sum(sample < times[-size]) for sample in samples]

    df = observations(spark, [(float(time), "histogram", "h", 1) for time in times])
    sampled_seqs = sorted(
        row["seq"] for row in collect_rows(sample_decaying_reservoirs(df, size))
    )
    actual_n_older = sum(seq <= len(times) - size for seq in sampled_seqs)
    assert abs(actual_n_older - np.mean(reference_n_older)) < 4 * np.std(
        reference_n_older
    )
    resampled_rows = collect_rows(sample_decaying_reservoirs(df.repartition(7), size))
    assert sorted(row["seq"] for row in resampled_rows) == sampled_seqs
