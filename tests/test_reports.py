"""Test the five summary kinds against worked examples and a pure-Python reference."""

import math
from collections import Counter
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pytest import approx

import metricframes as mf
from metricframes.model import DISTRIBUTION_FIELDS, MOVING_RATES, QUANTILES
from tests.builders import (
    START_MILLIS,
    at,
    observations,
    collect_rows,
    seconds_since_start,
)
from tests.comparison import assert_same_rows

ALL_KINDS = [
    (1, "gauge", "jvm.heap.used", 100),
    (4, "gauge", "jvm.heap.used", 120),
    (4, "gauge", "jvm.heap.used", 110),
    (2, "gauge", "jvm.heap.usage", 0.5),
    (12, "gauge", "jvm.heap.usage", math.nan),
    (3, "gauge", "state", "RUNNING"),
    (3, "gauge", "healthy", True),
    (1, "counter", "jobs.active", 3),
    (6, "counter", "jobs.active", -1),
    (10, "counter", "jobs.active", 5),
    *[(2, "histogram", "batch.rows", value) for value in (1, 2, 3, 4)],
    (1, "meter", "requests", 10),
    (7, "meter", "requests", 5),
    *[(2, "timer", "rpc", nanos) for nanos in (1_500_000, 4_500_000, -1)],
]


def field_history(rows: list[dict], name: str, field: str) -> list:
    series = [row for row in rows if row["metric_name"] == name]
    return [row[field] for row in sorted(series, key=lambda row: row["report_time"])]


@pytest.fixture(scope="module")
def example(spark):
    return observations(spark, ALL_KINDS)


@pytest.fixture(scope="module")
def three_reports(example):
    return collect_rows(mf.periodic_report(example, end=at(30)))


@pytest.mark.parametrize(
    ("name", "field", "expected"),
    [
        ("jvm.heap.used", "value_long", [110, 110, 110]),
        ("jvm.heap.usage", "value_double", [0.5, None, None]),
        ("state", "value_string", ["RUNNING"] * 3),
        ("healthy", "value_bool", [True] * 3),
        ("jobs.active", "count", [2, 7, 7]),
        ("jobs.active", "value_long", [None] * 3),
        ("batch.rows", "min_long", [1] * 3),
        ("batch.rows", "stddev", [1.118034] * 3),
        ("batch.rows", "p50", [3.0] * 3),
        ("batch.rows", "m1_rate", [None] * 3),
        ("requests", "mean_rate", [1.5, 0.75, 0.5]),
        ("requests", "m1_rate", [1.920044, 1.625283, 1.375772]),
        ("requests", "m5_rate", [1.983471, 1.918446, 1.855551]),
        ("requests", "m15_rate", [1.994460, 1.972422, 1.950627]),
        ("requests", "rate_unit", ["events/second"] * 3),
        ("rpc", "count", [2] * 3),
        ("rpc", "mean", [3.0] * 3),
        ("rpc", "p50", [4.5] * 3),
        ("rpc", "m1_rate", [0.368018, 0.311520, 0.263696]),
        ("rpc", "rate_unit", ["calls/second"] * 3),
        ("rpc", "duration_unit", ["milliseconds"] * 3),
    ],
)
def test_worked_example(three_reports, name, field, expected):
    assert len(three_reports) == 24
    assert field_history(three_reports, name, field) == approx(expected, abs=1e-6)


def test_snapshot_matches_periodic_report_at_same_tick(example):
    periodic = mf.periodic_report(example, end=at(30))
    at_tick = periodic.where(periodic.report_time == at(20))
    assert_same_rows(mf.snapshot(example, at(20)).toArrow(), at_tick.toArrow())


def test_snapshot_defaults_to_current_time(example):
    rows = collect_rows(mf.snapshot(example))
    assert len(rows) == 8
    assert len({row["report_time"] for row in rows}) == 1


def test_empty_window_keeps_count_and_zeroes_statistics(example):
    rows = collect_rows(
        mf.histogram_summary(example, mf.ticks(example, end=at(30)), "window")
    )
    assert field_history(rows, "batch.rows", "count") == [4, 4, 4]
    assert field_history(rows, "batch.rows", "max") == [4, 0, 0]


@pytest.mark.parametrize(("span_seconds", "largest"), [(8, 4.0), (7.999999, 0.0)])
def test_snapshot_window_start_is_inclusive(example, span_seconds, largest):
    options = mf.ReportOptions(scope="window", span_seconds=span_seconds)
    rows = collect_rows(mf.snapshot(example, at(10), options))
    assert field_history(rows, "batch.rows", "max") == [largest]
    assert field_history(rows, "requests", "max") == [None]


def test_units_rescale_rates_and_durations_but_not_counts(example):
    schedule = mf.ticks(example, end=at(10))
    direct = mf.timer_summary(
        example, schedule, rate_unit="MINUTES", duration_unit="Seconds"
    )
    [timer] = collect_rows(direct)
    assert (timer["count"], timer["mean_rate"], timer["max"]) == (
        2,
        approx(12),
        approx(0.0045),
    )
    assert (timer["rate_unit"], timer["duration_unit"]) == ("calls/minute", "seconds")

    converted = mf.convert_durations(
        mf.convert_rates(mf.timer_summary(example, schedule), "minutes"), "seconds"
    )
    assert_same_rows(converted.drop("converted").toArrow(), direct.toArrow())


@pytest.mark.parametrize(
    "choice",
    [
        lambda: mf.ReportOptions(kinds=["summary"]),
        lambda: mf.ReportOptions(kinds=[]),
        lambda: mf.ReportOptions(scope="recent"),
        lambda: mf.ReportOptions(scope="window"),
        lambda: mf.ReportOptions(rate_unit="second"),
        lambda: mf.ReportOptions(duration_unit="weeks"),
        lambda: mf.ticks(None, 999, "milliseconds"),
        lambda: mf.ticks(None, -10),
    ],
)
def test_invalid_options_are_rejected_before_reading_data(choice):
    with pytest.raises(ValueError):
        choice()


def reference_distribution(samples: list[tuple[int, int]]) -> dict:
    samples = sorted(samples)
    total_weight = sum(weight for _, weight in samples)
    mean = sum(value * weight for value, weight in samples) / total_weight
    sum_squared_deviations = sum(
        (value - mean) ** 2 * weight for value, weight in samples
    )
    fields = {"min": samples[0][0], "max": samples[-1][0], "mean": mean}
    fields["stddev"] = math.sqrt(sum_squared_deviations / total_weight)
    cumulative_weight = 0
    for value, weight in samples:
        cumulative_weight += weight
        for name, permille in QUANTILES.items():
            if cumulative_weight * 1_000 > permille * total_weight:
                fields.setdefault(name, value)
    return fields


def reference_decayed_distribution(
    samples: list[tuple[float, int]], tick: float
) -> dict:
    prior_samples = [
        (math.floor(time), value) for time, value in samples if time < tick
    ]
    latest_second = max(second for second, _ in prior_samples)
    ages = [(latest_second - second, value) for second, value in prior_samples]
    return reference_distribution(
        [(v, round(1e6 * math.exp(-0.015 * a))) for a, v in ages if a <= 900]
    )


@pytest.mark.parametrize(
    ("samples", "scope", "mean", "stddev", "quantiles"),
    [
        ([(0, 7)], "decayed", 7, 0, [7] * 6),
        (
            [(0, value) for value in range(1, 1_001)],
            "lifetime",
            500.5,
            288.674990,
            [501, 751, 951, 981, 991, 1_000],
        ),
        ([(0, 100), (0, 100), (60, 10)], "lifetime", 70, 42.426407, [100] * 6),
        (
            [(0, 100), (0, 100), (60, 10)],
            "decayed",
            50.362355,
            44.760387,
            [10] + [100] * 5,
        ),
    ],
)
def test_distributions_match_worked_examples(
    spark, samples, scope, mean, stddev, quantiles
):
    df = observations(
        spark, [(time, "histogram", "h", value) for time, value in samples]
    )
    [row] = collect_rows(
        mf.snapshot(df, at(70), mf.ReportOptions(["histogram"], scope))
    )
    assert (row["mean"], row["stddev"]) == approx((mean, stddev))
    assert [row[name] for name in QUANTILES] == quantiles


def test_decayed_distributions_handle_all_magnitudes_before_epoch(
    spark, configure, either_plan
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = Random(1)
    before_epoch = -START_MILLIS // 1_000 - 2_000
    generators = {
        "wide": lambda: rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(64)),
        "narrow": lambda: 10**12 + rng.randrange(10**6),
        "ends": lambda: rng.choice([-(2**63), 2**63 - 1, -129, -128, -1, 0, 127, 128]),
    }
    times = [before_epoch + time for time in (0, 900.9, 901, *range(1_500, 4_500, 37))]
    samples = {
        name: [(time, gen()) for time in times * 3] for name, gen in generators.items()
    }
    df = observations(
        spark,
        [(time, "histogram", name, v) for name in samples for time, v in samples[name]],
    )
    rows = collect_rows(mf.histogram_summary(df, mf.ticks(df, 17)))
    assert len(rows) > 750
    for row in rows:
        expected = reference_decayed_distribution(
            samples[row["metric_name"]], seconds_since_start(row["report_time"])
        )
        assert (row["min"], row["max"]) == (expected["min"], expected["max"])
        assert [row[name] for name in QUANTILES] == [
            float(expected[name]) for name in QUANTILES
        ]
        assert {name: row[name] for name in DISTRIBUTION_FIELDS} == approx(
            expected, rel=1e-8
        )


def reference_rates(
    marks: list[tuple[float, int]], last_tick: float, tau: int
) -> dict[int, float]:
    """Return the moving rate after each five-second slot, using the EWMA recurrence directly."""
    slot_counts = Counter()
    for time, n in marks:
        slot_counts[int(time // 5)] += n
    first_slot = min(slot_counts)
    decay = math.exp(-5 / tau)
    rates = {first_slot: slot_counts[first_slot] / 5}
    for slot in range(first_slot + 1, int(last_tick // 5)):
        rates[slot] = decay * rates[slot - 1] + (1 - decay) * slot_counts[slot] / 5
    return rates


def assert_rates_match_reference(
    spark, marks: list[tuple[float, int]], period: int
) -> None:
    df = observations(spark, [(time, "meter", "m", n) for time, n in marks])
    rows = collect_rows(mf.meter_summary(df, mf.ticks(df, period)))
    ticks = [seconds_since_start(row["report_time"]) for row in rows]
    for name, tau in MOVING_RATES.items():
        rates = reference_rates(marks, max(ticks), tau)
        expected = [rates.get(tick // 5 - 1, 0) for tick in ticks]
        assert [row[name] for row in rows] == approx(expected, rel=1e-9, abs=1e-11)


def test_rates_match_reference_over_thirty_days(spark):
    rng = Random(2)
    days = [0, 1, 2, 9, 10, 29]
    times = [86_400 * (rng.choice(days) + rng.random()) for _ in range(900)]
    marks = [(time, rng.randrange(9)) for time in times]
    assert_rates_match_reference(spark, marks, period=600)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    marks=st.lists(
        st.tuples(st.integers(0, 200), st.integers(-50, 50)), min_size=1, max_size=30
    ),
    period=st.sampled_from([1, 2, 5, 7, 12, 60]),
)
def test_rates_match_reference_for_any_period(spark, marks, period):
    assert_rates_match_reference(spark, marks, period)


def test_nanosecond_period_is_not_rounded(spark):
    df = observations(spark, [(1, "counter", "c", 1), (1.000001, "counter", "c", 10)])
    timetable = spark.createDataFrame(
        [(1, at(0), at(3), 1_000_000_001)],
        "registry_id bigint, started_at timestamp, stopped_at timestamp, period_nanos bigint",
    )
    rows = collect_rows(mf.counter_summary(df, mf.Timetable(timetable)))
    assert field_history(rows, "c", "count") == [1, 11]
