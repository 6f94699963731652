import math
import sys

import pytest
from pyspark.sql import functions as F

import metricframes as mf
from tests.builders import at, observations, collect_rows


def test_replaces_only_non_finite_gauge_readings(spark):
    valid_values = [0.0, -1.5, sys.float_info.max, 2**53 + 1, "NaN", False, None]
    updates = [
        (0, "gauge", "g", value)
        for value in [math.nan, math.inf, -math.inf, *valid_values]
    ]
    df = observations(spark, [*updates, (0, "counter", "c", math.inf)])
    cleaned = collect_rows(mf.sanitize_gauges(df))
    assert [row.pop("was_replaced") for row in cleaned] == [True] * 3 + [False] * 8
    assert [row["value_double"] for row in cleaned[:3]] == [None] * 3
    assert cleaned[3:] == collect_rows(df)[3:]


def test_splits_metric_names_at_last_dot(spark):
    expected = {
        "jvm.heap.used": ("jvm.heap", "used"),
        "uptime": ("uptime", "value"),
        "gc.Time": ("gc", "time_"),
        "gc.tİme": ("gc", "tİme"),
        "gc.time\n": ("gc", "time\n"),
        "time": ("time", "value"),
        "gc.tag": ("gc", "tag"),
        "a.": ("a", ""),
        ".a": ("", "a"),
        "": ("", "value"),
    }
    df = observations(spark, [(0, "gauge", name, 1) for name in expected])
    rows = collect_rows(mf.split_metric_names(df))
    assert {
        row["metric_name"]: (row["group_name"], row["field_key"]) for row in rows
    } == expected


def test_maps_arbitrary_dataframe_to_metrics(spark):
    log_df = spark.createDataFrame(
        [
            (1, at(1), "GET", 40, {}),
            (2, at(2), "GET", None, {"b": 2}),
            (3, None, "PUT", 9, {}),
        ],
        "id bigint, time timestamp, verb string, size int, extra map<string, int>",
    )
    metrics = [
        mf.Metric(
            "counter", F.concat(F.lit("bytes."), "verb"), F.col("time"), F.col("size")
        ),
        mf.Metric("gauge", "extra", F.col("time"), F.col("extra")),
    ]
    passthrough_cols = [F.expr("0L as registry_id"), F.col("id").alias("seq")]
    rows = collect_rows(
        mf.snapshot(mf.as_observations(log_df, metrics, passthrough_cols), at(5))
    )
    assert sorted(
        (row["metric_name"], row["count"], row["value_string"]) for row in rows
    ) == [
        ("bytes.GET", 40, None),
        ("extra", None, '{"b":2}'),
    ]


def test_rejects_unknown_metric_kind(spark):
    with pytest.raises(ValueError, match="unknown metric kind 'Timer'"):
        mf.Metric("Timer", "t", F.col("ts"), F.col("nanos"))
