"""Latency across processes, applications and runs, from the raw timer samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricframes.analytics.fleet import (
    TASK_RUN_TIME,
    filter_executors,
    filter_app_registries,
    select_samples,
)
from metricframes.functions.names import short_name
from metricframes.functions.times import HOUR, MINUTE, window_start
from metricframes.functions.units import NANOS_PER_MILLISECOND, as_milliseconds
from metricframes.model import TIMER
from metricframes.operators.distributions import describe, describe_groups
from metricframes.operators.sequences import order_groups, previous_value
from metricframes.operators.skew import join_skewed, split_by_size
from metricframes.sources.folders import checkpoint


def compute_app_timer_percentiles(
    observations: DataFrame, registries: DataFrame
) -> DataFrame:
    """Compute exact latency percentiles per application, timer and minute, in milliseconds.

    Percentiles of separate processes cannot be combined, so their samples are pooled.
    """
    app_registries = filter_app_registries(registries).select("registry_id", "app_id")
    samples = _select_samples_by_short_name(observations).join(
        app_registries, "registry_id"
    )
    keys = ["app_id", "short_name", "minute_start"]
    stats = describe(
        samples.withColumn("minute_start", window_start("ts", MINUTE)).drop("ts"),
        keys,
        F.count_distinct("registry_id").alias("n_registries"),
    )
    return stats.select(
        *keys,
        "n_samples",
        "n_registries",
        *as_milliseconds("mean", "max", "p50", "p95", "p99"),
    )


def summarise_timer_windows(observations: DataFrame, window: int) -> DataFrame:
    """Summarise each timer's distribution, in nanoseconds, per non-empty window."""
    samples = select_samples(observations, TIMER).withColumn(
        "window_start", window_start("ts", window)
    )
    return describe(samples.drop("ts"), ["registry_id", "metric_name", "window_start"])


def slowest_timers(
    observations: DataFrame, top_n: int = 10, min_samples: int = 20
) -> DataFrame:
    """Return the ``top_n`` timer series with the highest 99th percentile in each hour."""
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("p99"), "registry_id", "metric_name"
    )
    return (
        summarise_timer_windows(observations, HOUR)
        .where(F.col("n_samples") >= min_samples)
        .withColumnRenamed("window_start", "hour_start")
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select(
            "hour_start",
            "position",
            "registry_id",
            "metric_name",
            "n_samples",
            *as_milliseconds("p99"),
        )
    )


def detect_straggler_executors(
    observations: DataFrame,
    registries: DataFrame,
    slowdown_factor: float = 2,
    min_samples: int = 5,
    min_executors: int = 3,
) -> DataFrame:
    """Compare each executor's median task time with its application's median of those medians."""
    executors = filter_app_registries(filter_executors(registries)).select(
        "registry_id", "app_id", "node_name"
    )
    samples = select_samples(observations, TIMER).where(
        F.col("metric_name").endswith(TASK_RUN_TIME)
    )
    executor_medians = checkpoint(
        describe(samples.select("registry_id", "seq", "value"), ["registry_id"])
        .where(F.col("n_samples") >= min_samples)
        .selectExpr("registry_id", "n_samples", "p50 as value")
        .join(executors, "registry_id")
    )
    app_medians = (
        describe_groups(split_by_size(executor_medians, ["app_id"]), ["app_id"])
        .where(F.col("n_samples") >= min_executors)
        .selectExpr("app_id", "p50 as app_median")
    )
    return join_skewed(executor_medians, app_medians, ["app_id"]).select(
        *executors.columns,
        "n_samples",
        (F.col("value") / NANOS_PER_MILLISECOND).alias("median_ms"),
        (F.col("app_median") / NANOS_PER_MILLISECOND).alias("app_median_ms"),
        (F.col("value") > F.col("app_median") * float(slowdown_factor)).alias(
            "is_straggler"
        ),
    )


def build_latency_heatmap(
    observations: DataFrame, window: int = 5 * MINUTE
) -> DataFrame:
    """Count samples across the fleet by timer, window and duration bucket.

    Bucket ``k`` holds durations up to ``2 ** k`` microseconds, excluding those in lower buckets.
    """
    keys = ["short_name", "window_start"]
    bucket = F.expr("if(value <= 1000, 0, length(bin((value - 1) div 1000))) as bucket")
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("n_samples").over(group_window.orderBy("bucket"))
    return (
        _select_samples_by_short_name(observations)
        .select(
            "seq",
            "short_name",
            window_start("ts", window).alias("window_start"),
            bucket,
        )
        .distinct()
        .groupBy(*keys, "bucket")
        .agg(F.count("*").alias("n_samples"))
        .withColumn(
            "share_within", cumulative_count / F.sum("n_samples").over(group_window)
        )
    )


def score_timer_anomalies(
    observations: DataFrame, threshold: float = 5, min_minutes: int = 8
) -> DataFrame:
    """Score each minute's median against its timer's baseline, in median absolute deviations.

    Baseline and spread are exact medians, computed without collecting a long series in one task.
    """
    series_keys = ["registry_id", "metric_name"]

    def with_median(df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
        values = df.selectExpr(*series_keys, "minute_start", f"{value_expr} as value")
        medians = describe(values, series_keys).where(F.col("n_samples") >= min_minutes)
        return join_skewed(
            df, medians.selectExpr(*series_keys, f"p50 as {output_col}"), series_keys
        )

    minute_medians = summarise_timer_windows(observations, MINUTE).selectExpr(
        *series_keys, "window_start as minute_start", "p50 as median_nanos"
    )
    with_baseline = checkpoint(
        with_median(checkpoint(minute_medians), "median_nanos", "baseline_nanos")
    )
    return (
        with_median(with_baseline, "abs(median_nanos - baseline_nanos)", "spread_nanos")
        .selectExpr(
            "*", "try_divide(median_nanos - baseline_nanos, spread_nanos) as score"
        )
        .withColumn("is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False)))
    )


def compare_run_over_run_latency(
    observations: DataFrame, registries: DataFrame
) -> DataFrame:
    """Compare each run's 95th percentile per timer with that of the application's previous run."""
    run_keys = ["app_name", "app_id"]
    app_registries = filter_app_registries(registries).where("app_name is not null")
    runs = app_registries.groupBy(*run_keys).agg(F.min("started_at").alias("run_start"))
    samples = _select_samples_by_short_name(observations).join(
        app_registries.select("registry_id", *run_keys), "registry_id"
    )
    latencies = (
        describe(
            samples.select(*run_keys, "short_name", "seq", "value"),
            [*run_keys, "short_name"],
        )
        .select(*run_keys, "short_name", "n_samples", *as_milliseconds("p95"))
        .join(runs, run_keys)
    )
    app_groups = split_by_size(latencies, ["app_name"], measured_on=app_registries)
    return (
        order_groups(app_groups.subdivided_by("short_name"), "run_start", "app_id")
        .scan(before=previous_value(F.struct("app_id", "p95")))
        .rows()
        .selectExpr(
            *run_keys,
            "short_name",
            "n_samples",
            "p95",
            "before.app_id as previous_app_id",
            "before.p95 as previous_p95",
            "try_divide(p95, before.p95) as ratio",
        )
    )


def _select_samples_by_short_name(observations: DataFrame) -> DataFrame:
    samples = select_samples(observations, TIMER)
    return samples.withColumn("short_name", short_name(F.col("metric_name"))).drop(
        "metric_name"
    )
