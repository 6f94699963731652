"""Heap usage and garbage collection analytics based on the JVM gauges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframes.analytics.fleet import (
    GC_TIME,
    HEAP_MAX,
    HEAP_USED,
    filter_executors,
    filter_app_registries,
)
from metricframes.functions.times import (
    MILLISECOND,
    SECOND,
    micros_between,
    seconds_between,
    window_number,
    window_time,
)
from metricframes.model import GAUGE
from metricframes.operators.observations import filter_valid
from metricframes.operators.sequences import explode_range, order_groups, previous_value
from metricframes.operators.skew import join_skewed, split_by_size


def compute_app_heap_totals(
    observations: DataFrame, registries: DataFrame, period: int = 10 * SECOND
) -> DataFrame:
    """Sum heap usage across each application's live executors at every tick.

    An executor's latest reading is forward-filled until the executor stops or, if the stop time
    is unknown, until the first tick after its last reading.
    """
    executors = filter_app_registries(filter_executors(registries)).select(
        "registry_id", "app_id", window_number("stopped_at", period).alias("last_step")
    )
    step_window = Window.partitionBy("registry_id").orderBy("step")
    intervals = (
        _select_integer_readings(observations, F.col("metric_name").endswith(HEAP_USED))
        .groupBy("registry_id", (window_number("ts", period) + 1).alias("step"))
        .agg(F.max_by("value_long", F.struct("ts", "seq")).alias("bytes"))
        .withColumn("next_step", F.lead("step").over(step_window))
        .join(executors, "registry_id")
    )
    end_step = F.expr("coalesce(least(next_step - 1, last_step), step)")
    return (
        explode_range(
            intervals, "step", F.col("step"), end_step, spread_by=["registry_id"]
        )
        .groupBy("app_id", window_time("step", period).alias("report_time"))
        .agg(
            F.count("*").alias("n_executors"),
            F.try_sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_bytes"),
        )
    )


def compute_heap_headroom(
    observations: DataFrame, registries: DataFrame, usage_threshold: float = 0.9
) -> DataFrame:
    """Summarise each process's heap usage as a fraction of the limit in effect at each reading."""
    metric_name = F.col("metric_name")
    is_usage = metric_name.endswith(HEAP_USED)
    readings = _select_integer_readings(
        observations, is_usage | metric_name.endswith(HEAP_MAX)
    ).select("registry_id", "ts", is_usage.alias("is_usage"), "seq", "value_long")
    registry_groups = split_by_size(readings, ["registry_id"]).without_copies()
    return (
        order_groups(registry_groups, "ts", "is_usage", "seq")
        .scan(heap_limit=previous_value(F.expr("if(is_usage, null, value_long)")))
        .rows()
        .where("is_usage and heap_limit > 0")
        .selectExpr("registry_id", "ts", "value_long / heap_limit as share")
        .groupBy("registry_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("share").alias("mean_share"),
            F.max("share").alias("peak_share"),
            F.expr("min_by(ts, struct(-share, ts)) as peak_ts"),
            F.count_if(F.col("share") > usage_threshold).alias("n_tight"),
        )
        .join(registries.select("registry_id", "app_name"), "registry_id", "left")
        .selectExpr("registry_id", "app_name", "* except (registry_id, app_name)")
    )


def compute_gc_overhead(observations: DataFrame, registries: DataFrame) -> DataFrame:
    """Compute the fraction of time each application spends in garbage collection.

    The gauge reports cumulative milliseconds; a decrease indicates a counter reset.
    """
    gc_readings = _select_integer_readings(
        observations, F.col("metric_name").endswith(GC_TIME)
    )
    series = split_by_size(
        gc_readings.where("value_long >= 0"), ["registry_id", "metric_name"]
    )
    return (
        order_groups(series.without_copies(), "ts", "seq")
        .scan(before=previous_value(F.struct("ts", "value_long")))
        .rows()
        .selectExpr("*", "value_long - before.value_long as rise")
        .groupBy("registry_id", "metric_name")
        .agg(
            F.expr("count_if(rise < 0) as n_restarts"),
            F.expr("try_sum(if(rise < 0, value_long, zeroifnull(rise))) as gc_ms"),
            micros_between(F.min("ts"), F.max("ts")).alias("micros"),
        )
        .join(
            filter_app_registries(registries).select("registry_id", "app_id"),
            "registry_id",
        )
        .groupBy("app_id")
        .agg(
            F.count("*").alias("n_series"),
            F.sum("n_restarts").alias("n_restarts"),
            F.try_sum("gc_ms").alias("gc_ms"),
            (F.sum(F.col("micros").cast("double")) / MILLISECOND).alias("observed_ms"),
        )
        .selectExpr("*", "try_divide(gc_ms, observed_ms) as gc_share")
    )


def fit_heap_growth_trend(observations: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a least-squares line to each process's heap usage over time to detect memory leaks.

    Times and sizes are first made relative to each process's last timestamp and minimum size,
    to avoid losing precision on large values.
    """
    metric_name = F.col("metric_name")
    readings = _select_integer_readings(
        observations, metric_name.endswith(HEAP_USED) | (metric_name == HEAP_USED[1:])
    )
    offsets = (
        readings.groupBy("registry_id")
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.min("value_long").alias("low"),
        )
        .where("first < last")
    )
    seconds = seconds_between("last", "ts")
    growth = F.expr("double(cast(value_long as decimal(20)) - low)")
    return (
        join_skewed(readings.drop("metric_name").distinct(), offsets, ["registry_id"])
        .groupBy("registry_id", "low")
        .agg(
            F.count("*").alias("n_readings"),
            F.regr_slope(growth, seconds).alias("slope"),
            F.regr_intercept(growth, seconds).alias("intercept"),
            F.try_divide(F.var_pop(seconds), F.var_pop(growth)).alias("variance_ratio"),
        )
        .where(F.col("n_readings") >= min_readings)
        .selectExpr(
            "registry_id",
            "n_readings",
            "slope as bytes_per_second",
            "low + intercept as fitted_last_bytes",
            "slope * slope * variance_ratio as r_squared",
        )
    )


def _select_integer_readings(observations: DataFrame, condition: Column) -> DataFrame:
    gauges = filter_valid(observations, GAUGE).where(
        condition & F.isnotnull("value_long")
    )
    return gauges.select("registry_id", "metric_name", "ts", "seq", "value_long")
