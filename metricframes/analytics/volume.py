"""Volume, cardinality and growth of the collected series and metric names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricframes.functions.names import name_tags, segments, short_name
from metricframes.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    seconds_between,
    window_number,
    window_time,
)
from metricframes.model import SERIES_KEYS
from metricframes.operators.observations import filter_identified
from metricframes.operators.schedules import PeriodicSchedule, latest_times
from metricframes.operators.sequences import explode_range, order_groups, previous_value
from metricframes.operators.skew import join_skewed, split_by_size


def build_series_catalog(
    observations: DataFrame, late_seconds: float = 10
) -> DataFrame:
    """Return one row per series with its volume, lifetime, longest gap and arrival delays."""
    identified = filter_identified(observations).select(
        *SERIES_KEYS, "ts", "seq", "received_at"
    )
    delay = seconds_between("ts", "received_at")
    catalog = (
        order_groups(
            split_by_size(identified, SERIES_KEYS).without_copies(), "ts", "seq"
        )
        .scan(before=previous_value(F.col("ts")))
        .rows()
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max(seconds_between("before", "ts")).alias("longest_pause_seconds"),
            F.max(delay).alias("max_delay_seconds"),
            F.count_if(delay > late_seconds).alias("n_late"),
        )
    )
    return join_skewed(catalog, latest_times(identified), ["registry_id"]).selectExpr(
        "* except (latest, max_delay_seconds, n_late)",
        f"(latest - unix_micros(last_ts)) / {SECOND} as idle_seconds",
        "max_delay_seconds",
        "n_late",
    )


def series_churn(observations: DataFrame, period: int = 10 * SECOND) -> DataFrame:
    """Compute hourly counts of points, peak active series, and new and retired series.

    Each series is an interval of reporting steps that increments the active count where it starts
    within an hour and decrements it where it ends, so individual steps are never materialised.
    """
    if HOUR % period:
        raise ValueError("the period must divide an hour")
    steps_per_hour = HOUR // period
    first_steps = (
        filter_identified(observations)
        .groupBy(*SERIES_KEYS)
        .agg((window_number(F.min("ts"), period) + 1).alias("first_step"))
    )
    intervals = PeriodicSchedule(period, latest_times(observations)).bound(first_steps)
    hourly_intervals = explode_range(
        intervals.groupBy("first_step", "last_step").agg(F.count("*").alias("n")),
        "hour",
        floor_div(F.col("first_step"), steps_per_hour),
        floor_div(F.col("last_step"), steps_per_hour),
    )
    deltas_expr = """inline(array(
        struct(enters as step, n as change, if(enters = first_step, n, 0) as new, 0L as retired),
        struct(leaves as step, -n as change, 0L as new, if(leaves > last_step, n, 0) as retired)
    ))"""
    return (
        hourly_intervals.selectExpr(
            "*",
            f"greatest(first_step, hour * {steps_per_hour}) as enters",
            f"least(last_step + 1, (hour + 1) * {steps_per_hour}) as leaves",
        )
        .selectExpr("hour", deltas_expr)
        .groupBy("hour", "step")
        .agg(*(F.sum(name).alias(name) for name in ("change", "new", "retired")))
        .withColumn(
            "live", F.sum("change").over(Window.partitionBy("hour").orderBy("step"))
        )
        .groupBy("hour")
        .agg(
            F.expr(f"sum(change * (hour * {steps_per_hour} - step)) as n_points"),
            F.max("live").alias("peak_live"),
            F.sum("new").alias("n_new"),
            F.sum("retired").alias("n_retired"),
        )
        # An unpartitioned window is safe here because there is only one row per hour.
        .withColumn("n_ever", F.sum("n_new").over(Window.orderBy("hour")))
        .select(window_time("hour", HOUR).alias("hour_start"), "*")
        .drop("hour")
    )


def names_to_tags(observations: DataFrame) -> DataFrame:
    """Parse each distinct metric name into application, process, source and metric tags."""
    names = (
        observations.select("metric_name").where("metric_name is not null").distinct()
    )
    return names.withColumns(name_tags(F.col("metric_name")))


def roll_up_name_hierarchy(observations: DataFrame) -> DataFrame:
    """Count the rows, short names and registries under each prefix of the dotted name hierarchy."""
    return (
        observations.where("metric_name is not null")
        .select("seq", "registry_id", "metric_name")
        .distinct()
        .groupBy("registry_id", "metric_name")
        .count()
        .withColumn("short_name", short_name(F.col("metric_name")))
        .withColumn(
            "depth",
            F.explode(F.sequence(F.lit(1), F.size(segments(F.col("short_name"))))),
        )
        .groupBy(F.expr("substring_index(short_name, '.', depth) as path"), "depth")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_distinct("short_name").alias("n_names"),
            F.count_distinct("registry_id").alias("n_registries"),
        )
    )
