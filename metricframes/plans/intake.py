"""Ingestion jobs that prepare settings, raw observations, metric names and tables for reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.functions.times import HOUR, micros_between
from metricframes.model import (
    COUNTER,
    GAUGE,
    HISTOGRAM,
    METER,
    SERIES_KEYS,
    TIMER,
    VALUE_COLUMNS,
)
from metricframes.operators import gauges
from metricframes.operators.filtering import apply_rules, rule_usage
from metricframes.operators.observations import (
    ACCEPTED,
    Metric,
    as_observations,
    validate_observations,
)
from metricframes.operators.settings import validate_settings
from metricframes.operators.stores import SeriesStateTable
from metricframes.plans.outputs import append_by_day, resolve_output_folder
from metricframes.sources.replay import time_slices
from metricframes.sources.tables import read_validated_table, read_table

TASK_GAUGE_COLUMNS = (
    "records_read",
    "cpu_share",
    "cost_units",
    "speculative",
    "outcome",
    "spill_bytes",
    "peak_memory",
)


def sink_settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sink's effective settings, or the first error that prevents it from starting."""
    return validate_settings(read_table(spark, data_dir, "sink_settings")).drop(
        "period_nanos"
    )


def observation_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid observations, partitioned by kind and day, and quarantine invalid ones.

    Each run appends only rows that are not already stored. Quarantined rows keep their validation
    verdict. Returns counts of all stored rows per registry and verdict.
    """
    observations = read_validated_table(spark, data_dir, "observations")
    folder = resolve_output_folder(spark, output_dir, "observation_intake")
    validated = validate_observations(observations)
    is_valid = F.col("verdict") == ACCEPTED
    valid_rows = validated.where(is_valid).drop("verdict")
    accepted = append_by_day(valid_rows, f"{folder}/accepted", ["seq"], "ts", "kind")
    quarantined = append_by_day(
        validated.where(~is_valid),
        f"{folder}/quarantine",
        ["seq", "verdict"],
        "received_at",
    )
    return (
        accepted.withColumn("verdict", F.lit(ACCEPTED))
        .unionByName(quarantined)
        .groupBy("registry_id", "verdict")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def incremental_series_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge six-hour batches, oldest first, into a table of cumulative state per series.

    Rows merged by an earlier run are skipped. If a batch has grown, only its new rows are merged.
    """
    folder = resolve_output_folder(spark, output_dir, "incremental_series_state")
    state = SeriesStateTable(spark, f"{folder}/series_state")
    observations = read_table(spark, data_dir, "observations")
    for start, batch in time_slices(observations, "received_at", 6 * HOUR):
        state.add(f"received-from-{start}", batch)
    history_columns = ["first_ts", "last_ts", "n_loads"]
    return state.read().select(
        *SERIES_KEYS, *history_columns, *VALUE_COLUMNS, "count", "min", "max"
    )


def task_metrics() -> list[Metric]:
    """Define task log metrics of all five kinds, for batch or streaming ``as_observations``."""
    finished_at = F.col("finished_at")
    increment = F.lit(1)
    duration_nanos = F.try_multiply(
        micros_between("launched_at", "finished_at"), F.lit(1_000)
    )
    outcome_name = F.concat(
        F.lit("tasks.outcome."), F.coalesce("outcome", F.lit("unknown"))
    )
    return [
        Metric(COUNTER, "tasks.launched", F.col("launched_at"), increment),
        Metric(TIMER, "tasks.duration", finished_at, duration_nanos),
        Metric(HISTOGRAM, "tasks.recordsRead", finished_at, F.col("records_read")),
        Metric(METER, outcome_name, finished_at, increment),
        Metric(GAUGE, "tasks.cpuShare", finished_at, F.col("cpu_share")),
    ]


def task_runs_as_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the task log to observations of all five metric kinds."""
    metric_columns = [
        "launched_at",
        "finished_at",
        "outcome",
        "records_read",
        "cpu_share",
    ]
    tasks = read_table(spark, data_dir, "task_runs").select(
        "task_id", "registry_id", *metric_columns
    )
    observations = as_observations(
        tasks.distinct(), task_metrics(), ["task_id", "registry_id"]
    )
    return observations.drop("value_string", "value_bool")


def typed_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert task columns of any type to gauge readings in the four supported field types."""
    event_time = F.coalesce("finished_at", "launched_at")
    metrics = [
        Metric(GAUGE, f"task.{name}", event_time, F.col(name))
        for name in TASK_GAUGE_COLUMNS
    ]
    tasks = read_table(spark, data_dir, "task_runs").distinct()
    return as_observations(tasks, metrics, ["task_id", "registry_id"]).drop("kind")


def filter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the series accepted by the stored allow and deny rules."""
    observations = read_table(spark, data_dir, "observations").drop("received_at")
    return apply_rules(observations, read_table(spark, data_dir, "filter_rules"))


def filter_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series and rows decided by each filter rule, to find unused and shadowed rules."""
    observations = read_table(spark, data_dir, "observations")
    return rule_usage(observations, read_table(spark, data_dir, "filter_rules"))


def sanitize_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gauge rows, with NaN and infinite values replaced by null."""
    readings = read_table(spark, data_dir, "observations").where(F.col("kind") == GAUGE)
    return gauges.sanitize_gauges(readings).drop("received_at", "kind")


def split_metric_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each gauge name into group and field, and flag names shadowed by another name."""
    return gauges.mark_shadowed(
        gauges.gauge_names(read_table(spark, data_dir, "observations"))
    )
