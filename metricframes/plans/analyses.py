"""Jobs that analyse the collected metrics and their delivery."""

from pyspark.sql import DataFrame, SparkSession

from metricframes.analytics import (
    deliveries,
    gauge_history,
    latency,
    memory,
    root_cause,
    sketches,
    templates,
    utilisation,
    volume,
)
from metricframes.plans.outputs import resolve_output_folder
from metricframes.sources.folders import replace_table
from metricframes.sources.tables import read_table


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each series' volume, lifetime, longest gap and arrival delay."""
    return volume.build_series_catalog(_read_observations(spark, data_dir))


def series_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, concurrently active and retired series per hour, for storage capacity planning."""
    return volume.series_churn(_read_observations(spark, data_dir))


def names_to_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each dotted metric name into application, process, source and metric tags."""
    return volume.names_to_tags(_read_observations(spark, data_dir))


def name_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume at every level of the name hierarchy to show what is worth filtering."""
    return volume.roll_up_name_hierarchy(_read_observations(spark, data_dir))


def metric_name_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive name templates by masking ID segments, and count the names matching each one."""
    points_df = read_table(spark, data_dir, "metric_points")
    name_volumes_df = templates.compute_name_volumes(
        _read_observations(spark, data_dir), points_df
    )
    return templates.summarise_templates(templates.assign_templates(name_volumes_df))


def runaway_name_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse registered name templates to find those whose cardinality grows as a process runs."""
    return templates.detect_high_cardinality_templates(
        read_table(spark, data_dir, "metric_registrations")
    )


def app_timer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's latency percentiles per minute, pooled over its processes."""
    return latency.compute_app_timer_percentiles(*_read_fleet_tables(spark, data_dir))


def slowest_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten timer series with the highest p99 latency in each hour."""
    return latency.slowest_timers(_read_observations(spark, data_dir))


def straggler_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find executors whose tasks take more than twice their application's typical duration."""
    return latency.detect_straggler_executors(*_read_fleet_tables(spark, data_dir))


def latency_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timer samples across the fleet by five-minute window and log2 duration bucket."""
    return latency.build_latency_heatmap(_read_observations(spark, data_dir))


def timer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each timer's per-minute latency against its own baseline."""
    return latency.score_timer_anomalies(_read_observations(spark, data_dir))


def run_over_run_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's timers with the previous run of the same application."""
    return latency.compare_run_over_run_latency(*_read_fleet_tables(spark, data_dir))


def app_heap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum heap usage across each application's active executors at 10-second intervals."""
    return memory.compute_app_heap_totals(*_read_fleet_tables(spark, data_dir))


def heap_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how close each process came to its heap limit."""
    return memory.compute_heap_headroom(*_read_fleet_tables(spark, data_dir))


def gc_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of time each application spends in garbage collection."""
    return memory.compute_gc_overhead(*_read_fleet_tables(spark, data_dir))


def heap_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each process's heap usage to detect memory leaks."""
    return memory.fit_heap_growth_trend(_read_observations(spark, data_dir))


def gauge_time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric gauge's time-weighted mean per minute."""
    return gauge_history.compute_time_weighted_means(
        _read_observations(spark, data_dir)
    )


def state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each process spent in each lifecycle state."""
    return gauge_history.compute_state_durations(_read_observations(spark, data_dir))


def gauge_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the numeric gauges of each process."""
    return gauge_history.compute_gauge_correlation(_read_observations(spark, data_dir))


def gauge_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each process's CPU load into stable segments using change point detection."""
    return gauge_history.detect_cpu_change_points(_read_observations(spark, data_dir))


def executor_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each executor's share of uptime running tasks, to find over-provisioned apps."""
    return utilisation.compute_executor_utilisation(
        read_table(spark, data_dir, "task_runs"),
        read_table(spark, data_dir, "registries"),
    )


def approx_timer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each timer's hourly percentiles in bounded memory."""
    return sketches.approx_timer_percentiles(_read_observations(spark, data_dir))


def mergeable_histogram_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a small sketch per histogram name and hour, and merge them into daily percentiles."""
    output_path = resolve_output_folder(spark, output_dir, "mergeable_histogram_rollup")
    hourly_df = sketches.build_hourly_histogram_sketches(
        _read_observations(spark, data_dir)
    )
    return sketches.compute_daily_percentiles(
        replace_table(hourly_df, f"{output_path}/sketches", "sample_day")
    )


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct name counts for each metric kind."""
    return sketches.approx_name_counts(_read_observations(spark, data_dir))


def heavy_metric_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the metric names that dominate collector traffic (heavy hitters) in bounded memory."""
    return sketches.heavy_metric_names(_read_observations(spark, data_dir))


def decaying_reservoir_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a fixed-size, recency-weighted reservoir sample of each histogram and timer."""
    return sketches.sample_decaying_reservoirs(_read_observations(spark, data_dir))


def delivery_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, retried and lost reports and points per destination and hour."""
    return deliveries.summarise_deliveries(
        read_table(spark, data_dir, "write_attempts"),
        read_table(spark, data_dir, "sink_settings"),
    )


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group discarded reports into incidents that span an application or a node."""
    return deliveries.detect_failure_incidents(
        read_table(spark, data_dir, "write_attempts"),
        read_table(spark, data_dir, "registries"),
    )


def incident_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most anomalous related metrics for each failed executor."""
    return root_cause.rank_root_causes(*_read_fleet_tables(spark, data_dir))


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _read_fleet_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_observations(spark, data_dir), read_table(
        spark, data_dir, "registries"
    )
