"""Batch reports for each metric kind, computed from stored observations."""

from pyspark.sql import DataFrame, SparkSession

from metricframes.model import RATE_FIELDS
from metricframes.operators import reports
from metricframes.operators.reports import ticks
from metricframes.operators.summaries import LIFETIME, WINDOW
from metricframes.sources.tables import read_table


def gauge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gauge's latest value every 10 seconds."""
    observations = read_table(spark, data_dir, "observations")
    return reports.gauge_summary(observations, ticks(observations))


def counter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each counter's cumulative count every 10 seconds."""
    observations = read_table(spark, data_dir, "observations")
    return reports.counter_summary(observations, ticks(observations))


def histogram_report_decayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each histogram's count and time-decayed distribution every 10 seconds."""
    observations = read_table(spark, data_dir, "observations")
    return reports.histogram_summary(observations, ticks(observations))


def histogram_report_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each histogram's cumulative count and its distribution per one-minute window."""
    observations = read_table(spark, data_dir, "observations")
    minute_ticks = ticks(observations, 1, "minutes")
    return reports.histogram_summary(observations, minute_ticks, WINDOW).drop(
        "n_recent"
    )


def histogram_report_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each histogram's exact distribution over all samples to date, every 15 minutes."""
    observations = read_table(spark, data_dir, "observations")
    return reports.histogram_summary(
        observations, ticks(observations, 15, "minutes"), LIFETIME
    )


def meter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's count, mean rate and moving rates every 10 seconds."""
    observations = read_table(spark, data_dir, "observations")
    return reports.meter_summary(observations, ticks(observations))


def moving_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report meter and timer moving rates every 12 seconds, unaligned with the rate intervals."""
    observations = read_table(spark, data_dir, "observations")
    return reports.moving_rates(observations, ticks(observations, 12, "seconds"))


def timer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 17 fields of every timer, every 10 seconds."""
    observations = read_table(spark, data_dir, "observations")
    return reports.timer_summary(observations, ticks(observations))


def timer_report_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each timer's exact distribution over a five-minute sliding window, every minute."""
    observations = read_table(spark, data_dir, "observations")
    minute_ticks = ticks(observations, 1, "minutes")
    summary = reports.timer_summary(
        observations, minute_ticks, WINDOW, span_seconds=300
    )
    return summary.drop(*RATE_FIELDS, "rate_unit")
