"""Metrics reporting on Spark: from raw updates to summaries, points and a time-series store."""

import sys

from pyspark import cloudpickle

from metricframes.operators.conversion import convert_durations, convert_rates
from metricframes.operators.filtering import filter_metrics
from metricframes.operators.gauges import (
    group_gauges,
    numeric_gauge_points,
    sanitize_gauges,
    split_metric_names,
)
from metricframes.operators.observations import Metric, as_observations
from metricframes.operators.points import (
    combine_points,
    from_columnar_points,
    from_points,
    to_columnar_points,
    to_points,
)
from metricframes.operators.reports import (
    counter_summary,
    gauge_summary,
    histogram_summary,
    meter_summary,
    moving_rates,
    periodic_report,
    snapshot,
    ticks,
    timer_summary,
)
from metricframes.operators.schedules import Closing, Instants, Timetable
from metricframes.operators.summaries import ReportOptions, report
from metricframes.sinks.data_source import LineStore
from metricframes.sinks.recording import RecordingTransport
from metricframes.sources.tables import read_stream, read_table
from metricframes.streaming.delivery import BestEffortDelivery, PointDelivery

__all__ = [
    "BestEffortDelivery",
    "Closing",
    "Instants",
    "LineStore",
    "Metric",
    "PointDelivery",
    "RecordingTransport",
    "ReportOptions",
    "Timetable",
    "as_observations",
    "combine_points",
    "convert_durations",
    "convert_rates",
    "counter_summary",
    "filter_metrics",
    "from_columnar_points",
    "from_points",
    "gauge_summary",
    "group_gauges",
    "histogram_summary",
    "meter_summary",
    "moving_rates",
    "periodic_report",
    "read_stream",
    "read_table",
    "report",
    "sanitize_gauges",
    "snapshot",
    "split_metric_names",
    "ticks",
    "timer_summary",
    "to_columnar_points",
    "to_points",
]

# Pickle the few functions that run inside tasks by value, so executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
