"""Common reports: per-kind summaries, point-in-time snapshots and periodic reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from metricframes.functions.times import SECOND, epoch_micros
from metricframes.functions.units import (
    DEFAULT_PERIOD,
    DEFAULT_PERIOD_UNIT,
    period_micros,
)
from metricframes.model import (
    COUNTER,
    GAUGE,
    HISTOGRAM,
    METER,
    MOVING_RATES,
    RATE_KINDS,
    SERIES_KEYS,
    TIMER,
)
from metricframes.operators.schedules import (
    OneTimeSchedule,
    Schedule,
    PeriodicSchedule,
    latest_times,
)
from metricframes.operators.summaries import DECAYED, WINDOW, ReportOptions, report


def ticks(
    observations: DataFrame,
    period: int = DEFAULT_PERIOD,
    unit: str = DEFAULT_PERIOD_UNIT,
    end: datetime | None = None,
) -> PeriodicSchedule:
    """Build a schedule that reports at every epoch multiple of the period, through ``end``.

    Without ``end``, each registry reports through the first tick after its latest observation.
    """
    interval_micros = period_micros(period, unit)
    return PeriodicSchedule(
        interval_micros,
        latest_times(observations) if end is None else epoch_micros(end),
    )


def periodic_report(
    observations: DataFrame,
    period: int = DEFAULT_PERIOD,
    unit: str = DEFAULT_PERIOD_UNIT,
    end: datetime | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Replay stored history into a report at every tick. Idle series are reported again."""
    return report(observations, ticks(observations, period, unit, end), options)


def snapshot(
    observations: DataFrame,
    as_of: datetime | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Return one report of every series as of the given time, which defaults to now."""
    return report(
        observations, OneTimeSchedule(epoch_micros(as_of or datetime.now(UTC))), options
    )


def gauge_summary(observations: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each gauge's latest reading at each report, with NaN and infinite values as null."""
    return report(observations, schedule, ReportOptions([GAUGE])).drop("kind")


def counter_summary(observations: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each counter's running ``count`` at each report. Reporting never resets it."""
    return report(observations, schedule, ReportOptions([COUNTER])).drop("kind")


def histogram_summary(
    observations: DataFrame,
    schedule: Schedule,
    scope: str = DECAYED,
    span_seconds: float | None = None,
) -> DataFrame:
    """Return each histogram's count and distribution at each report, with integer min and max."""
    options = ReportOptions(
        [HISTOGRAM], scope, _resolve_span(schedule, scope, span_seconds)
    )
    summary = report(observations, schedule, options)
    exact_min_max = {"min": summary["min_long"], "max": summary["max_long"]}
    return summary.withColumns(exact_min_max).drop("kind", "min_long", "max_long")


def meter_summary(
    observations: DataFrame, schedule: Schedule, rate_unit: str = "seconds"
) -> DataFrame:
    """Return each meter's count, mean rate and 1, 5 and 15 minute rates at each report."""
    return report(
        observations, schedule, ReportOptions([METER], rate_unit=rate_unit)
    ).drop("kind")


def moving_rates(observations: DataFrame, schedule: Schedule) -> DataFrame:
    """Return the 1, 5 and 15 minute rates, per second, of meters and timers at each report."""
    summary = report(observations, schedule, ReportOptions(RATE_KINDS, scope=None))
    return summary.select(*SERIES_KEYS, "report_time", *schedule.labels, *MOVING_RATES)


def timer_summary(
    observations: DataFrame,
    schedule: Schedule,
    scope: str = DECAYED,
    span_seconds: float | None = None,
    rate_unit: str = "seconds",
    duration_unit: str = "milliseconds",
) -> DataFrame:
    """Return each timer's count, durations, call rates and unit labels at each report."""
    span_seconds = _resolve_span(schedule, scope, span_seconds)
    options = ReportOptions([TIMER], scope, span_seconds, rate_unit, duration_unit)
    return report(observations, schedule, options).drop("kind")


def _resolve_span(
    schedule: Schedule, scope: str, span_seconds: float | None
) -> float | None:
    """Return the span in seconds, defaulting to the reporting period for a window scope."""
    if (
        scope == WINDOW
        and span_seconds is None
        and isinstance(schedule, PeriodicSchedule)
    ):
        return schedule.period / SECOND
    return span_seconds
