"""Schedules that define when reports are generated.

A schedule numbers each registry's reports; that number is the *step*. A report includes the
observations strictly before its time. Summaries are computed only for steps with new data and are
then forward-filled over the idle steps, so the cross product of all series and all reports is
never joined or sorted.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.functions.times import floor_div
from metricframes.model import SERIES_KEYS
from metricframes.operators.sequences import order_groups, sum_before, group_total
from metricframes.operators.skew import Groups, join_skewed, split_by_size

REGISTRY_KEYS = ["registry_id"]


class Schedule(ABC):
    """The times at which each registry reports. All times are epoch microseconds."""

    single_report = False
    whole_reports = False

    def split(self, df: DataFrame) -> Groups:
        """Split observations by group size, using the keys that ``gather`` partitions by."""
        return split_by_size(df, SERIES_KEYS)

    @abstractmethod
    def gather(self, groups: Groups) -> Groups:
        """Group rows by series, deduplicate and add ``step``, the first report after ``micros``.

        Rows in non-skewed groups are shuffled once.
        """

    @abstractmethod
    def bound(self, df: DataFrame) -> DataFrame:
        """Add ``last_step``, the final report of each row's registry."""

    @abstractmethod
    def stamp(self, df: DataFrame) -> DataFrame:
        """Add ``at``, the time of report ``step``, to rows already processed by ``bound``."""

    @property
    def labels(self) -> list[str]:
        """Additional columns that the schedule passes through to each of its reports."""
        return []

    def step_after(self, micros: Column) -> Column:
        """Return the first step after ``micros``, for schedules shared by all registries."""
        raise ValueError(
            "a window scope needs reports at fixed ticks or at one instant"
        )


def latest_times(observations: DataFrame) -> DataFrame:
    """Return each registry's ``latest`` event time."""
    return observations.groupBy(*REGISTRY_KEYS).agg(
        F.unix_micros(F.max("ts")).alias("latest")
    )


@dataclass(frozen=True, eq=False)
class PeriodicSchedule(Schedule):
    """A schedule that reports at every epoch multiple of ``period``.

    ``end`` is either a timestamp or a DataFrame from ``latest_times``, in which case each registry
    reports through the first tick after its own latest event time.
    """

    period: int
    end: DataFrame | int

    def step_after(self, micros: Column) -> Column:
        return floor_div(micros, self.period) + 1

    def gather(self, groups: Groups) -> Groups:
        def with_steps(df: DataFrame) -> DataFrame:
            if isinstance(self.end, int):
                df = df.where(F.col("micros") < self.end)
            return df.withColumn("step", self.step_after(F.col("micros")))

        return groups.without_copies().transform(with_steps)

    def bound(self, df: DataFrame) -> DataFrame:
        if isinstance(self.end, int):
            return df.withColumn(
                "last_step", F.lit(self.end // self.period).cast("bigint")
            )
        last_step = self.step_after(F.col("latest")).alias("last_step")
        last_steps = self.end.select(*REGISTRY_KEYS, last_step)
        return join_skewed(df, last_steps, REGISTRY_KEYS, "left")

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("at", F.col("step") * self.period)


@dataclass(frozen=True)
class OneTimeSchedule(Schedule):
    """A schedule that reports all registries once, at time ``at``."""

    at: int
    single_report = True

    def step_after(self, micros: Column) -> Column:
        return F.when(micros < self.at, 1).otherwise(2).cast("bigint")

    def gather(self, groups: Groups) -> Groups:
        return groups.without_copies().transform(
            lambda df: df.where(F.col("micros") < self.at).selectExpr("*", "1L as step")
        )

    def bound(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "1L as last_step")

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("at", F.lit(self.at).cast("bigint"))


@dataclass(frozen=True, eq=False)
class Closing(Schedule):
    """A schedule that reports each registry once, at its final tick in ``ticks``."""

    ticks: PeriodicSchedule
    single_report = True

    def gather(self, groups: Groups) -> Groups:
        return groups.without_copies().transform(
            lambda df: df.selectExpr("*", "1L as step")
        )

    def bound(self, df: DataFrame) -> DataFrame:
        return self.ticks.bound(df).withColumns(
            {"at": F.col("last_step") * self.ticks.period, "last_step": F.expr("1L")}
        )

    def stamp(self, df: DataFrame) -> DataFrame:
        return df


class Timetable(Schedule):
    """A schedule in which each registry has its own reporting period and start time.

    ``table`` has one row per registry with ``started_at``, ``stopped_at`` and ``period_nanos``.
    Its other columns become labels. With ``whole_reports``, all rows of a report are generated in
    one partition, for callers that need them co-located.
    """

    _COLUMNS = ("registry_id", "started_at", "stopped_at", "period_nanos")

    def __init__(self, table: DataFrame, whole_reports: bool = False):
        self.whole_reports = whole_reports
        self._labels = [name for name in table.columns if name not in self._COLUMNS]
        self._table = table.selectExpr("*", "unix_micros(started_at) as origin").select(
            *REGISTRY_KEYS,
            "origin",
            "period_nanos",
            self._periods_until(F.unix_micros("stopped_at")).alias("last_step"),
            *self._labels,
        )

    @staticmethod
    def _periods_until(micros: Column) -> Column:
        elapsed_nanos = F.try_multiply(
            F.greatest(micros - F.col("origin"), F.lit(0)), F.lit(1_000)
        )
        return F.call_function("div", elapsed_nanos, F.col("period_nanos"))

    @property
    def labels(self) -> list[str]:
        return self._labels

    def split(self, df: DataFrame) -> Groups:
        return split_by_size(df, REGISTRY_KEYS)

    def gather(self, groups: Groups) -> Groups:
        """Reuse one shuffle by registry for deduplication, the join and the per-series windows."""

        def with_steps(joined: DataFrame) -> DataFrame:
            return (
                joined.withColumn("step", self._periods_until(F.col("micros")) + 1)
                .where("step <= last_step")
                .select(*groups.ordinary.columns, "step")
            )

        registry_groups = groups.without_copies().transform(
            lambda df: with_steps(df.join(self._table, REGISTRY_KEYS)),
            lambda df: with_steps(join_skewed(df, self._table, REGISTRY_KEYS)),
        )
        return registry_groups.subdivided_by("kind", "metric_name")

    def bound(self, df: DataFrame) -> DataFrame:
        return join_skewed(df, self._table, REGISTRY_KEYS)

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "origin + step * period_nanos div 1000 as at")


class Instants(Schedule):
    """A schedule with explicit report times, one for each row of ``table``.

    ``table`` has ``registry_id`` and ``report_time``. Its other columns become labels.
    """

    def __init__(self, table: DataFrame):
        self._labels = [
            name
            for name in table.columns
            if name not in (*REGISTRY_KEYS, "report_time")
        ]
        self._instants = table.where("report_time is not null").select(
            *REGISTRY_KEYS, F.unix_micros("report_time").alias("at"), *self._labels
        )
        self._extents = self._instants.groupBy(*REGISTRY_KEYS).agg(
            F.count("*").alias("last_step")
        )

    @property
    def labels(self) -> list[str]:
        return self._labels

    def split(self, df: DataFrame) -> Groups:
        combined_keys = df.select(*REGISTRY_KEYS).union(
            self._instants.select(*REGISTRY_KEYS)
        )
        return split_by_size(df, REGISTRY_KEYS, measured_on=combined_keys)

    def gather(self, groups: Groups) -> Groups:
        """Union rows with report times, sort by time and count the reports preceding each row.

        A high-volume registry has many of both, so joining them on the registry would be quadratic.
        """
        instants = self._instants.groupBy(
            *REGISTRY_KEYS, F.col("at").alias("micros")
        ).agg(F.count("*").alias("n_instants"))
        # Later joins infer this filter for only some shuffle consumers, which would prevent exchange reuse.
        has_registry_id = F.isnotnull("registry_id")
        combined = groups.extended_by(instants).transform(
            lambda df: df.where(has_registry_id)
        )
        # Report times have a null kind, so they sort before observations with the same timestamp.
        ordered = order_groups(combined.without_copies(), "micros", "kind", "seq")
        with_counts = ordered.scan(
            passed=sum_before(F.col("n_instants")), n=group_total(F.col("n_instants"))
        )
        reportable = with_counts.groups.transform(
            lambda df: df.where("n_instants is null and passed < n").selectExpr(
                *groups.ordinary.columns, "passed + 1 as step"
            )
        )
        return reportable.subdivided_by("kind", "metric_name")

    def bound(self, df: DataFrame) -> DataFrame:
        return join_skewed(df, self._extents, REGISTRY_KEYS)

    def stamp(self, df: DataFrame) -> DataFrame:
        report_steps = (
            order_groups(
                split_by_size(self._instants, REGISTRY_KEYS), "at", *self._labels
            )
            .scan(passed=sum_before(F.lit(1)))
            .rows()
            .selectExpr(*REGISTRY_KEYS, "passed + 1 as step", "at", *self._labels)
        )
        return df.join(report_steps, [*REGISTRY_KEYS, "step"])
