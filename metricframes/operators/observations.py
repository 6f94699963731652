"""Observations: the raw metric updates that are the input to every report."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.functions.values import typed_reading, value_columns
from metricframes.model import GAUGE, KINDS, TIMER, validate_kinds
from metricframes.operators.sequences import explode_range
from metricframes.operators.skew import split_by_size
from metricframes.sources.folders import checkpoint

ACCEPTED = "accepted"
DUPLICATE = "repeat"


@dataclass(frozen=True, eq=False)
class Metric:
    """A mapping from the rows of a source table to updates of one metric.

    ``name`` is a string literal or a column. ``value`` is a gauge's reading of any type, or an
    integer: a counter's delta, a histogram's sample, a meter's marks or a timer's nanoseconds.
    """

    kind: str
    name: str | Column
    ts: Column
    value: Column

    def __post_init__(self) -> None:
        validate_kinds(self.kind)


def as_observations(
    df: DataFrame,
    metrics: Sequence[Metric],
    passthrough_columns: Sequence[str | Column],
) -> DataFrame:
    """Convert a table or stream to observations of ``metrics`` in one pass, without a shuffle.

    ``passthrough_columns`` are copied to the output; reports need ``registry_id`` and ``seq``.
    Invalid updates, such as those without a timestamp, are dropped.
    """
    value_schema = df.select(*(metric.value for metric in metrics)).schema

    def build_update(metric: Metric, value_field) -> Column:
        if metric.kind == GAUGE:
            values = typed_reading(metric.value, value_field.dataType)
        else:
            values = value_columns("long", metric.value)
        return F.struct(
            metric.ts.cast("timestamp").alias("ts"),
            F.lit(metric.kind).alias("kind"),
            F.lit(metric.name).alias("metric_name"),
            *values,
        )

    return filter_valid(
        df.select(
            *passthrough_columns,
            F.inline(F.array(*map(build_update, metrics, value_schema))),
        )
    )


def filter_identified(observations: DataFrame, *kinds: str) -> DataFrame:
    """Return rows of the given kinds (all five by default) with a non-null timestamp and name."""
    validate_kinds(*kinds)
    return observations.where(F.col("kind").isin(*(kinds or KINDS))).where(
        "ts is not null and metric_name is not null"
    )


def filter_valid(observations: DataFrame, *kinds: str) -> DataFrame:
    """Return the rows from ``filter_identified`` that are valid for reporting.

    Every gauge reading is valid, even a null one. Other kinds require an integer value, and
    timers require a non-negative duration.
    """
    return filter_identified(observations, *kinds).where(
        f"kind = '{GAUGE}' or value_long >= 0 or (value_long < 0 and kind != '{TIMER}')"
    )


def filter_by_name_suffix(observations: DataFrame, kind: str, suffix: str) -> DataFrame:
    """Return the valid rows of one kind whose metric name ends with ``suffix``."""
    return filter_valid(observations, kind).where(F.col("metric_name").endswith(suffix))


def validate_observations(observations: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every row: ``accepted``, ``repeat`` or its first validation error.

    Duplicates are counted with map-side aggregation and re-expanded across many tasks, so a row
    that was delivered a million times is never collected in a single task.
    """
    validation_error = (
        F.when(F.isnull("ts"), "no_time")
        .when(F.isnull("metric_name"), "no_name")
        .when(F.isnull("kind") | ~F.col("kind").isin(*KINDS), "unknown_kind")
        .when((F.col("kind") != GAUGE) & F.isnull("value_long"), "no_value")
        .when((F.col("kind") == TIMER) & (F.col("value_long") < 0), "negative_duration")
    )
    columns = observations.columns
    seq_groups = split_by_size(observations, ["seq"]).gathered()
    row_counts = checkpoint(
        seq_groups.transform(lambda df: df.groupBy(*columns).count()).rows()
    )
    duplicates = explode_range(
        row_counts, "copy", F.lit(2), F.col("count"), spread_by=["seq"]
    )
    return row_counts.select(
        *columns, validation_error.otherwise(ACCEPTED).alias("verdict")
    ).union(duplicates.select(*columns, F.lit(DUPLICATE)))
