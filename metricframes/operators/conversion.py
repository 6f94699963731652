"""Convert summaries from their per-row units to a common unit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.functions.units import (
    NANOS_PER_UNIT,
    look_up,
    rate_label,
    time_unit,
    unit_nanos,
)
from metricframes.model import DISTRIBUTION_FIELDS, RATE_FIELDS, RATE_UNIT_LABELS


def convert_rates(summary: DataFrame, unit: str) -> DataFrame:
    """Convert the rate fields from each row's ``rate_unit`` to events or calls per ``unit``.

    Rows with an unknown unit are left unchanged and have ``converted`` set to false.
    """
    source_units = {
        rate_label(subject, source_unit): (subject, nanos)
        for subject in RATE_UNIT_LABELS.values()
        for source_unit, nanos in NANOS_PER_UNIT.items()
    }
    label = F.col("rate_unit")
    source_nanos = look_up(
        label, {text: nanos for text, (_, nanos) in source_units.items()}
    )
    new_label = look_up(
        label,
        {old: rate_label(subject, unit) for old, (subject, _) in source_units.items()},
    )
    return _rescale(
        summary, RATE_FIELDS, F.lit(unit_nanos(unit)), source_nanos
    ).withColumn("rate_unit", F.coalesce(new_label, label))


def convert_durations(summary: DataFrame, unit: str) -> DataFrame:
    """Convert a timer's distribution fields from each row's ``duration_unit`` to ``unit``.

    Rows with an unknown unit are left unchanged and have ``converted`` set to false.
    """
    label = F.col("duration_unit")
    source_nanos = look_up(label, NANOS_PER_UNIT)
    return _rescale(
        summary, DISTRIBUTION_FIELDS, source_nanos, F.lit(unit_nanos(unit))
    ).withColumn(
        "duration_unit", F.when(F.col("converted"), time_unit(unit)).otherwise(label)
    )


def _rescale(
    summary: DataFrame, fields: tuple[str, ...], numerator: Column, denominator: Column
) -> DataFrame:
    """Multiply ``fields`` by ``numerator / denominator``.

    One unit is always a multiple of the other, so the result is rounded only once.
    """
    return (
        summary.withColumns(
            {"times": numerator / denominator, "per": denominator / numerator}
        )
        .withColumns(
            {
                name: F.expr(f"{name} * greatest(times, 1D) / greatest(per, 1D)")
                for name in fields
            }
            | {"converted": F.isnotnull("times")}
        )
        .drop("times", "per")
    )
