"""Time units for periods, rates and durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_UNIT = {
    "nanoseconds": 1,
    "microseconds": 1_000,
    "milliseconds": 1_000_000,
    "seconds": 1_000_000_000,
    "minutes": 60_000_000_000,
    "hours": 3_600_000_000_000,
    "days": 86_400_000_000_000,
}
NANOS_PER_MILLISECOND = NANOS_PER_UNIT["milliseconds"]
NANOS_PER_SECOND = NANOS_PER_UNIT["seconds"]

DEFAULT_PERIOD = 10
DEFAULT_PERIOD_UNIT = "seconds"
MIN_PERIOD_NANOS = NANOS_PER_SECOND


def time_unit(name: str) -> str:
    """Validate a case-insensitive plural unit name and return its canonical form."""
    if name.lower() not in NANOS_PER_UNIT:
        raise ValueError(
            f"unknown time unit {name!r}; expected one of {', '.join(NANOS_PER_UNIT)}"
        )
    return name.lower()


def unit_nanos(name: str) -> int:
    """Return the length of a time unit in nanoseconds."""
    return NANOS_PER_UNIT[time_unit(name)]


def rate_label(event_type: str, unit: str) -> str:
    """The label of a rate, whose unit is singular: ``calls/second``."""
    return f"{event_type}/{time_unit(unit).removesuffix('s')}"


def period_micros(period: int, unit: str) -> int:
    """Convert a reporting period to microseconds. Periods under one second raise ``ValueError``."""
    nanos = period * unit_nanos(unit)
    if nanos < MIN_PERIOD_NANOS:
        raise ValueError(
            f"a period of {period} {unit} is under the minimum of one second"
        )
    if nanos % 1_000:
        raise ValueError(
            f"a period of {period} {unit} is not a whole number of microseconds"
        )
    return int(nanos // 1_000)


def look_up(key: Column, mapping: dict) -> Column:
    """Look up ``key`` in a small constant ``mapping``, returning null if it is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]


def as_milliseconds(*nanos_columns: str) -> list[Column]:
    """Convert nanosecond columns to milliseconds, preserving their names."""
    return [(F.col(name) / NANOS_PER_MILLISECOND).alias(name) for name in nanos_columns]
