"""Time arithmetic on integer epoch microseconds, so results never depend on a time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(instant: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware = instant if instant.tzinfo else instant.replace(tzinfo=UTC)
    return (aware - _EPOCH) // timedelta(microseconds=1)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform integer floor division with full 64-bit precision."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def window_number(time: Column | str, window_micros: int) -> Column:
    """Return the index of the epoch-aligned window of length ``window_micros`` containing ``time``."""
    return floor_div(F.unix_micros(time), window_micros)


def window_time(index: Column | str, window_micros: int) -> Column:
    """Return the start timestamp of the window with the given index."""
    index = F.col(index) if isinstance(index, str) else index
    return F.timestamp_micros(index * window_micros)


def window_start(time: Column | str, window_micros: int) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned window of length ``window_micros``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(window_micros)))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(window_number(time, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the integer number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of seconds from ``start`` to ``end``."""
    return micros_between(start, end) / SECOND
