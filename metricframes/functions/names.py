"""Column expressions for parsing dotted metric names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricframes.model import GAUGE_FIELD

APP_PREFIX = "app-"


def segments(name: Column) -> Column:
    """Split a name on dots, keeping empty segments."""
    return F.split(name, r"\.")


def group_name(name: Column) -> Column:
    """Return the text before the last dot, or the whole name if it has no dot."""
    leaf_length = F.length(F.substring_index(name, ".", -1))
    prefix = F.left(name, F.length(name) - leaf_length - 1)
    return F.when(name.contains("."), prefix).otherwise(name)


def field_key(name: Column) -> Column:
    """Return the text after the last dot, or ``value`` if the name has no dot.

    Time-series stores reserve the field name ``time``, so that leaf becomes ``time_``.
    """
    leaf = F.substring_index(name, ".", -1)
    return (
        F.when(~name.contains("."), GAUGE_FIELD)
        .when(leaf.rlike(r"(?i)\Atime\z"), "time_")
        .otherwise(leaf)
    )


def short_name(name: Column) -> Column:
    """Strip the ``<app id>.<process>.`` prefix, giving a name that is the same across processes."""
    return F.coalesce(_extract_prefixed_part(name, 2), name)


def name_tags(name: Column) -> dict[str, Column]:
    """Parse a name into application, process, source and metric tags.

    Joining the tags with dots reconstructs the name.
    """
    parts = F.split(short_name(name), r"\.", 2)
    return {
        "app_tag": _extract_prefixed_part(name, 0),
        "process_tag": _extract_prefixed_part(name, 1),
        "source_tag": F.when(F.size(parts) == 2, parts[0]),
        "metric_tag": F.element_at(parts, -1),
    }


def _extract_prefixed_part(name: Column, index: int) -> Column:
    parts = F.split(name, r"\.", 3)
    return F.when(name.startswith(APP_PREFIX) & (F.size(parts) == 3), parts[index])
