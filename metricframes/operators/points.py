"""Points: the format in which a time-series store ingests metrics.

A point has a ``measurement``, a ``point_time``, a map of ``tags`` and one map of fields per type.
Separate maps keep 64-bit counts exact and distinct from doubles.

The points of a report have a fixed set of fields, so tables store them as *columnar* points, with
a typed column per field. These are about three times as fast to write and read as maps.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.functions.fields import (
    any_of,
    field_count,
    has_fields,
    has_non_finite_field,
    has_writable_field,
    non_null_fields,
    writable_fields,
)
from metricframes.functions.units import look_up
from metricframes.functions.values import is_finite
from metricframes.model import (
    DEFAULT_PREFIX,
    DEFAULT_TAG,
    DISTRIBUTION_FIELDS,
    FIELD_TYPES,
    FIELDS,
    GAUGE,
    GAUGE_FIELD,
    KINDS,
    RATE_FIELDS,
    measurement_name,
    validate_kinds,
)
from metricframes.operators.sequences import order_groups, sum_before, group_total
from metricframes.operators.skew import split_by_size

OK = "ok"


def measurement_of(kind: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Map a metric kind to its measurement name."""
    return look_up(kind, {name: measurement_name(name, prefix) for name in KINDS})


def kind_of(measurement: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Map a measurement name to its metric kind, or null if there is no match."""
    return look_up(
        measurement, {measurement_name(name, prefix): name for name in KINDS}
    )


def field_columns(summary: DataFrame, kind: str, field_type: str) -> dict[str, str]:
    """Map each field key of the given kind and type to its column name in ``summary``."""
    keys = [GAUGE_FIELD] if kind == GAUGE else FIELDS[kind].get(field_type, ())
    columns = set(summary.columns)
    return {
        key: name
        for key in keys
        for name in (key, f"{key}_{field_type}")
        if name in columns
    }


def to_points(
    summary: DataFrame,
    kind: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    tag: str = DEFAULT_TAG,
    passthrough_columns: Sequence[str] = ("registry_id",),
) -> DataFrame:
    """Convert a report, or the summary of one ``kind``, to points tagged with the metric name.

    A gauge with a null value produces a point without fields, which exports skip.
    """

    def build_field_map(field_type: str) -> Column:
        map_expr = f"cast(map() as map<string, {FIELD_TYPES[field_type]}>)"
        for name in [kind] if kind else KINDS:
            if columns := field_columns(summary, name, field_type):
                fields = f"map({', '.join(f'{key!r}, {value}' for key, value in columns.items())})"
                if name == GAUGE:
                    fields = f"map_filter({fields}, (key, value) -> value is not null)"
                map_expr = f"if(kind = '{name}', {fields}, {map_expr})"
        return F.expr(f"{map_expr} as {field_type}_fields")

    return _with_kind(summary, kind).select(
        *passthrough_columns,
        *_point_key_columns(prefix, tag),
        *map(build_field_map, FIELD_TYPES),
    )


def to_columnar_points(
    summary: DataFrame,
    kind: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    tag: str = DEFAULT_TAG,
) -> DataFrame:
    """Like ``to_points``, but keep every field and label in its own column."""
    points = _with_kind(summary, kind).select(*_point_key_columns(prefix, tag), "*")
    return points.drop("kind", "metric_name", "report_time")


def from_columnar_points(
    points: DataFrame, prefix: str = DEFAULT_PREFIX, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Convert columnar points to a report by adding ``kind``, ``metric_name`` and ``report_time``."""
    return points.withColumns(
        {
            "kind": kind_of(F.col("measurement"), prefix),
            "metric_name": F.col("tags")[tag],
            "report_time": F.col("point_time"),
        }
    )


def from_points(
    points: DataFrame, prefix: str = DEFAULT_PREFIX, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Add a report's columns to points: kind, name, time and every field, null where absent."""
    values = {f"value_{t}": f"{t}_fields['{GAUGE_FIELD}']" for t in FIELD_TYPES}
    doubles = {
        key: f"double_fields['{key}']" for key in (*DISTRIBUTION_FIELDS, *RATE_FIELDS)
    }
    min_max = {
        key: f"if(kind = 'histogram', double(long_fields['{key}']), double_fields['{key}'])"
        for key in ("min", "max")
    }
    labels = {key: f"string_fields['{key}']" for key in ("rate_unit", "duration_unit")}
    fields = values | {"count": "long_fields['count']"} | doubles | min_max | labels
    return from_columnar_points(points, prefix, tag).selectExpr(
        "*", *(f"{expr} as {name}" for name, expr in fields.items())
    )


def _with_kind(summary: DataFrame, kind: str | None) -> DataFrame:
    if kind is None:
        return summary
    validate_kinds(kind)
    return summary.withColumn("kind", F.lit(kind))


def _point_key_columns(prefix: str, tag: str) -> list[Column]:
    return [
        measurement_of(F.col("kind"), prefix).alias("measurement"),
        F.col("report_time").alias("point_time"),
        F.create_map(F.lit(tag), "metric_name").alias("tags"),
    ]


def is_writable() -> Column:
    """Check that a point has the measurement, timestamp and writable field a store requires."""
    return (
        F.expr("measurement is not null and point_time is not null")
        & has_writable_field()
    )


def filter_writable_points(points: DataFrame) -> DataFrame:
    """Keep only writable points and their writable fields, and add ``n_fields``."""
    cleaned = points.where(is_writable()).withColumns(writable_fields())
    return cleaned.withColumn("n_fields", field_count())


def drop_rejected_reports(points: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return the points that are sent when each report is a single request.

    NaN and infinite values are removed only from gauges. In any other kind they are errors,
    left in place for the store to reject.
    """
    is_gauge = F.col("measurement").isin(prefix, measurement_name(GAUGE, prefix))
    doubles = F.map_filter(
        "double_fields", lambda _, value: is_finite(value) | ~is_gauge
    )
    return (
        points.where("measurement is not null and point_time is not null")
        .withColumn("double_fields", doubles)
        .withColumns({f"{t}_fields": non_null_fields(t) for t in FIELD_TYPES})
        .where(has_fields())
    )


def filter_series_points(points: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """Add ``metric_name`` from the tags and keep points with a measurement, timestamp and name."""
    return points.withColumn("metric_name", F.col("tags")[tag]).where(
        "measurement is not null and point_time is not null and metric_name is not null"
    )


def combine_points(
    *points: DataFrame,
    ordered: bool = False,
    prefix: str = DEFAULT_PREFIX,
    tag: str = DEFAULT_TAG,
) -> DataFrame:
    """Union point DataFrames, keeping duplicates. If ``ordered``, sort them into send order."""
    combined = reduce(DataFrame.unionByName, points)
    if not ordered:
        return combined
    return combined.orderBy(
        "point_time", "registry_id", *_report_sort_keys(prefix, tag).values()
    )


def add_report_positions(
    points: DataFrame, prefix: str = DEFAULT_PREFIX, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Compute each point's ``position`` in its report, and the ``report_size``.

    A report consists of the points of one registry and time. It sends gauges, counters,
    histograms, meters and timers, each sorted by name; other measurements are excluded.
    """
    sort_keys = _report_sort_keys(prefix, tag)
    id_columns = ["point_id", "registry_id", "point_time", "measurement"]
    ranked = (
        points.withColumns(sort_keys)
        .select(*id_columns, *sort_keys)
        .where("point_time is not null and kind_rank is not null")
    )
    return (
        order_groups(
            split_by_size(ranked, ["registry_id", "point_time"]), *sort_keys, "point_id"
        )
        .scan(earlier=sum_before(F.lit(1)), report_size=group_total(F.lit(1)))
        .rows()
        .selectExpr(
            *id_columns, "metric_name", "earlier + 1 as position", "report_size"
        )
    )


def _report_sort_keys(prefix: str, tag: str) -> dict[str, Column]:
    ranks = {measurement_name(kind, prefix): rank for rank, kind in enumerate(KINDS)}
    name = F.col("tags")[tag]
    return {
        "kind_rank": look_up(F.col("measurement"), ranks),
        "nameless": name.isNull(),
        "metric_name": name,
    }


def validate_points(
    points: DataFrame, prefix: str = DEFAULT_PREFIX, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Validate each point against its kind and add a ``verdict``: ``ok`` or the first error."""
    measurement = F.col("measurement")
    is_complete = F.when(
        measurement == prefix,
        any_of(F.size(non_null_fields(t)) > 0 for t in FIELD_TYPES),
    ).when(
        measurement == measurement_name(GAUGE, prefix),
        F.expr(
            " or ".join(f"{t}_fields['{GAUGE_FIELD}'] is not null" for t in FIELD_TYPES)
        ),
    )
    for kind, keys_by_type in FIELDS.items():
        not_null_checks = [
            f"{t}_fields['{key}'] is not null"
            for t, keys in keys_by_type.items()
            for key in keys
        ]
        is_kind = measurement == measurement_name(kind, prefix)
        is_complete = is_complete.when(is_kind, F.expr(" and ".join(not_null_checks)))
    verdict = (
        F.when(F.isnull("point_time"), "no_time")
        .when(F.isnull("complete"), "unknown_measurement")
        .when(F.coalesce(F.col("tags")[tag], F.lit("")) == "", "no_name")
        .when(~F.col("complete"), "missing_field")
        .when(has_non_finite_field(), "non_finite")
        .otherwise(OK)
    )
    return (
        points.withColumn("complete", is_complete)
        .withColumn("verdict", verdict)
        .drop("complete")
    )
