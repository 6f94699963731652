"""Gauge-specific operators: sanitizing readings and grouping by name prefix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricframes.functions.fields import field_maps, empty_field_map
from metricframes.functions.names import field_key, group_name
from metricframes.functions.times import MILLISECOND, window_start
from metricframes.functions.values import gauge_number, is_finite
from metricframes.model import (
    DEFAULT_PREFIX,
    DEFAULT_TAG,
    GAUGE,
    GAUGE_FIELD,
    VALUE_COLUMNS,
    measurement_name,
)
from metricframes.operators.observations import filter_valid
from metricframes.operators.skew import repartition_by_size, split_by_size


def sanitize_gauges(observations: DataFrame) -> DataFrame:
    """Replace NaN and infinite gauge readings with null and flag them in ``was_replaced``.

    Rows of other kinds and values of other types pass through unchanged.
    """
    is_non_finite_gauge = (F.col("kind") == GAUGE) & ~is_finite(F.col("value_double"))
    replaced = F.coalesce(is_non_finite_gauge, F.lit(False))
    return observations.withColumns(
        {
            "value_double": F.when(~replaced, F.col("value_double")),
            "was_replaced": replaced,
        }
    )


def split_metric_names(df: DataFrame) -> DataFrame:
    """Add ``group_name`` and ``field_key`` columns derived from ``metric_name``."""
    name = F.col("metric_name")
    return df.withColumns(
        {"group_name": group_name(name), "field_key": field_key(name)}
    )


def gauge_names(observations: DataFrame) -> DataFrame:
    """Return each registry's distinct gauge names, split into group name and field key."""
    gauges = observations.where((F.col("kind") == GAUGE) & F.isnotnull("metric_name"))
    return split_metric_names(gauges.select("registry_id", "metric_name").distinct())


def mark_shadowed(names: DataFrame) -> DataFrame:
    """Flag ``gauge_names`` rows as ``shadowed`` if a later-sorting name has the same group and field."""
    # At most 17 names can collide on one field: the case variants of "time", plus "time_".
    field_window = Window.partitionBy("registry_id", "group_name", "field_key")
    max_name = F.max("metric_name").over(field_window)
    return names.withColumn("shadowed", F.col("metric_name") < max_name)


def group_gauges(
    gauges: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    tag: str = DEFAULT_TAG,
    n_rows: float = 0,
) -> DataFrame:
    """Group a gauge summary into one point per name prefix and report, with a field per leaf name.

    When names collide on a field, the last in code point order is used. If its value is null, the
    field is dropped, and a group without fields produces no point. A group's reports are
    distributed across all tasks, and each collected list holds only one point's fields. ``n_rows``,
    the estimated row count of a large summary, is used to keep those tasks small.
    """
    point_keys = ["registry_id", "group_name", "report_time"]
    member = F.struct("field_key", "metric_name", *VALUE_COLUMNS)
    has_value = " or ".join(f"member.{name} is not null" for name in VALUE_COLUMNS)
    deduplicated_fields = f"""filter(members, (member, i) ->
        not get(members, i + 1).field_key <=> member.field_key and ({has_value})) as fields"""
    with_fields = (
        repartition_by_size(split_metric_names(gauges), n_rows, *point_keys)
        .groupBy(*point_keys)
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .selectExpr(*point_keys, deduplicated_fields)
        .where("size(fields) > 0")
    )
    return with_fields.select(
        "registry_id",
        F.lit(prefix).alias("measurement"),
        F.col("report_time").alias("point_time"),
        F.create_map(F.lit(tag), "group_name").alias("tags"),
        *field_maps("fields"),
    )


def numeric_gauge_points(
    observations: DataFrame, prefix: str = DEFAULT_PREFIX, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Return one point per gauge and millisecond whose last reading is numeric, cast to double.

    All gauges share one measurement and field, and a store rejects a field that changes type.
    """
    point_time = window_start("ts", MILLISECOND).alias("point_time")
    series_keys = ["registry_id", "metric_name"]
    last_reading = F.max_by(gauge_number(), F.struct("ts", "seq")).alias("number")
    return (
        split_by_size(filter_valid(observations, GAUGE), series_keys)
        .gathered()
        .transform(lambda df: df.groupBy(*series_keys, point_time).agg(last_reading))
        .rows()
        .where("number is not null")
        .select(
            "registry_id",
            F.lit(measurement_name(GAUGE, prefix)).alias("measurement"),
            "point_time",
            F.create_map(F.lit(tag), "metric_name").alias("tags"),
            empty_field_map("long").alias("long_fields"),
            F.create_map(F.lit(GAUGE_FIELD), "number").alias("double_fields"),
            empty_field_map("string").alias("string_fields"),
            empty_field_map("bool").alias("bool_fields"),
        )
    )
