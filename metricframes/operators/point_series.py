"""Per-series operators over the history of reported points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricframes.functions.fields import (
    field_map,
    has_non_finite_field,
    non_null_fields,
    writable_fields,
)
from metricframes.functions.names import short_name
from metricframes.functions.times import (
    MINUTE,
    seconds_between,
    window_number,
    window_start,
)
from metricframes.model import (
    COUNTER,
    DEFAULT_PREFIX,
    DEFAULT_TAG,
    FIELD_TYPES,
    measurement_name,
)
from metricframes.operators.points import drop_rejected_reports, filter_series_points
from metricframes.operators.sequences import order_groups, previous_value
from metricframes.operators.skew import join_skewed, split_by_size

POINT_SERIES_KEYS = ("registry_id", "measurement", "metric_name")

COARSE_WINDOW = 5 * MINUTE

# For task sizing, a point counts as roughly this many rows once its fields are exploded.
POINT_WEIGHT = 4


def drop_unchanged_points(
    points: DataFrame, heartbeat: int = COARSE_WINDOW
) -> DataFrame:
    """Drop points whose fields match the previous point's, and add a ``reason`` to the rest.

    The reason is ``first``, ``changed``, or ``heartbeat`` for an idle series' first point in a
    new window of ``heartbeat`` microseconds.
    """

    def sorted_entries(field_type: str):
        non_null_map = F.map_filter(
            field_map(field_type), lambda _, value: value.isNotNull()
        )
        return F.sort_array(F.map_entries(non_null_map)).alias(field_type)

    comparison_columns = {
        "content": F.struct(*map(sorted_entries, FIELD_TYPES)),
        "window": window_number("point_time", heartbeat),
    }
    reason = F.expr("""case when before is null then 'first'
                when before.content != content then 'changed'
                when before.window < window then 'heartbeat' end""")
    return (
        order_groups(
            split_by_size(filter_series_points(points), POINT_SERIES_KEYS),
            "point_time",
            "point_id",
        )
        .transform(lambda df: df.withColumns(comparison_columns))
        .scan(before=previous_value(F.struct(*comparison_columns)))
        .rows()
        .select(*points.columns, "metric_name", reason.alias("reason"))
        .where("reason is not null")
    )


def downsample(points: DataFrame, window: int = COARSE_WINDOW) -> DataFrame:
    """Compute the count, min, max, mean and last value of every numeric field in each window.

    Values are deduplicated by series, field and time, keeping the highest ``point_id``, so resent
    points count once and corrections override earlier values.
    """
    numeric_fields = F.expr(
        "map_concat(cast(long_fields as map<string, double>), double_fields)"
    )
    group_keys = [*POINT_SERIES_KEYS, "field_key", "window_start"]

    def aggregate_fields(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(writable_fields())
            .select("*", F.explode(numeric_fields).alias("field_key", "number"))
            .groupBy(*group_keys, "point_time")
            .agg(F.max_by("number", "point_id").alias("number"))
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("n_values"),
                F.min("number").alias("min"),
                F.max("number").alias("max"),
                F.avg("number").alias("mean"),
                F.max_by("number", "point_time").alias("last_value"),
            )
        )

    partition_keys = [*POINT_SERIES_KEYS, "window_start"]
    windowed = filter_series_points(points).withColumn(
        "window_start", window_start("point_time", window)
    )
    return (
        split_by_size(windowed, partition_keys)
        .gathered(POINT_WEIGHT)
        .transform(aggregate_fields)
        .rows()
    )


def last_report_per_window(points: DataFrame, window: int = COARSE_WINDOW) -> DataFrame:
    """Return the points at each series' latest time per window. Requires ``metric_name``."""
    keys = [*POINT_SERIES_KEYS, "window"]

    def add_latest_via_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "latest", F.max("point_time").over(Window.partitionBy(*keys))
        )

    def add_latest_via_join(df: DataFrame) -> DataFrame:
        latest = df.groupBy(*keys).agg(F.max("point_time").alias("latest"))
        return join_skewed(df, latest, keys)

    groups = split_by_size(
        points.withColumn("window", window_number("point_time", window)), keys
    )
    with_latest = groups.transform(add_latest_via_window, add_latest_via_join).rows()
    return with_latest.where("point_time = latest").select(*points.columns)


def compute_count_increases(points: DataFrame) -> DataFrame:
    """Compute the ``increase`` and ``rate`` of each count since its series' previous point.

    A counter can legitimately decrease. For any other kind, a decrease means the count was reset.
    """
    counts = (
        filter_series_points(points)
        .selectExpr(
            *POINT_SERIES_KEYS,
            "point_time",
            "point_id",
            "long_fields['count'] as count",
        )
        .where("count is not null")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*POINT_SERIES_KEYS, "point_time")
        return grouped.agg(F.max_by("count", "point_id").alias("count"))

    deduplicated = split_by_size(counts, POINT_SERIES_KEYS).transform(
        lambda df: deduplicate(df.repartition(*POINT_SERIES_KEYS)), deduplicate
    )
    is_counter = F.col("measurement").endswith(measurement_name(COUNTER, prefix=""))
    return (
        order_groups(deduplicated, "point_time")
        .scan(before=previous_value(F.struct("point_time", "count")))
        .rows()
        .where("before is not null")
        .withColumn("restarted", F.expr("count < before.count") & ~is_counter)
        .withColumn(
            "increase",
            F.expr("if(restarted, count, try_subtract(count, before.count))"),
        )
        .withColumn("seconds", seconds_between("before.point_time", "point_time"))
        .selectExpr(
            *POINT_SERIES_KEYS,
            "point_time",
            "count",
            "increase",
            "seconds",
            "increase / seconds as rate",
            "restarted",
        )
    )


def find_report_gaps(points: DataFrame, periods: DataFrame) -> DataFrame:
    """Find consecutive reports of a registry that are more than 1.5 periods apart.

    ``periods`` comes from ``reporting_periods``.
    """
    times = points.where("point_time is not null").select("registry_id", "point_time")
    reports = split_by_size(times, ["registry_id"]).without_copies()
    return (
        order_groups(reports, "point_time")
        .scan(gap_start=previous_value(F.col("point_time")))
        .rows()
        .join(periods, "registry_id")
        .selectExpr(
            "*",
            "(unix_micros(point_time) - unix_micros(gap_start)) * 1000BD as gap_nanos",
            "period_nanos * 0.5BD as half_period",
        )
        .where("gap_nanos > 3 * half_period")
        .selectExpr(
            "registry_id",
            "gap_start",
            "point_time as gap_end",
            "period_seconds",
            "(gap_nanos + half_period) div period_nanos - 1 as n_missing",
        )
    )


def find_field_type_conflicts(points: DataFrame) -> DataFrame:
    """Find fields written with multiple types. Only the first type is ``accepted`` by a store."""
    group_keys = ["measurement", "field_key"]
    keys_by_type = F.array(*(F.map_keys(non_null_fields(t)) for t in FIELD_TYPES))
    field_window = Window.partitionBy(*group_keys)
    arrival_order = F.struct("first_point_id", "type_rank")
    return (
        points.where("measurement is not null")
        .select("*", F.posexplode(keys_by_type).alias("type_rank", "keys"))
        .withColumn("field_key", F.explode("keys"))
        .groupBy(*group_keys, "type_rank")
        .agg(
            F.count("*").alias("n_points"),
            F.count_distinct("registry_id").alias("n_registries"),
            F.min("point_id").alias("first_point_id"),
        )
        .withColumns(
            {
                "field_type": F.lit(list(FIELD_TYPES))[F.col("type_rank")],
                "n_types": F.count("*").over(field_window),
                "accepted": arrival_order == F.min(arrival_order).over(field_window),
            }
        )
        .where("n_types > 1")
        .select(
            *group_keys,
            "field_type",
            "n_points",
            "n_registries",
            "first_point_id",
            "accepted",
        )
    )


def find_non_finite_metrics(
    points: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Find metrics whose NaN or infinite fields cause entire reports to be rejected.

    Only gauges are sanitized before sending, and each report is one request. Per measurement and
    short name, the result counts the rejected reports, their registries and the points lost.
    """
    report_keys = ["registry_id", "point_time"]
    sent_points = drop_rejected_reports(points, prefix)
    name = short_name(F.coalesce(F.col("tags")[DEFAULT_TAG], F.lit(""))).alias(
        "short_name"
    )
    non_finite_points = sent_points.where(has_non_finite_field()).select(
        *report_keys, "measurement", name
    )
    return (
        join_skewed(
            non_finite_points.distinct(),
            sent_points.groupBy(*report_keys).count(),
            report_keys,
        )
        .groupBy("measurement", "short_name")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_distinct("registry_id").alias("n_registries"),
            F.sum("count").alias("n_points_lost"),
            F.max("point_time").alias("last_time"),
        )
    )


def find_series_collisions(points: DataFrame) -> DataFrame:
    """Find stored series that multiple registries write to, and count their collisions."""
    stored_series_keys = ["measurement", "metric_name"]
    writes = (
        filter_series_points(points).select(*POINT_SERIES_KEYS, "point_time").distinct()
    )
    shared_series = (
        writes.groupBy(*stored_series_keys)
        .agg(
            F.count_distinct("registry_id").alias("n_registries"),
            F.count("*").alias("n_points"),
        )
        .where("n_registries > 1")
    )
    collisions = (
        writes.groupBy(*stored_series_keys, window_number("point_time", MINUTE))
        .agg(
            F.expr("count(*) - count(distinct point_time) as n_overwritten"),
            F.expr("min(registry_id) < max(registry_id) as mixed"),
        )
        .groupBy(*stored_series_keys)
        .agg(
            F.sum("n_overwritten").alias("n_overwritten"),
            F.count_if("mixed").alias("n_mixed_minutes"),
        )
    )
    return shared_series.join(collisions, stored_series_keys)
