"""Maintenance jobs that validate, convert, store and downsample reported points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.model import (
    DISTRIBUTION_FIELDS,
    METER,
    RATE_FIELDS,
    TIMER,
    measurement_name,
)
from metricframes.operators import conversion, point_series
from metricframes.operators.point_series import POINT_SERIES_KEYS
from metricframes.operators.points import (
    OK,
    from_points,
    validate_points,
    add_report_positions,
)
from metricframes.operators.settings import reporting_periods
from metricframes.operators.stores import PointStore, RetainedPoints
from metricframes.plans.outputs import (
    append_by_day,
    resolve_output_folder,
    store_by_day,
    store_points,
)
from metricframes.sources.folders import unique_name
from metricframes.sources.replay import even_loads
from metricframes.sources.tables import read_table


def convert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert meter and timer rates from mixed units to per-minute rates."""
    converted = conversion.convert_rates(
        _read_summaries(spark, data_dir, METER, TIMER), "minutes"
    )
    return converted.select("point_id", "count", *RATE_FIELDS, "rate_unit", "converted")


def convert_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert timer durations from mixed units to seconds."""
    converted = conversion.convert_durations(
        _read_summaries(spark, data_dir, TIMER), "seconds"
    )
    return converted.select(
        "point_id", "count", *DISTRIBUTION_FIELDS, "duration_unit", "converted"
    )


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each report's points by kind (gauge, counter, histogram, meter, timer), then name."""
    return add_report_positions(_points(spark, data_dir))


def point_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store points with the expected fields for their kind; quarantine the rest with a verdict."""
    folder = resolve_output_folder(spark, output_dir, "point_validation")
    validated = validate_points(_points(spark, data_dir))
    is_valid = F.col("verdict") == OK
    accepted, quarantined = (
        append_by_day(rows, f"{folder}/{table}", ["point_id"], "point_time")
        for table, rows in [
            ("points", validated.where(is_valid).drop("verdict")),
            ("quarantine", validated.where(~is_valid)),
        ]
    )
    return quarantined.select("point_id", "verdict").union(
        accepted.select("point_id", F.lit(OK))
    )


def field_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields reported with conflicting types, and the type a store would keep."""
    return point_series.find_field_type_conflicts(_points(spark, data_dir))


def report_spoilers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics whose NaN or infinite fields get whole reports rejected; count lost points."""
    return point_series.find_non_finite_metrics(_points(spark, data_dir))


def shared_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that collide across processes because the metric name is the only tag."""
    return point_series.find_series_collisions(_points(spark, data_dir))


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each process's reports, based on its configured reporting period."""
    periods = reporting_periods(read_table(spark, data_dir, "sink_settings"))
    return point_series.find_report_gaps(_points(spark, data_dir), periods)


def count_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute increases and rates from cumulative counts, handling counter resets."""
    return point_series.compute_count_increases(_points(spark, data_dir))


def change_only_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store only points whose values changed, plus a heartbeat every five minutes."""
    folder = resolve_output_folder(spark, output_dir, "change_only_points")
    stored = store_points(
        point_series.drop_unchanged_points(_points(spark, data_dir)), folder
    )
    return stored.select("point_id", *POINT_SERIES_KEYS, "point_time", "reason")


def downsample_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store five-minute rollups of all numeric fields, partitioned by day, for long-range charts."""
    folder = resolve_output_folder(spark, output_dir, "downsample_points")
    rollup = point_series.downsample(_points(spark, data_dir))
    return store_by_day(rollup, f"{folder}/rollup", "window_start")


def point_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Upsert points into a store in batches, with last-write-wins semantics per field.

    The upsert is idempotent, so each run can safely resubmit its full input.
    """
    store = PointStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'point_store_upsert')}/store"
    )
    for batch in even_loads(_points(spark, data_dir), F.col("point_id"), n_loads):
        store.add(unique_name("points"), batch)
    return store.read().drop("point_day")


def retention_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store points by day, then compact all but the latest day to one report per five minutes."""
    folder = resolve_output_folder(spark, output_dir, "retention_compaction")
    store = RetainedPoints(spark, f"{folder}/store")
    store.add(unique_name("points"), _points(spark, data_dir))
    store.compact()
    return store.read().select(
        "point_id", *POINT_SERIES_KEYS, "point_time", "point_day"
    )


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def _read_summaries(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    matches_kind = F.col("measurement").isin(*map(measurement_name, kinds))
    return from_points(_points(spark, data_dir).where(matches_kind))
