"""Incrementally loaded tables: series state, merged points and points under retention."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.functions.fields import field_entries, sorted_tags, writable_fields
from metricframes.functions.times import MILLISECOND, utc_day, window_start
from metricframes.model import (
    FIELD_MAPS,
    GAUGE,
    SAMPLED_KINDS,
    SERIES_KEYS,
    VALUE_COLUMNS,
)
from metricframes.operators.observations import filter_valid
from metricframes.operators.point_series import (
    COARSE_WINDOW,
    POINT_WEIGHT,
    last_report_per_window,
)
from metricframes.operators.points import filter_series_points
from metricframes.operators.skew import split_by_size
from metricframes.operators.summaries import count_increment, gauge_values
from metricframes.sources.folders import unique_name
from metricframes.sources.merged_table import MergedTable
from metricframes.sources.tables import SCHEMAS, VALUE_SCHEMA


class SeriesStateTable(MergedTable):
    """The running state of every series, so that later reports need not reread history.

    A single row is itself a valid state, and states can be merged in any order. All duplicates of
    a row must be in the same load, as they are when loads are split by arrival time.
    """

    SCHEMA = f"""
        registry_id bigint, kind string, metric_name string, first_ts timestamp,
        last_ts timestamp, last_seq bigint, n_loads bigint, {VALUE_SCHEMA}, count bigint,
        min bigint, max bigint"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.SCHEMA, "kind")

    def add(self, load_id: str, observations_df: DataFrame) -> None:
        """Merge the unprocessed observations of a load, which may still be growing.

        The load's high-water mark (arrival time and ``seq``) is committed with the state. Each
        series counts the load once, even if it is merged in several batches.
        """
        offset_expr = "array(unix_micros(received_at), seq)"
        n_batches = next(n for n in count() if not self.has_load(f"{load_id}/{n}"))
        committed_offset = (
            self.note_of(f"{load_id}/{n_batches - 1}") if n_batches else [-(1 << 62), 0]
        )
        end_offset = observations_df.agg(F.expr(f"max({offset_expr})")).first()[0]
        if end_offset is None or end_offset <= committed_offset:
            return

        def is_at_or_before(offset: list[int]) -> Column:
            return F.expr(offset_expr) <= F.lit(offset).cast("array<bigint>")

        sample_expr = f"if(kind in {SAMPLED_KINDS}, value_long, null)"
        valid_df = (
            filter_valid(observations_df.where(is_at_or_before(end_offset)))
            .select(
                *SERIES_KEYS,
                "ts",
                "seq",
                *VALUE_COLUMNS,
                is_at_or_before(committed_offset).alias("was_read"),
            )
            .distinct()
        )
        states_df = valid_df.withColumn("count", count_increment()).selectExpr(
            *SERIES_KEYS,
            "ts as first_ts",
            "ts as last_ts",
            "seq as last_seq",
            "bigint(was_read) as n_loads",
            *(
                f"if(kind = '{GAUGE}', {name}, null) as {name}"
                for name in VALUE_COLUMNS
            ),
            "count * int(not was_read) as count",
            f"{sample_expr} as min",
            f"{sample_expr} as max",
        )
        is_first_batch = F.expr("bigint(n_loads = 0)")
        updates_df = self._merge(states_df).withColumn("n_loads", is_first_batch)
        self.upsert(f"{load_id}/{n_batches}", updates_df, self._merge, note=end_offset)

    @staticmethod
    def _merge(states_df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("last_ts", "last_seq", *VALUE_COLUMNS))
        return (
            states_df.groupBy(*SERIES_KEYS)
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.sum("n_loads").alias("n_loads"),
                F.try_sum("count").alias("count"),
                F.min("min").alias("min"),
                F.max("max").alias("max"),
                latest.alias("latest"),
            )
            .select("*", "latest.last_ts", "latest.last_seq", *gauge_values("latest"))
            .drop("latest")
        )


class PointStore(MergedTable):
    """Points upserted as in a time-series database: one row per series, time and field.

    Each field takes its value from the highest ``point_id`` that has it, regardless of load order.
    """

    SCHEMA = f"""
        measurement string, tag_set string, point_time timestamp, field_key string,
        {VALUE_SCHEMA}, point_id bigint, point_day date"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.SCHEMA, "point_day")

    def add(self, load_id: str, points_df: DataFrame) -> None:
        """Upsert one load of points into the affected day partitions."""
        tag_set = F.concat_ws(
            ",",
            F.transform(
                sorted_tags(), lambda tag: F.concat_ws("=", tag["key"], tag["value"])
            ),
        )
        valid_df = points_df.where(
            "measurement is not null and point_time is not null"
        ).withColumn("point_day", utc_day("point_time"))
        updates_df = valid_df.select(
            "measurement",
            tag_set.alias("tag_set"),
            window_start("point_time", MILLISECOND).alias("point_time"),
            "point_day",
            "point_id",
            *FIELD_MAPS,
        )
        self.upsert(load_id, updates_df, self._merge, touching=valid_df)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        """Merge incoming points with stored field rows, exploding fields only after the shuffle."""
        point_keys = ["point_time", "measurement", "tag_set", "point_day"]
        latest = F.max_by(F.struct(*VALUE_COLUMNS, "point_id"), "point_id")
        entries = field_entries()
        if "field_key" in df.columns:
            stored_entries = F.array(F.struct("field_key", *VALUE_COLUMNS))
            entries = F.when(F.isnull("field_key"), entries).otherwise(stored_entries)

        def get_latest_fields(points_df: DataFrame) -> DataFrame:
            return (
                points_df.withColumns(writable_fields())
                .select(*point_keys, "point_id", F.inline(entries))
                .groupBy(*point_keys, "field_key")
                .agg(latest.alias("winner"))
                .select(*point_keys, "field_key", "winner.*")
            )

        groups = split_by_size(df, ["point_time", "measurement"])
        return groups.gathered(POINT_WEIGHT).transform(get_latest_fields).rows()


class RetainedPoints(MergedTable):
    """Complete points partitioned by day, with support for downsampling older days."""

    SCHEMA = f"{SCHEMAS['metric_points']}, metric_name string, point_day date"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.SCHEMA, "point_day")

    def add(self, load_id: str, points_df: DataFrame) -> None:
        """Store the points that belong to a series. A stored ``point_id`` is not added again."""
        updates_df = filter_series_points(points_df).withColumn(
            "point_day", utc_day("point_time")
        )
        if self.is_new():
            self.rewrite(load_id, lambda stored_df: updates_df)
        else:
            self.upsert(
                load_id,
                updates_df,
                lambda df: df.dropDuplicates(["point_id"]),
                touching=updates_df,
            )

    def compact(self, window: int = COARSE_WINDOW) -> None:
        """Downsample every day except the latest to each series' last report per window."""

        def downsample_older_days(stored_df: DataFrame) -> DataFrame:
            latest_day = stored_df.agg(F.max("point_day")).first()[0]
            return last_report_per_window(
                stored_df.where(F.col("point_day") < latest_day), window
            )

        self.rewrite(unique_name("compaction"), downsample_older_days)
