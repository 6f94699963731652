"""Tables maintained by streaming upserts. They accept arbitrarily late and out-of-order rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricframes.analytics.deliveries import is_successful
from metricframes.functions.times import utc_day, window_number, window_time
from metricframes.functions.values import zero_below
from metricframes.model import GAUGE, METER, MOVING_RATES, VALUE_COLUMNS
from metricframes.operators.observations import filter_valid
from metricframes.operators.rates import (
    NEGLIGIBLE_RATE,
    SLOT,
    SLOT_SECONDS,
    decay_factor,
    rate_per_mark,
)
from metricframes.operators.settings import with_host
from metricframes.operators.summaries import gauge_values
from metricframes.sources.tables import VALUE_SCHEMA
from metricframes.streaming.copies import deduplicate_locally
from metricframes.streaming.job import COMPACT_EVERY, UpsertJob

_SERIES = ("registry_id", "metric_name")


class _SeriesTableJob(UpsertJob):
    """Maintains one row per series in ``n_buckets`` partitions, compacting only changed ones."""

    partition_column = "bucket"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n_buckets: int = 16,
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(spark, folder, compact_every)
        self.n_buckets = n_buckets

    def bucket(self) -> Column:
        """Return the hash bucket of each row's ``registry_id``."""
        return F.pmod(F.hash("registry_id"), self.n_buckets).alias("bucket")


class LatestGauges(_SeriesTableJob):
    """Maintains the latest reading of each gauge. An older reading never overwrites a newer one."""

    schema = f"""
        registry_id bigint, metric_name string, ts timestamp, seq bigint, {VALUE_SCHEMA},
        bucket int"""

    def changes(self, batch: DataFrame) -> DataFrame:
        return self.merge(filter_valid(batch, GAUGE))

    def merge(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct("ts", "seq", *VALUE_COLUMNS), F.struct("ts", "seq"))
        return (
            df.groupBy(*_SERIES)
            .agg(latest.alias("latest"))
            .select(
                *_SERIES,
                "latest.ts",
                "latest.seq",
                *gauge_values("latest"),
                self.bucket(),
            )
        )


class MeterRates(_SeriesTableJob):
    """Maintains each meter's count and rates as of the end of its latest slot.

    A moving rate is an exponentially decayed sum of marks plus a correction for the first slot.
    These sums can be merged in any order, so late marks are counted exactly without any history.
    """

    _MERGE_COLUMNS = (
        "first_slot",
        "last_slot",
        "first_marks",
        "m1_sum",
        "m5_sum",
        "m15_sum",
    )
    _SUMS = {rate: rate.replace("_rate", "_sum") for rate in MOVING_RATES}
    schema = """
        registry_id bigint, metric_name string, as_of timestamp, count bigint, mean_rate double,
        m1_rate double, m5_rate double, m15_rate double, first_slot bigint, last_slot bigint,
        first_marks bigint, m1_sum double, m5_sum double, m15_sum double, bucket int"""

    def prepare(self, stream: DataFrame) -> DataFrame:
        marks = filter_valid(stream, METER).select("seq", *_SERIES, "ts", "value_long")
        return deduplicate_locally(marks, "seq").dropDuplicates(["seq"])

    def changes(self, batch: DataFrame) -> DataFrame:
        slot_counts = batch.groupBy(
            *_SERIES, window_number("ts", SLOT).alias("first_slot")
        ).agg(F.try_sum("value_long").alias("count"))
        sums = [f"double(count) as {name}" for name in self._SUMS.values()]
        return self.merge(
            slot_counts.selectExpr(
                "*", "first_slot as last_slot", "count as first_marks", *sums
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*_SERIES)
        merged = (
            df.withColumns(
                dict(
                    since=F.min("first_slot").over(window),
                    until=F.max("last_slot").over(window),
                )
            )
            .groupBy(*_SERIES, "since", "until")
            .agg(
                F.try_sum("count").alias("count"),
                F.expr(
                    "try_sum(if(first_slot = since, first_marks, 0)) as first_marks"
                ),
                *(
                    F.sum(F.col(name) * decay_factor(rate, "until - last_slot")).alias(
                        name
                    )
                    for rate, name in self._SUMS.items()
                ),
            )
            .withColumnsRenamed({"since": "first_slot", "until": "last_slot"})
        )
        return merged.select(
            "*",
            window_time(F.col("last_slot") + 1, SLOT).alias("as_of"),
            F.expr(
                f"count / ((last_slot + 1 - first_slot) * {SLOT_SECONDS}) as mean_rate"
            ),
            *map(self._moving_rate, MOVING_RATES),
            self.bucket(),
        )

    def result(self) -> DataFrame:
        return super().result().drop(*self._MERGE_COLUMNS)

    def _moving_rate(self, rate: str) -> Column:
        decayed_first_marks = F.col("first_marks") * decay_factor(
            rate, "last_slot - first_slot"
        )
        value = F.col(self._SUMS[rate]) * rate_per_mark(rate) + decayed_first_marks * (
            1 / SLOT_SECONDS - rate_per_mark(rate)
        )
        return zero_below(value, NEGLIGIBLE_RATE).alias(rate)


class DeliveryHealth(UpsertJob):
    """Tracks the failure rate of write attempts per destination host over sliding windows."""

    output_mode = "update"
    partition_column = "window_day"
    schema = """
        host_name string, window_start timestamp, n_attempts bigint, n_failed bigint,
        failure_share double, max_elapsed_ms bigint, window_day date"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: DataFrame,
        length: str = "5 minutes",
        slide: str = "1 minute",
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(spark, folder, compact_every)
        self.settings = settings
        self.length = length
        self.slide = slide

    def prepare(self, stream: DataFrame) -> DataFrame:
        raw = stream.select(
            "attempt_id", "registry_id", "sent_at", "elapsed_ms", "http_status"
        )
        attempts = deduplicate_locally(raw, "attempt_id").dropDuplicates(["attempt_id"])
        return (
            with_host(attempts, self.settings)
            .groupBy("host_name", F.window("sent_at", self.length, self.slide))
            .agg(
                F.count("*").alias("n_attempts"),
                F.count_if(~is_successful()).alias("n_failed"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        return batch.withColumns(
            {
                "window_start": F.col("window.start"),
                "window_day": utc_day("window.start"),
                "failure_share": F.col("n_failed") / F.col("n_attempts"),
            }
        ).drop("window")

    def merge(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*df.columns), "n_attempts").alias("fullest")
        return df.groupBy("host_name", "window_start").agg(latest).select("fullest.*")
