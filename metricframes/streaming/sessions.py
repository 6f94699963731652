"""Detect process inactivity with streaming session windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.functions.times import SECOND, window_start
from metricframes.streaming.copies import deduplicate_locally
from metricframes.streaming.job import WatermarkedJob

# Merge sessions within each partition before the shuffle to avoid skew from high-volume registries.
_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

# Maximum number of events stored in one state row.
_ARRIVALS_PER_SET = 1_024


class ActivitySessions(WatermarkedJob):
    """Groups each registry's events into sessions and appends closed sessions to a table.

    A gap of more than ``gap_seconds`` between rows starts a new session. Observations must be
    streamed in ``received_at`` order, within a tolerance of ``watermark_delay``.
    """

    SCHEMA = """
        registry_id bigint, first_received timestamp, last_received timestamp,
        silent_at timestamp, n_rows bigint"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 30,
        watermark_delay: str = "1 second",
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.disorder = watermark_delay

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            self._each_once(stream.select("seq", "registry_id", "received_at"))
            .groupBy(
                "registry_id",
                F.session_window("received_at", f"{self.gap_seconds} seconds"),
            )
            .agg(
                F.max("received_at").alias("last_received"),
                F.count("*").alias("n_rows"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sessions = batch.selectExpr(
            "registry_id",
            "session_window.start as first_received",
            "last_received",
            "session_window.end as silent_at",
            "n_rows",
        )
        self.append("sessions", sessions, batch_id)

    def result(self) -> DataFrame:
        """Return the closed sessions."""
        return self.appended("sessions", self.SCHEMA)

    def query_settings(self) -> dict[str, object]:
        return super().query_settings() | {_MERGE_BEFORE_SHUFFLE: True}

    def _each_once(self, events: DataFrame) -> DataFrame:
        """Deduplicate events, emitting each when its one-second window closes.

        Events are buffered in sets because one state row per event would dominate the runtime.
        The watermark column is truncated to whole seconds, so the delay includes an extra second.
        """
        second = window_start("received_at", SECOND).alias("received_at")
        df = deduplicate_locally(events, "seq").select(
            F.struct("*").alias("arrival"), second
        )
        watermarked = self.clocked(df, f"{self.disorder} 1 second")
        return (
            watermarked.groupBy(
                "received_at", F.expr(f"arrival.seq div {_ARRIVALS_PER_SET} as block")
            )
            .agg(F.collect_set("arrival").alias("arrivals"))
            .select(F.inline("arrivals"))
            .withMetadata("received_at", watermarked.schema["received_at"].metadata)
        )
