"""Streaming jobs that write metric points to a sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.sinks.delivery import (
    Destination,
    WriteOptions,
    send_reports,
    write_points,
)
from metricframes.streaming.job import StreamJob


class PointDelivery(StreamJob):
    """Flushes incoming points to a destination, every second by default.

    Delivery is at-least-once: a batch is committed only after it has been sent. A request that
    fails permanently stops the query, and the batch is resent on restart.
    """

    default_interval = "1 second"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        destination: Destination | DataFrame,
        options: WriteOptions | None = None,
    ):
        super().__init__(spark, folder)
        self.destination = destination
        self.options = options or WriteOptions()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_points(batch, self.destination, self.options)


class BestEffortDelivery(PointDelivery):
    """Like ``PointDelivery``, but discards permanently failed requests and keeps running.

    Each request covers a single report and has a receipt in ``<folder>/receipts``. A batch that is
    resent after a restart overwrites its receipts, so every point is counted once.
    """

    SCHEMA = """
        registry_id bigint, point_time timestamp, url string, database_name string,
        n_points bigint, n_fields bigint, status string, error string"""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        receipts = send_reports(batch, self.destination, self.options)
        self.append("receipts", receipts, batch_id)

    def result(self) -> DataFrame:
        """Return one row per report, marked as discarded if any of its requests was discarded."""
        return (
            self.appended("receipts", self.SCHEMA)
            .groupBy("registry_id", "point_time", "url", "database_name")
            .agg(
                F.sum("n_points").alias("n_points"),
                F.sum("n_fields").alias("n_fields"),
                F.max_by("status", F.isnotnull("error")).alias("status"),
                F.max("error").alias("error"),
            )
        )
