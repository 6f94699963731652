"""Base classes for the streaming job lifecycle: start, stop, resume and finish."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricframes.session import changed_settings
from metricframes.sources.folders import make_folder, read_folder, write_partitions
from metricframes.sources.merged_table import ChangeLogTable
from metricframes.sources.replay import land

COMPACT_EVERY = 60

# Keep state off-heap in RocksDB, and checkpoint only the changes made by each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output under ``folder``.

    A new job on the same folder resumes from the checkpoint.
    """

    output_mode = "append"
    default_interval = "10 seconds"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._query: StreamingQuery | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to ``process``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark replays the same batch after a failure."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a processing-time trigger that fires every ``interval``."""
        return self._start(stream, processingTime=interval or self.default_interval)

    def stop(self) -> None:
        """Stop the query immediately. Any in-flight batch is reprocessed on restart."""
        if self._query is not None:
            self._query.stop()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.stop()
        self._start(stream, availableNow=True).awaitTermination()

    def finish(self, stream: DataFrame) -> None:
        """Process the rest of a stream that has ended and flush any pending results."""
        self.catch_up(stream)

    def query_settings(self) -> dict[str, object]:
        """Return default Spark settings for the query, applied only if unset in the session.

        Spark never resizes a stateful shuffle, so its partition count is sized to the cluster.
        """
        n_partitions = self.spark.sparkContext.defaultParallelism
        return STATE_SETTINGS | {"spark.sql.shuffle.partitions": n_partitions}

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to ``<folder>/<table>``, overwriting any earlier write of that batch."""
        with_batch_id = df.withColumn("batch_id", F.lit(batch_id))
        write_partitions(with_batch_id, f"{self.folder}/{table}", "batch_id")

    def appended(self, table: str, schema: str) -> DataFrame:
        """Read all rows appended to ``table``."""
        df = read_folder(
            self.spark, f"{self.folder}/{table}", f"{schema}, batch_id bigint"
        )
        return df.drop("batch_id")

    def _start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self.process)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        session = stream.sparkSession
        defaults = self.query_settings()
        unset = {
            key: defaults[key]
            for key in defaults
            if session.conf.get(key, None) is None
        }
        # A query captures the session settings at startup, so they can be restored afterwards.
        with changed_settings(session, unset):
            self._query = writer.start()
        return self._query


class WatermarkedJob(StreamJob):
    """A job that emits results once the ``received_at`` watermark passes them."""

    def clocked(self, stream: DataFrame, delay: str) -> DataFrame:
        """Add a watermark to the stream that ``finish`` can advance past all event times."""
        make_folder(self.spark, self._end_signal)
        sentinels = self.spark.readStream.schema(stream.schema).parquet(
            self._end_signal
        )
        return stream.union(sentinels).withWatermark("received_at", delay)

    def finish(self, stream: DataFrame) -> None:
        """Drain the remaining input first, then advance the watermark to finalise all windows."""
        self.catch_up(stream)
        sentinel = self.spark.range(0, 1, 1, 1).selectExpr(
            "timestamp '9000-01-01' as received_at"
        )
        land(sentinel, self._end_signal)
        self.catch_up(stream)

    @property
    def _end_signal(self) -> str:
        return f"{self.folder}/end-of-input"


class UpsertJob(StreamJob):
    """A job that upserts each batch's changes into a table exactly once.

    The table is compacted only once every ``compact_every`` batches.
    """

    schema: str
    partition_column: str

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = COMPACT_EVERY
    ):
        super().__init__(spark, folder)
        self.table = ChangeLogTable(
            spark,
            f"{folder}/table",
            self.schema,
            self.partition_column,
            self.merge,
            compact_every,
        )

    @abstractmethod
    def changes(self, batch: DataFrame) -> DataFrame:
        """Convert a batch into the rows to upsert, one per key."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce rows of the table to one per key."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(batch_id, self.changes(batch))

    def result(self) -> DataFrame:
        """Return the current contents of the table, without the partition column."""
        return self.table.read().drop(self.partition_column)
