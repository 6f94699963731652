"""Buffer observations in Spark's keyed state until their event-time window closes.

Exact quantiles and ordered scans need all the rows of a window. Rows are therefore buffered in the
state store across many keys, and event-time timeouts emit them once the watermark passes their
window. The emitted rows go through the batch operators, which distribute skewed series across the
cluster and produce the same results as a batch run.

Observations must be streamed in ``received_at`` order. The watermark uses that column rather than
``ts``, so a process whose clock runs ahead cannot cause rows from other processes to be late.
"""

from abc import abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from metricframes.functions.runs import find_run_starts
from metricframes.functions.times import MILLISECOND, micros_between
from metricframes.model import SERIES_KEYS
from metricframes.session import changed_settings
from metricframes.sources.folders import scratch_scope, write_scratch_table
from metricframes.sources.tables import SCHEMAS
from metricframes.streaming.job import WatermarkedJob

_MIN_TIMESTAMP = -(1 << 62)
_IDENTITY_COLUMNS = ("seq", "ts", "late", *SERIES_KEYS)

# Approximate size of each batch of payloads or rows transferred between Spark and a Python worker.
BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = BATCH_BYTES // 10_000

# Spark's byte limit for Arrow batches excludes state, so only the row limit prevents a worker from
# receiving an entire backlog of keys that time out at once.
STATES_PER_BATCH = 64
_STATE_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": STATES_PER_BATCH
}

StateKey = tuple[int, int]


@dataclass(frozen=True)
class WindowStateHandler:
    """Executor-side policy for assigning state keys and retaining the history of emitted rows.

    The base class retains no history, so rows need not be co-located and each input batch gets its
    own key. ``history_columns`` gives the types of extra columns, which are null in incoming rows.
    A task buffers ``buffer_bytes`` of rows before splitting them by key.
    """

    history_columns: ClassVar[Mapping[str, str]] = {}
    buffer_bytes: ClassVar[int] = 512 << 10

    window: int

    def parcels(self, rows: pa.Table) -> Iterator[tuple[int, int, pa.Table]]:
        """Split rows by state key, yielding ``(owner, part, rows)`` tuples."""
        yield rows["seq"][0].as_py(), 0, rows

    def release(
        self, key: StateKey, history: pa.Table, closed: pa.Table, cutoff: int
    ) -> tuple[pa.Table, pa.Table]:
        """Return the rows to emit for windows closed up to ``cutoff``, and the updated history."""
        return closed, history

    def expiry(self, key: StateKey, history: pa.Table) -> int | None:
        """Return the time after which ``release`` would evict history even without new rows."""
        return None


def emit_closed_windows(
    rows: DataFrame, watermarked: DataFrame, handler: WindowStateHandler
) -> DataFrame:
    """Emit each of ``rows`` in the micro-batch in which the window containing its ``ts`` closes.

    ``watermarked`` must have a watermark on ``received_at``. Rows flagged ``late`` are emitted
    immediately. Rows for windows that have already closed are flagged and emitted, not dropped.
    """
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in handler.history_columns.items()
    }
    output_schema = rows.withColumns(null_columns).schema.toNullable()
    schema = to_arrow_schema(output_schema)

    def pack_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, handler.buffer_bytes):
            # Spark is very slow to transfer all-null array columns, so create them in the worker.
            nulls = [
                pa.nulls(len(batch), dtype)
                for dtype in schema.types[batch.num_columns :]
            ]
            deduplicated = without_copies(
                pa.table([*batch.columns, *nulls], schema=schema)
            )
            owners, parts, tables = zip(*handler.parcels(deduplicated))
            columns = [
                list(owners),
                list(parts),
                pa.array(map(_serialise, tables), pa.binary()),
            ]
            yield pa.record_batch(columns, ["owner", "part", "parcel"])

    def process_group(key: StateKey, pdfs: Iterator[pd.DataFrame], state: GroupState):
        incoming = _read_payloads(
            [payload for pdf in pdfs for payload in pdf["parcel"]], schema
        )
        emitted = _update_state(handler, key, incoming, state)
        yield _pad_payload(_serialise(emitted), state.get if state.exists else ())

    # The watermarked rows only advance the watermark and can then be filtered out. Payloads have
    # no event time, so Spark delivers them even when their rows are behind the watermark.
    payloads = rows.mapInArrow(pack_payloads, "owner long, part long, parcel binary")
    emitted = (
        watermarked.where("received_at is null")
        .unionByName(payloads, allowMissingColumns=True)
        .groupBy("owner", "part")
        .applyInPandasWithState(
            process_group,
            outputStructType="parcel binary",
            stateStructType="waiting binary, history binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        .where("parcel is not null")
    )
    # Unpack payloads in a separate stage; otherwise every core would need two Python workers.
    repartitioned = emitted.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(
        partial(_unpack_payloads, schema=schema), output_schema
    )


def without_copies(rows: pa.Table) -> pa.Table:
    """Deduplicate on all identity columns, since different series may share a ``seq``."""
    sorted_rows = rows.sort_by([(name, "ascending") for name in _IDENTITY_COLUMNS])
    return sorted_rows.take(find_run_starts(sorted_rows, _IDENTITY_COLUMNS))


def event_time_micros(rows: pa.Table) -> np.ndarray:
    """Return the ``ts`` column as epoch microseconds."""
    return rows["ts"].cast(pa.int64()).to_numpy()


def with_column(rows: pa.Table, name: str, values: object) -> pa.Table:
    """Return the table with column ``name`` replaced by ``values``."""
    field = rows.schema.field(name)
    column = (
        values if isinstance(values, pa.ChunkedArray) else pa.array(values, field.type)
    )
    return rows.set_column(rows.schema.get_field_index(name), field, column)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer, size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        size += batch.get_total_buffer_size()
        if size >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            size = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)
    # Workers are reused across tasks, so Arrow's memory pool would otherwise stay at its peak size.
    pa.default_memory_pool().release_unused()


def _pad_payload(
    payload: bytes | None, state_payloads: Iterable[bytes | None]
) -> pd.DataFrame:
    """Pad a key's payload with null rows in proportion to the combined payload and state size.

    A worker buffers the output and state of all its keys until it has enough rows to flush a batch.
    """
    n_bytes = sum(len(blob) for blob in (payload, *state_payloads) if blob)
    return pd.DataFrame({"parcel": [payload] + [None] * (n_bytes // _BYTES_PER_ROW)})


def _unpack_payloads(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Lazily deserialise payloads into record batches, decompressing only a few at a time."""
    payloads = (
        scalar.as_py() for batch in batches for scalar in batch["parcel"].drop_null()
    )
    return _coalesce_batches(
        (_deserialise(payload, schema) for payload in payloads), BATCH_BYTES
    )


def _update_state(
    handler: WindowStateHandler, key: StateKey, incoming: pa.Table, state: GroupState
) -> pa.Table:
    """Update a key's state, set a timeout for its next window end, and return the rows to emit."""
    # Spark reports a watermark of 0 until it has one.
    watermark = state.getCurrentWatermarkMs() * MILLISECOND or _MIN_TIMESTAMP
    cutoff = watermark // handler.window * handler.window
    state_payloads = state.get if state.exists else (None, None)
    pending, history = (
        _read_payloads([payload], incoming.schema) for payload in state_payloads
    )

    is_late = np.asarray(incoming["late"], dtype=bool) | (
        event_time_micros(incoming) < cutoff
    )
    late = with_column(incoming, "late", is_late).filter(is_late)
    pending = pa.concat_tables([pending, incoming.filter(~is_late)])
    is_closed = event_time_micros(pending) < cutoff
    emitted, history = handler.release(key, history, pending.filter(is_closed), cutoff)
    pending = pending.filter(~is_closed)

    if pending.num_rows or history.num_rows:
        state.update((_serialise(pending), _serialise(history)))
        due_at = (
            event_time_micros(pending).min()
            if pending.num_rows
            else handler.expiry(key, history)
        )
        if due_at is not None:
            window_end = (int(due_at) // handler.window + 1) * handler.window
            state.setTimeoutTimestamp(max((window_end - 1) // MILLISECOND, 1))
    else:
        state.remove()
    return pa.concat_tables([late, emitted])


def _serialise(rows: pa.Table) -> bytes | None:
    """Encode rows as a payload: the 8-byte uncompressed size, then zstd-compressed Arrow data."""
    if not rows.num_rows:
        return None
    ipc_buffer = pa.concat_batches(rows.to_batches()).serialize()
    return ipc_buffer.size.to_bytes(8) + pa.compress(ipc_buffer, "zstd", asbytes=True)


def _deserialise(payload: bytes, schema: pa.Schema) -> pa.RecordBatch:
    ipc_buffer = pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd")
    return pa.ipc.read_record_batch(ipc_buffer, schema)


def _read_payloads(payloads: list[bytes | None], schema: pa.Schema) -> pa.Table:
    batches = [_deserialise(payload, schema) for payload in payloads if payload]
    return pa.Table.from_batches(batches, schema).combine_chunks()


class ClosedWindowJob(WatermarkedJob):
    """Passes the rows of each epoch-aligned window to ``emit`` when the window closes.

    ``handler`` sets the window size. Rows received more than ``lateness`` microseconds after their
    event time are late and are written to the side table ``<folder>/late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        handler: WindowStateHandler,
        lateness: int,
    ):
        if lateness < 0:
            raise ValueError("the lateness limit must not be negative")
        super().__init__(spark, folder)
        self.holder = handler
        self.lateness = lateness

    @abstractmethod
    def select(self, observations: DataFrame) -> DataFrame:
        """Select the observations that the job processes, including late ones."""

    @abstractmethod
    def emit(self, closed: DataFrame, batch_id: int) -> None:
        """Write the results of closed windows. Implementations must be idempotent."""

    def query_settings(self) -> dict[str, object]:
        arrow_settings = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
        return super().query_settings() | arrow_settings

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = f"{-(-self.lateness // MILLISECOND)} milliseconds"
        is_late = micros_between("ts", "received_at") > self.lateness
        rows = self.select(stream).withColumn("late", is_late)
        return emit_closed_windows(
            rows, self.clocked(stream.select("received_at"), delay), self.holder
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            with changed_settings(batch.sparkSession, _STATE_BATCH_SETTINGS):
                emitted = write_scratch_table(batch.where("kind is not null"))
            late_flags = emitted.agg(F.collect_set("late")).first()[0]
            if True in late_flags:
                self.append("late", emitted.where("late"), batch_id)
            if False in late_flags:
                self.emit(emitted.where("not late").drop("late"), batch_id)

    def late_rows(self) -> DataFrame:
        """Return the distinct rows that arrived too late to be included in the results."""
        return self.appended("late", SCHEMAS["observations"]).distinct()
