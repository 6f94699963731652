"""Fake transports that record requests in a folder, for dry runs and audits."""

import gzip
import re
import uuid

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from metricframes.functions.line_format import (
    NAME_SPECIALS,
    STRING_PATTERN,
    text_pattern,
)
from metricframes.functions.times import HOUR, MILLISECOND, MINUTE
from metricframes.operators.lines import split_lines
from metricframes.operators.payloads import unpack_lines
from metricframes.sinks.transport import Refused, Request, Transport
from metricframes.sources.folders import full_uri, read_folder

# Schema of a recorded request. The password is deliberately excluded.
_REQUEST_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "database_name": pa.string(),
        "retention_policy": pa.string(),
        "consistency": pa.string(),
        "user_name": pa.string(),
        "label": pa.string(),
        "n_points": pa.int64(),
        "body": pa.binary(),
    }
)
_BYTES_PER_ROW_GROUP = 8 << 20

_KEY = text_pattern(NAME_SPECIALS, reversible=True)
_LINE_WITH_NON_FINITE_FIELD = re.compile(
    rf"(?:{text_pattern(' ', reversible=True)})? "
    rf"(?:{_KEY}=(?:{STRING_PATTERN}|[^\", ]++),)*?{_KEY}=(?:NaN|-?Infinity)[, ]"
)


class RecordingTransport(Transport):
    """Records requests in ``folder``, rejecting NaN and infinite fields as a real store would.

    The folder must be accessible to all executors. Each task writes one Parquet file, which becomes
    visible when the task ends; a retried task overwrites the file from its previous attempt.
    """

    def __init__(self, folder: str):
        spark = SparkSession.getActiveSession()
        uri = folder if spark is None else full_uri(spark, folder)
        self.folder = re.sub(r"\As3a:", "s3:", uri)
        self._run = uuid.uuid4().hex
        self._records: list[dict] = []
        self._buffered_bytes = 0
        self._writer: pq.ParquetWriter | None = None
        self._draft: str | None = None

    def send(self, request: Request) -> None:
        body = gzip.decompress(request.body) if request.gzip else request.body
        self.examine(request, body.decode())
        record = {name: getattr(request, name) for name in _REQUEST_SCHEMA.names}
        if not request.gzip:
            record["body"] = gzip.compress(request.body)
        self._records.append(record)
        self._buffered_bytes += len(record["body"])
        if self._buffered_bytes >= _BYTES_PER_ROW_GROUP:
            self._flush()

    def examine(self, request: Request, body: str) -> None:
        """Validate the decoded request body, raising the error a store would return, if any."""
        if "NaN" in body or "Infinity" in body:
            if any(map(_LINE_WITH_NON_FINITE_FIELD.match, body.split("\n"))):
                raise Refused("a field is NaN or infinite")

    def close(self) -> None:
        self._flush()
        if self._writer is not None:
            self._writer.close()
            self._writer = None
            task = TaskContext.get()
            writer_id = (
                f"{task.stageId()}-{task.partitionId()}" if task else uuid.uuid4().hex
            )
            file_system, root = pyarrow.fs.FileSystem.from_uri(self.folder)
            file_system.move(
                self._draft, f"{root}/requests-{self._run}-{writer_id}.parquet"
            )

    def _flush(self) -> None:
        if not self._records:
            return
        if self._writer is None:
            file_system, root = pyarrow.fs.FileSystem.from_uri(self.folder)
            file_system.create_dir(root)
            self._draft = f"{root}/.draft-{uuid.uuid4().hex}"
            self._writer = pq.ParquetWriter(
                self._draft, _REQUEST_SCHEMA, filesystem=file_system
            )
        self._writer.write_table(pa.Table.from_pylist(self._records, _REQUEST_SCHEMA))
        self._records, self._buffered_bytes = [], 0


class SimulatedOutageTransport(RecordingTransport):
    """Recording transport that simulates store outages, for testing best-effort delivery.

    Connections to ``dead_host`` always fail. Other hosts reject a request whose last point falls in
    the first minute of a UTC hour.
    """

    def __init__(self, folder: str, dead_host: str):
        super().__init__(folder)
        self.dead_host = dead_host

    def examine(self, request: Request, body: str) -> None:
        if request.url.partition("://")[2].rpartition(":")[0] == self.dead_host:
            raise ConnectionError(f"no answer from {request.url}")
        if int(body.rpartition(" ")[2]) * MILLISECOND % HOUR < MINUTE:
            raise Refused(f"{request.url} is down for its hourly maintenance")
        super().examine(request, body)


def read_recorded_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the requests accepted by a ``RecordingTransport``."""
    return read_folder(spark, folder, from_arrow_schema(_REQUEST_SCHEMA))


def read_recorded_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per recorded line, with its request columns and ``split_lines`` columns."""
    lines = unpack_lines(read_recorded_requests(spark, folder)).drop("body")
    return split_lines(lines, "line", reversible=True)
