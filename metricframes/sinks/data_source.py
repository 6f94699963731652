"""Python data source for writing to a time-series store with ``DataFrame.write``.

spark.dataSource.register(LineStore)
export_lines(points, reversible=True).select("line").write.format("line_store").options(
    host="tsdb.example", port="8086"
).mode("append").save()
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from metricframes.operators.payloads import encode_body
from metricframes.sinks.delivery import Destination, WriteOptions
from metricframes.sinks.recording import RecordingTransport

_OPTION_PARSERS = {
    "retention_policy": str,
    "consistency": str,
    "max_points": int,
    "gzip": lambda value: value.lower() == "true",
    "timeout_seconds": float,
    "attempts": int,
}


class LineStore(DataSource):
    """Data source that appends the ``line`` column to a time-series store.

    Accepts ``Destination`` properties and ``WriteOptions`` fields as options. If ``record_to`` is
    set, requests are recorded in that folder instead of being sent.
    """

    @classmethod
    def name(cls) -> str:
        return "line_store"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("lines can only be appended to a store")
        if "line" not in schema.names:
            raise ValueError("the rows need a column named line")
        options = self.options
        parsed_options = {
            key: parse(options[key])
            for key, parse in _OPTION_PARSERS.items()
            if key in options
        }
        if "record_to" in options:
            parsed_options["transport"] = RecordingTransport(options["record_to"])
        return _LineWriter(
            Destination.from_properties(options), WriteOptions(**parsed_options)
        )


@dataclass
class _LineWriter(DataSourceArrowWriter):
    destination: Destination
    options: WriteOptions

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        lines = (
            line for batch in iterator for line in batch["line"].to_pylist() if line
        )
        with closing(self.options.transport):
            for line_batch in batched(lines, self.options.max_points):
                self.options.send(
                    self.destination, *encode_body(line_batch, self.options.gzip)
                )
        return WriterCommitMessage()
