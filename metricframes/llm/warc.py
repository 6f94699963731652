"""WARC records as DataFrame rows, with distributed reading and writing of WARC files.

A record's raw bytes are stored in three binary columns: ``warc_header``, ``http_header`` (empty if
the record has none) and ``payload``. Both headers include their terminating blank line.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.operators.skew import join_skewed
from metricframes.sources.folders import (
    exists,
    full_uri,
    make_folder,
    write_scratch_table,
    write_new_table,
)

RECORD_COLUMNS = ["warc_header", "http_header", "payload"]
ADDRESS_COLUMN = "payload_sha256"

# The WARC 1.1 profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 4 << 20


def build_page_headers(
    captures: DataFrame, min_revisit_bytes: int, date: datetime
) -> DataFrame:
    """Build each page's response or revisit headers, with the payload hash if it stores a payload.

    ``captures`` must have ``page_id``, ``url``, and the ``n_bytes``, ``sha1`` and
    ``payload_sha256`` of the HTML.
    """
    page = F.struct("page_id", "url")
    originals = (
        captures.where(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy(ADDRESS_COLUMN)
        .agg(F.max(page).alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    is_revisit = F.isnotnull("original") & (F.col("original") != page)
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "n_bytes",
    )
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("n_bytes"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": F.lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + stored_bytes,
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    return join_skewed(captures, originals, [ADDRESS_COLUMN], "left").select(
        warc_header.cast("binary").alias("warc_header"),
        http_header.cast("binary").alias("http_header"),
        F.when(stored_bytes > 0, F.col(ADDRESS_COLUMN)).alias(ADDRESS_COLUMN),
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the metadata of each archived page record, resolving revisits to their responses.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``,
    ``refers_to`` (the response's page id, for a revisit) and ``url``. Size and digest are computed
    from the payload itself. A revisit uses its response's payload, or gets nulls if it is missing.
    """
    metadata = write_scratch_table(
        records.select(
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("original_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("Page-ID").try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("n_bytes"),
            F.sha1("payload").alias("sha1"),
        )
    )
    responses = (
        metadata.where("record_type = 'response'")
        .selectExpr(
            "record_id as original_id", "struct(page_id, n_bytes, sha1) as original"
        )
        .distinct()
    )
    revisits = metadata.where("original_id is not null")
    return (
        join_skewed(revisits, responses, ["original_id"], "left")
        .unionByName(metadata.where("original_id is null"), allowMissingColumns=True)
        .selectExpr(
            "page_id",
            "if(original_id is null, n_bytes, original.n_bytes) as payload_bytes",
            "if(original_id is null, sha1, original.sha1) as payload_digest",
            "record_type",
            "original.page_id as refers_to",
            "url",
        )
    )


def header_field(name: str) -> Column:
    """Extract the first value of a ``warc_header`` field by case-insensitive name, or null."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.col("warc_header").cast("string"), pattern, 1), F.lit("")
    )


def sha256(data: Column | str) -> Column:
    """Return the SHA-256 digest as 32 raw bytes."""
    return F.unhex(F.sha2(data, 256))


def write_warc(
    records: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Write one ``.warc.gz`` file per partition to a new folder, with one gzip member per record.

    Each file is written to a temporary path and renamed on completion. A retried task overwrites
    its partition's file, so executor loss causes no missing or duplicate records. Rows with a null
    WARC header are skipped; other nulls are treated as empty. Returns a manifest of ``file`` and
    ``n_records``, which is also saved to ``<folder>/_manifest``.
    """
    spark = records.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    make_folder(spark, folder)
    uri = full_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filesystem, root = fs.FileSystem.from_uri(uri)
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        n_records = 0
        temp_path = f"{root}/_{file_name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for batch in chain([first_batch], batches):
                for record in batch["record"]:
                    file.write(
                        gzip.compress(record.as_buffer(), compression_level, mtime=0)
                    )
                n_records += batch.num_rows
        filesystem.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    parts = [F.coalesce(name, F.lit(b"")) for name in RECORD_COLUMNS]
    serialised = records.where("warc_header is not null").select(
        F.concat(*parts, F.lit(_BLANK_LINE)).alias("record")
    )
    manifest = serialised.mapInArrow(write_partition, "file string, n_records long")
    return write_new_table(manifest.repartition(1), f"{folder}/_manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files as records with ``file`` and ``position``.

    Files are streamed, so they can be of any size. A corrupt file fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            filesystem, path = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_stream(path) as file:
                yield from _batch_records(
                    parse_records(io.BufferedReader(file)), path.split("/")[-1]
                )

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.selectExpr("_metadata.file_path as uri").mapInArrow(
        read_partition,
        "file string, position long, warc_header binary, http_header binary, payload binary",
    )


def parse_records(file: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield the WARC header, HTTP header and payload of each record in an uncompressed stream."""
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {version[:40]!r}")
        lines = [version]
        while lines[-1].strip(b"\r\n"):
            lines.append(file.readline())
        header = b"".join(lines)
        if (length_match := _CONTENT_LENGTH_PATTERN.search(header)) is None:
            raise ValueError("a WARC record has no Content-Length")
        block = file.read(int(length_match[1]))
        if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a WARC record is cut short or longer than it says")
        separator_index = (
            block.find(_BLANK_LINE) if _HTTP_CONTENT_TYPE_PATTERN.search(header) else -1
        )
        payload_start = (
            separator_index + len(_BLANK_LINE) if separator_index >= 0 else 0
        )
        yield header, block[:payload_start], block[payload_start:]


def _batch_records(
    records: Iterator[tuple[bytes, ...]], file_name: str
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), ["file", "position", *RECORD_COLUMNS])

    rows, n_bytes = [], 0
    for position, record in enumerate(records):
        rows.append((file_name, position, *record))
        n_bytes += sum(map(len, record))
        if n_bytes >= _BATCH_BYTES:
            yield to_record_batch(rows)
            rows, n_bytes = [], 0
    if rows:
        yield to_record_batch(rows)


def _record_id(page: Column) -> Column:
    """Build a name-based UUID from a page and its payload hash, deterministic across retries."""
    digest = F.md5(F.concat(F.to_json(page), F.hex(ADDRESS_COLUMN)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    for character in " \r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))
