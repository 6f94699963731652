"""A content-addressed archive of WARC records.

The ``payloads`` table stores each distinct payload once, keyed by its SHA-256. The ``headers`` table
stores every record's exact headers and its payload's content address. A join restores the records
byte for byte, so identical content is deduplicated across crawls and URLs.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.llm.sharing import split_by_bitmap_filter
from metricframes.llm.warc import ADDRESS_COLUMN, build_page_headers, sha256
from metricframes.operators.skew import join_skewed
from metricframes.sources.folders import ScratchTables, write_new_table

MIN_REVISIT_BYTES = 1_000
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)


def store_records(records: DataFrame, folder: str) -> None:
    """Write records, such as the output of ``read_warc``, to a new archive.

    All rows are preserved, including duplicates, as are all columns except ``payload_sha256``. A
    null or empty payload has a null content address.
    """
    hashed_records = records.withColumn(
        ADDRESS_COLUMN, F.when(F.length("payload") > 0, sha256("payload"))
    )
    headers = _write_zstd_table(hashed_records.drop("payload"), f"{folder}/headers")
    _store_payloads(records.select("payload"), headers, folder)


def store_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime = UNKNOWN_DATE,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id becomes a response record and the others become revisit records without a payload. Null ids
    sort lowest, and duplicate rows produce identical records. Null html becomes an empty payload, a
    null URL becomes ``about:blank``, and line breaks and spaces in a URL are percent-encoded. Other
    columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    digests = [F.length(payload).alias("n_bytes"), F.sha1(payload).alias("sha1")]
    with ScratchTables(pages.sparkSession) as scratch:
        captures = scratch.keep(
            pages.select(
                "page_id", "url", *digests, sha256(payload).alias(ADDRESS_COLUMN)
            )
        )
        _write_zstd_table(
            build_page_headers(captures, min_revisit_bytes, date), f"{folder}/headers"
        )
        _store_payloads(pages.select(payload), captures, folder)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's records as they were stored, except that null payloads become empty.

    Reading a payload that is missing or fails its checksum fails the job.
    """
    stored_headers = spark.read.parquet(f"{folder}/headers")
    headers = stored_headers.select(
        ADDRESS_COLUMN, F.struct("*").dropFields(ADDRESS_COLUMN).alias("record")
    )
    payloads = spark.read.parquet(f"{folder}/payloads")
    error_message = F.concat(
        F.lit("missing or damaged payload "), F.lower(F.hex(ADDRESS_COLUMN))
    )
    verified_payload = F.when(
        sha256("payload") == F.col(ADDRESS_COLUMN), F.col("payload")
    )
    with_payload = join_skewed(
        headers.where(F.isnotnull(ADDRESS_COLUMN)), payloads, [ADDRESS_COLUMN], "left"
    ).select(
        "record.*",
        verified_payload.otherwise(F.raise_error(error_message)).alias("payload"),
    )
    return with_payload.union(
        headers.where(F.isnull(ADDRESS_COLUMN)).select("record.*", F.lit(b""))
    )


def _store_payloads(payloads: DataFrame, addresses: DataFrame, folder: str) -> None:
    """Deduplicate and write payloads, given a materialised table of each row's content address.

    Only payloads with a duplicate address are shuffled, and they are deduplicated by their bytes.
    The output is then checked for hash collisions.
    """
    non_empty = payloads.where(F.length("payload") > 0)
    hashed_payloads = non_empty.select(
        sha256("payload").alias(ADDRESS_COLUMN), "payload"
    )
    duplicates, unique = split_by_bitmap_filter(
        hashed_payloads, _find_duplicate_addresses(addresses), ADDRESS_COLUMN
    )
    if not _find_duplicate_addresses(
        _write_zstd_table(unique.union(duplicates.distinct()), f"{folder}/payloads")
    ).isEmpty():
        raise ValueError("different payloads have the same SHA-256")


def _find_duplicate_addresses(addresses: DataFrame) -> DataFrame:
    return addresses.groupBy(ADDRESS_COLUMN).count().where("count > 1")


def _write_zstd_table(df: DataFrame, path: str) -> DataFrame:
    return write_new_table(df, path, compression="zstd")
