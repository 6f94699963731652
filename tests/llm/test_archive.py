import gzip
import hashlib
import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metricframes.llm import jobs, read_warc, restore_records, store_records, write_warc
from metricframes.llm.warc import parse_records
from tests.llm.corpora import with_clashing_columns


def warc_record(block: bytes, headers: bytes = b"") -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


# A synthetic crawl with irregular headers, binary payloads and a record nested in a payload.
HTTP_RECORD_HEADERS = b"Content-Type: application/http;msgtype=response\r\nX-Folded: caf\xe9\r\n\tmore\r\n"
CRAWL = [
    warc_record(b"software: none", b"WARC-Type: warcinfo\r\n"),
    warc_record(
        b"HTTP/1.1 200 OK\r\nDate: first\r\n\r\n" + bytes(range(256)),
        HTTP_RECORD_HEADERS,
    ),
    warc_record(
        b"HTTP/1.1 200 OK\r\nDate: second\r\n\r\n" + bytes(range(256)),
        HTTP_RECORD_HEADERS,
    ),
    warc_record(b""),
    warc_record(b""),
    warc_record(warc_record(b"inner")),
]


def archive_pages(spark, tmp_path, pages):
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    with_clashing_columns(pages_df).write.parquet(f"{tmp_path}/pages.parquet")
    return jobs.warc_archive(spark, str(tmp_path), f"{tmp_path}/out put").collect()


def store_crawl(spark, tmp_path) -> str:
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/plain.warc").write_bytes(b"".join(CRAWL))
    (tmp_path / "crawl/packed.warc.gz").write_bytes(b"".join(map(gzip.compress, CRAWL)))
    store_records(read_warc(spark, f"{tmp_path}/crawl"), f"{tmp_path}/archive")
    return f"{tmp_path}/archive"


def test_round_trip_is_byte_identical_with_deduplicated_payloads(spark, tmp_path):
    archive_dir = store_crawl(spark, tmp_path)
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 3
    records_df = (
        restore_records(spark, archive_dir)
        .coalesce(1)
        .sortWithinPartitions("file", "position")
    )
    [(file_name, n_records)] = write_warc(records_df, f"{tmp_path}/restored").collect()
    assert n_records == 2 * len(CRAWL)
    assert (
        gzip.decompress((tmp_path / "restored" / file_name).read_bytes())
        == b"".join(CRAWL) * 2
    )


@pytest.mark.parametrize("n_kept", [0, 3])
def test_restore_raises_on_missing_or_corrupt_payload(spark, tmp_path, n_kept):
    archive_dir = store_crawl(spark, tmp_path)
    spark.read.parquet(f"{archive_dir}/headers").write.parquet(
        f"{tmp_path}/damaged/headers"
    )
    # Deliberately corrupt the payloads.
    payloads = pq.read_table(f"{archive_dir}/payloads").set_column(
        1, "payload", pa.array([b"x"] * 3)
    )
    pq.write_table(payloads[:n_kept], f"{tmp_path}/damaged/payloads")
    with pytest.raises(Exception, match="missing or damaged payload"):
        restore_records(spark, f"{tmp_path}/damaged").collect()


def test_only_large_duplicate_payloads_become_revisits_of_last_page(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "\r\n\r\nWARC/1.1\r\n" * 400_000
    pages = [
        (1, "http://a.example/ \r\nPage-ID: 9", large_html),
        (2, None, large_html),
        (None, "http://a.example/", large_html),
        *[(3, "http://b.example/ü", large_html)] * 2,
        (4, "", small_html),
        (5, "", small_html),
        (6, "", None),
        (7, "", ""),
        (8, "", huge_html),
    ]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 3)
            if html == large_html and page_id != 3
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    rows = archive_pages(spark, tmp_path, pages)
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assert "http://a.example/%20%0D%0APage-ID:%209" in {row.url for row in rows}
    assert spark.read.parquet(f"{tmp_path}/out put/archive/payloads").count() == 3


def test_job_returns_all_pages(spark, small_dir):
    pages_df = jobs.read_corpus(spark, small_dir, "pages")
    expected = pages_df.selectExpr(
        "page_id", "bigint(octet_length(html))", "sha1(html)"
    ).collect()
    rows = jobs.warc_archive(spark, small_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(map(tuple, expected))


def test_null_record_fields_are_treated_as_empty(spark, tmp_path):
    header = warc_record(b"")[:-4]
    rows = [(header, None, None), (None, None, b"stray")]
    records_df = spark.createDataFrame(
        rows, "warc_header binary, http_header binary, payload binary"
    )
    store_records(
        records_df.selectExpr("*", "1 as record", "2 as route"), f"{tmp_path}/archive"
    )
    write_warc(restore_records(spark, f"{tmp_path}/archive"), f"{tmp_path}/warc")
    [restored_row] = read_warc(spark, f"{tmp_path}/warc").collect()
    assert restored_row[2:] == (header, b"", b"")


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert archive_pages(spark, tmp_path, []) == []


# Each input is deliberately malformed.
@pytest.mark.parametrize(
    "content", [b"HTTP/1.1\r\n", b"WARC/1.1\r\n\r\n", CRAWL[1][:-9]]
)
def test_rejects_malformed_warc(content):
    with pytest.raises(ValueError, match="WARC record"):
        list(parse_records(io.BytesIO(content)))
