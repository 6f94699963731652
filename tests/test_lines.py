import gzip
import json
from collections import defaultdict
from itertools import batched

import pyarrow.parquet as pq
import pytest

import metricframes as mf
from metricframes.model import VALUE_COLUMNS
from metricframes.plans import shipping
from tests import plain_lines
from tests.builders import collect_rows, read_stored_rows, table


def writable_points(data_dir: str) -> dict[int, dict]:
    points = sorted(
        read_stored_rows(data_dir, "metric_points"), key=lambda p: p["point_id"]
    )
    return {p["point_id"]: p for p in points if plain_lines.writable_fields(p)}


def test_exported_lines_encode_source_points(spark, data_dir, tmp_path):
    rows = collect_rows(shipping.export_lines(spark, data_dir, str(tmp_path)))
    points = writable_points(data_dir)
    assert sorted(row["point_id"] for row in rows) == list(points)
    for row in rows:
        point = points[row["point_id"]]
        plain_lines.assert_line_encodes_point(row["line"], point)
        assert row["series_key"] == plain_lines.series_key(point)
        assert row["n_fields"] == len(plain_lines.writable_fields(point))
        assert row["epoch_millis"] == plain_lines.epoch_millis(point["point_time"])

    output_bytes = b"".join(
        file.read_bytes() for file in tmp_path.glob("lines/day=*/part-*")
    )
    assert sorted(output_bytes.decode().split("\n")[:-1]) == sorted(
        row["line"] for row in rows
    )
    n_skipped = len(read_stored_rows(data_dir, "metric_points")) - len(points)
    assert (
        json.loads((tmp_path / "summary.json").read_text())["n_skipped"]
        == n_skipped
        > 0
    )


def test_imported_lines_match_reference_parser(spark, data_dir, tmp_path):
    expected, rejected = {}, {}
    for spooled_row in read_stored_rows(data_dir, "spooled_lines"):
        line_id = spooled_row["line_id"]
        text = spooled_row["line_text"]
        if not text or text.startswith("#"):
            continue
        if parsed := plain_lines.parse_line(text):
            measurement, tags, fields, millis = parsed
            for key, value in fields.items():
                typed_values = [
                    value if type(value) is t else None for t in (int, float, str, bool)
                ]
                expected[line_id, key] = (
                    "ok",
                    measurement,
                    tags.get("metricsTag"),
                    millis,
                    *typed_values,
                )
        else:
            expected[line_id, ""] = ("rejected", *[None] * 7)
            rejected[line_id] = text

    rows = collect_rows(shipping.import_lines(spark, data_dir, str(tmp_path)))
    assert len(rows) == len(expected)
    for row in rows:
        millis = row["point_time"] and plain_lines.epoch_millis(row["point_time"])
        actual = (row["status"], row["measurement"], row["metric_name"], millis)
        assert (*actual, *map(row.get, VALUE_COLUMNS)) == expected[
            row["line_id"], row["field_key"]
        ]
    quarantine = pq.read_table(tmp_path / "quarantine").to_pylist()
    assert {row["line_id"]: row["line_text"] for row in quarantine} == rejected != {}


def test_payloads_batch_points_in_order_per_registry(spark, data_dir, either_plan):
    by_registry = defaultdict(list)
    for point in writable_points(data_dir).values():
        by_registry[point["registry_id"]].append(point)
    expected = {
        (registry_id, payload_no): batch
        for registry_id, points in by_registry.items()
        for payload_no, batch in enumerate(batched(points, 100), 1)
    }
    rows = collect_rows(shipping.batch_payloads(spark, data_dir))
    assert len(rows) == len(expected) > len(by_registry)
    for row in rows:
        batch = expected[row["registry_id"], row["payload_no"]]
        assert row["n_points"] == len(batch)
        assert row["first_point_id"] == batch[0]["point_id"]
        assert row["last_point_id"] == batch[-1]["point_id"]
        assert row["n_fields"] == sum(
            len(plain_lines.writable_fields(p)) for p in batch
        )
        lines = gzip.decompress(row["body"]).decode().split("\n")[:-1]
        for line, point in zip(lines, batch, strict=True):
            plain_lines.assert_line_encodes_point(line, point)
