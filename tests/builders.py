"""Builders for small test inputs. Times are given in seconds since the start of 2024."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MILLIS = 1_704_067_200_000

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_TYPES = {bool: "bool", int: "long", float: "double", str: "string"}
_FIELD_TYPES = {
    "long": _LONG,
    "double": pa.float64(),
    "string": _TEXT,
    "bool": pa.bool_(),
}
_PROPERTIES = ("host", "port", "database", "username", "password", "period", "unit")

COLUMNS = {
    "observations": dict(
        seq=_LONG,
        registry_id=_LONG,
        ts=_TIME,
        received_at=_TIME,
        kind=_TEXT,
        metric_name=_TEXT,
        **{f"value_{name}": arrow_type for name, arrow_type in _FIELD_TYPES.items()},
    ),
    "registries": dict(
        registry_id=_LONG,
        app_id=_TEXT,
        app_name=_TEXT,
        process_role=_TEXT,
        executor_no=_INT,
        node_name=_TEXT,
        started_at=_TIME,
        stopped_at=_TIME,
        exit_reason=_TEXT,
    ),
    "sink_settings": dict(
        registry_id=_LONG, **{f"prop_{name}": _TEXT for name in _PROPERTIES}
    ),
    "report_requests": dict(
        request_id=_LONG, registry_id=_LONG, requested_at=_TIME, cause=_TEXT
    ),
    "task_runs": dict(
        task_id=_LONG,
        registry_id=_LONG,
        stage_no=_INT,
        launched_at=_TIME,
        finished_at=_TIME,
        outcome=_TEXT,
        records_read=_LONG,
        cpu_share=pa.float32(),
        cost_units=pa.decimal128(12, 4),
        speculative=pa.bool_(),
        spill_bytes=pa.list_(_LONG),
        peak_memory=pa.struct({"heap_bytes": _LONG, "offheap_bytes": _LONG}),
    ),
    "metric_points": dict(
        point_id=_LONG,
        registry_id=_LONG,
        measurement=_TEXT,
        point_time=_TIME,
        tags=pa.map_(_TEXT, _TEXT),
        **{
            f"{name}_fields": pa.map_(_TEXT, arrow_type)
            for name, arrow_type in _FIELD_TYPES.items()
        },
    ),
    "spooled_lines": dict(line_id=_LONG, registry_id=_LONG, line_text=_TEXT),
    "write_attempts": dict(
        attempt_id=_LONG,
        registry_id=_LONG,
        report_time=_TIME,
        attempt_no=_INT,
        sent_at=_TIME,
        elapsed_ms=_LONG,
        n_points=_INT,
        body_bytes=_LONG,
        http_status=_INT,
        error_text=_TEXT,
    ),
    "filter_rules": dict(
        rule_id=_LONG, verdict=_TEXT, kind=_TEXT, match_on=_TEXT, match_text=_TEXT
    ),
    "metric_registrations": dict(
        registration_id=_LONG,
        registry_id=_LONG,
        registered_at=_TIME,
        kind=_TEXT,
        metric_name=_TEXT,
    ),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def seconds_since_start(timestamp: datetime) -> float:
    return (timestamp - START).total_seconds()


def observation(seq, seconds, kind, name, value, registry_id=1, delay=0.0) -> dict:
    """Build an observation row with ``value`` in the column matching its Python type."""
    typed_value = {} if value is None else {f"value_{_TYPES[type(value)]}": value}
    return dict(
        seq=seq,
        registry_id=registry_id,
        ts=at(seconds),
        received_at=at(seconds + delay),
        kind=kind,
        metric_name=name,
        **typed_value,
    )


def observations(spark: SparkSession, updates) -> DataFrame:
    """Build an observations DataFrame, assigning ``seq`` in input order.

    Each update is ``(seconds, kind, name, value[, registry_id[, delay]])``.
    """
    rows = [observation(seq, *update) for seq, update in enumerate(updates, 1)]
    return table(spark, "observations", rows)


def point(
    point_id, seconds, name, fields, measurement="SparkMetrics-Gauge", registry_id=1
) -> dict:
    """Build a metric point row with each field in the map column matching its Python type."""
    return dict(
        point_id=point_id,
        registry_id=registry_id,
        measurement=measurement,
        point_time=at(seconds),
        tags={"metricsTag": name},
        **{
            f"{type_name}_fields": {
                k: v for k, v in fields.items() if type(v) is python_type
            }
            for python_type, type_name in _TYPES.items()
        },
    )


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(COLUMNS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder, **tables: list[dict]) -> str:
    """Write the named input tables as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as plain dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )
