"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricframes.model import DISTRIBUTION_FIELDS, RATE_FIELDS

VALUE_SCHEMA = (
    "value_long bigint, value_double double, value_string string, value_bool boolean"
)
POINT_SCHEMA = """
    registry_id bigint, measurement string, point_time timestamp, tags map<string, string>,
    long_fields map<string, bigint>, double_fields map<string, double>,
    string_fields map<string, string>, bool_fields map<string, boolean>"""
COLUMNAR_POINT_SCHEMA = f"""
    registry_id bigint, measurement string, point_time timestamp, tags map<string, string>,
    {VALUE_SCHEMA}, count bigint, min_long bigint, max_long bigint,
    {", ".join(f"{name} double" for name in (*DISTRIBUTION_FIELDS, *RATE_FIELDS))},
    rate_unit string, duration_unit string"""

SCHEMAS = {
    "observations": f"""
        seq bigint, registry_id bigint, ts timestamp, received_at timestamp, kind string,
        metric_name string, {VALUE_SCHEMA}""",
    "registries": """
        registry_id bigint, app_id string, app_name string, process_role string, executor_no int,
        node_name string, started_at timestamp, stopped_at timestamp, exit_reason string""",
    "sink_settings": """
        registry_id bigint, prop_host string, prop_port string, prop_database string,
        prop_username string, prop_password string, prop_period string, prop_unit string""",
    "report_requests": """
        request_id bigint, registry_id bigint, requested_at timestamp, cause string""",
    "task_runs": """
        task_id bigint, registry_id bigint, stage_no int, launched_at timestamp,
        finished_at timestamp, outcome string, records_read bigint, cpu_share float,
        cost_units decimal(12, 4), speculative boolean, spill_bytes array<bigint>,
        peak_memory struct<heap_bytes: bigint, offheap_bytes: bigint>""",
    "metric_points": f"point_id bigint, {POINT_SCHEMA}",
    "spooled_lines": """
        line_id bigint, registry_id bigint, line_text string""",
    "write_attempts": """
        attempt_id bigint, registry_id bigint, report_time timestamp, attempt_no int,
        sent_at timestamp, elapsed_ms bigint, n_points int, body_bytes bigint, http_status int,
        error_text string""",
    "filter_rules": """
        rule_id bigint, verdict string, kind string, match_on string, match_text string""",
    "metric_registrations": """
        registration_id bigint, registry_id bigint, registered_at timestamp, kind string,
        metric_name string""",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but raise if a declared column is missing or has a different type.

    Parquet readers fill a missing column with nulls, which would be mistaken for invalid rows.
    """
    actual_types = dict(spark.read.parquet(_path(data_dir, name)).dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"table {name}: {'; '.join(mismatches)}")
    return read_table(spark, data_dir, name)


def read_stream(
    spark: SparkSession, folder: str, name: str, **options: object
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of table ``name``."""
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(folder)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    A DataFrame that already has enough partitions is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 <= cores else df


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
