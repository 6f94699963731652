"""Jobs that export and import line files, batch points into payloads and send them to a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.functions.fields import field_entries
from metricframes.model import DEFAULT_TAG, VALUE_COLUMNS
from metricframes.operators import lines, payloads
from metricframes.operators.settings import destinations
from metricframes.plans.outputs import (
    append_by_day,
    resolve_output_folder,
    write_run_summary,
    store_lines,
)
from metricframes.sinks.delivery import (
    Destination,
    WriteOptions,
    deliver,
    report_payloads,
    write_points,
)
from metricframes.sinks.recording import (
    SimulatedOutageTransport,
    RecordingTransport,
    read_recorded_points,
    read_recorded_requests,
)
from metricframes.sources.folders import append_new_rows, checkpoint
from metricframes.sources.tables import read_table, ensure_parallelism

# Placeholder destination for requests that only go to a recording transport.
STUB_DESTINATION = Destination("http://stand-in.invalid")

# The destination host that is unreachable during simulated outages.
UNREACHABLE_HOST = "tsdb-c.metrics.example"


def simulated_outage_options(folder: str) -> WriteOptions:
    """Build write options that simulate outages and record requests in ``<folder>/requests``."""
    return WriteOptions(
        SimulatedOutageTransport(f"{folder}/requests", UNREACHABLE_HOST),
        retry_pause_seconds=0,
    )


def export_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the points table as line files, and record the number of skipped points."""
    folder = resolve_output_folder(spark, output_dir, "export_lines")
    points = read_table(spark, data_dir, "metric_points")
    output_columns = ["point_id", "series_key", "n_fields", "epoch_millis", "line"]
    exported = checkpoint(
        lines.export_lines(ensure_parallelism(points)).select(
            *output_columns, "point_time"
        )
    )
    n_written = store_lines(exported, folder, "point_time").count()
    write_run_summary(
        spark, folder, n_written=n_written, n_skipped=points.count() - n_written
    )
    return exported.select(*output_columns)


def import_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse spooled lines into a points table and quarantine invalid lines.

    Returns one row per field of the stored points and one row per rejected line.
    """
    folder = resolve_output_folder(spark, output_dir, "import_lines")
    spooled = read_table(spark, data_dir, "spooled_lines")
    parsed = checkpoint(lines.import_lines(ensure_parallelism(spooled)))
    is_valid = F.col("status") == lines.OK
    valid_rows = parsed.where(is_valid).drop("line_text", "status")
    points = append_by_day(valid_rows, f"{folder}/points", ["line_id"], "point_time")
    invalid_rows = parsed.where(~is_valid).select(*spooled.columns, "status")
    quarantined = append_new_rows(
        invalid_rows, f"{folder}/quarantine", ["line_id"], "status"
    )

    fields = points.select(
        "line_id",
        F.lit(lines.OK).alias("status"),
        "measurement",
        F.col("tags")[DEFAULT_TAG].alias("metric_name"),
        "point_time",
        F.inline(field_entries()).alias("field_key", *VALUE_COLUMNS),
    )
    rejected = quarantined.select("line_id", "status", F.lit("").alias("field_key"))
    return fields.unionByName(rejected, allowMissingColumns=True)


def batch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each registry's points into gzip request bodies of at most 100 lines."""
    return payloads.batch_payloads(read_table(spark, data_dir, "metric_points"))


def bulk_write_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route points to their sinks through a recording transport; return totals per destination."""
    requests_path = (
        f"{resolve_output_folder(spark, output_dir, 'bulk_write_points')}/requests"
    )
    write_points(
        read_table(spark, data_dir, "metric_points"),
        destinations(read_table(spark, data_dir, "sink_settings")),
        WriteOptions(RecordingTransport(requests_path)),
    )
    destination_keys = ["url", "database_name", "retention_policy", "consistency"]
    point_stats = (
        read_recorded_points(spark, requests_path)
        .groupBy(*destination_keys)
        .agg(
            F.count("*").alias("n_points"),
            F.sum("n_fields").alias("n_fields"),
            F.min("point_time").alias("first_time"),
            F.max("point_time").alias("last_time"),
        )
    )
    request_counts = (
        read_recorded_requests(spark, requests_path).groupBy(*destination_keys).count()
    )
    return point_stats.join(
        request_counts.withColumnRenamed("count", "n_requests"), destination_keys
    )


def best_effort_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Send each report as one request, drop failed requests, and return the delivery receipts."""
    folder = resolve_output_folder(spark, output_dir, "best_effort_delivery")
    return deliver(
        report_payloads(read_table(spark, data_dir, "metric_points")),
        STUB_DESTINATION,
        f"{folder}/receipts",
        WriteOptions(RecordingTransport(f"{folder}/requests")),
    )
