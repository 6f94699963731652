"""Report delivery outcomes, derived from the writers' attempt log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframes.functions.times import (
    HOUR,
    MINUTE,
    micros_between,
    window_number,
    window_start,
)
from metricframes.operators.components import connected_components
from metricframes.operators.settings import with_host
from metricframes.operators.skew import join_skewed
from metricframes.sources.folders import checkpoint

REPORT_KEYS = ("registry_id", "report_time")


def is_successful() -> Column:
    """Return whether an attempt got a 2xx response. A missing response counts as a failure."""
    return F.expr("coalesce(http_status between 200 and 299, false)")


def find_discarded_reports(attempts: DataFrame) -> DataFrame:
    """Return the registry and time of each report with no successful delivery attempt."""
    outcomes = attempts.groupBy(*REPORT_KEYS).agg(
        F.bool_or(is_successful()).alias("delivered")
    )
    return outcomes.where("not delivered").select(*REPORT_KEYS)


def summarise_deliveries(attempts: DataFrame, settings: DataFrame) -> DataFrame:
    """Summarise delivered, retried and discarded reports and points per destination and hour."""
    reports = (
        attempts.select(
            "attempt_id", *REPORT_KEYS, "n_points", "body_bytes", "http_status"
        )
        .distinct()
        .groupBy(*REPORT_KEYS)
        .agg(
            F.bool_or(is_successful()).alias("delivered"),
            F.count("*").alias("n_attempts"),
            F.zeroifnull(F.max("n_points")).alias("n_points"),
            F.zeroifnull(F.sum("body_bytes")).alias("bytes_sent"),
        )
    )
    hour_start = window_start("report_time", HOUR).alias("hour_start")
    return (
        with_host(reports, settings)
        .groupBy("host_name", "database_name", hour_start)
        .agg(
            F.expr("count(*) as n_reports"),
            F.expr("count_if(not delivered) as n_discarded"),
            F.expr("count_if(n_attempts > 1) as n_retried"),
            F.expr("sum(n_attempts) as n_attempts"),
            F.expr("sum(if(delivered, n_points, 0)) as points_delivered"),
            F.expr("sum(if(delivered, 0, n_points)) as points_discarded"),
            F.expr("sum(bytes_sent) as bytes_sent"),
        )
    )


def detect_failure_incidents(
    attempts: DataFrame, registries: DataFrame, max_gap: int = MINUTE
) -> DataFrame:
    """Group discarded reports into incidents that span an application or a node.

    Two reports are linked if they are at most ``max_gap`` microseconds apart and share a registry,
    application or node. Pairwise links are never materialised. Instead, failures are sessionised
    into bursts per application and node, and each report is one edge between its two bursts.
    """
    failure_domains_expr = """explode(array_compact(array(
        coalesce(concat('app ', app_id), concat('registry ', registry_id)),
        concat('node ', node_name)))) as circle"""
    failures = (
        find_discarded_reports(attempts)
        .join(
            registries.select("registry_id", "app_id", "node_name"),
            "registry_id",
            "left",
        )
        .select(
            *REPORT_KEYS,
            F.expr(failure_domains_expr),
            window_number("report_time", max_gap).alias("bucket")
        )
    )
    edges = checkpoint(
        failures.join(_assign_bursts(failures, max_gap), ["circle", "bucket"])
        .groupBy(*REPORT_KEYS)
        .agg(F.min("burst").alias("a"), F.max("burst").alias("b"))
    )
    components = connected_components(edges.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    labelled = edges.join(components, "a", "left").selectExpr(
        *REPORT_KEYS, "coalesce(component, a) as incident"
    )
    incidents = labelled.groupBy("incident").agg(
        F.min("report_time").alias("incident_start"),
        F.expr(
            "min(struct(report_time, registry_id)).registry_id as incident_registry_id"
        ),
        F.max("report_time").alias("incident_end"),
        F.count("*").alias("n_reports"),
        F.count_distinct("registry_id").alias("n_registries"),
    )
    return join_skewed(labelled, incidents, ["incident"]).drop("incident")


def _assign_bursts(failures: DataFrame, max_gap: int) -> DataFrame:
    """Assign each failure domain's time buckets to bursts, identified by their earliest report.

    All reports in a bucket are within ``max_gap`` of each other, so only buckets need sorting.
    """
    bucket_window = Window.partitionBy("circle").orderBy("bucket")
    gap = micros_between(F.lag("last").over(bucket_window), "first.report_time")
    return (
        failures.groupBy("circle", "bucket")
        .agg(
            F.min(F.struct("report_time", "registry_id")).alias("first"),
            F.max("report_time").alias("last"),
        )
        .withColumn("opener", F.when(gap <= max_gap, None).otherwise(F.col("first")))
        .select(
            "circle",
            "bucket",
            F.last("opener", ignorenulls=True).over(bucket_window).alias("burst"),
        )
    )
