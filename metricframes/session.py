"""Spark session configuration and helpers for running the jobs in local mode."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

# Recommended tuning for any deployment. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Reports span only a few day partitions, so concurrent writers avoid a sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": 16,
    # Small shuffle partitions can still be expensive, as idle reports multiply their row count.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": 1_000,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Start a local session. On a cluster, pass your existing session to the jobs instead."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("metricframes")
    spark = builder.config(map=RECOMMENDED_SETTINGS | local_settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@cache
def local_shared_folder() -> tempfile.TemporaryDirectory:
    """Return the temporary directory used as the shared folder in local mode until process exit."""
    return tempfile.TemporaryDirectory(
        prefix="metricframes-", ignore_cleanup_errors=True
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
