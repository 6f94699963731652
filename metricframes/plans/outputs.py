"""Output paths and write helpers for the built-in jobs.

Jobs that derive a result overwrite it: a rerun replaces the job's previous output in that folder.
Ingestion jobs append: each run adds only new rows.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.functions.times import utc_day
from metricframes.operators.points import from_columnar_points, to_columnar_points
from metricframes.sources.folders import (
    append_new_rows,
    new_folder_path,
    replace_line_files,
    replace_table,
    write_marker,
)

logger = logging.getLogger("metricframes")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a new path on the shared file system."""
    folder = output_dir or new_folder_path(spark, job_name)
    logger.info("%s writes to %s", job_name, folder)
    return folder


def folder_name(column: str) -> Column:
    """Convert column values to short, path-safe folder names. Simple names are left unchanged."""
    slug = F.left(F.regexp_replace(F.lower(column), "[^a-z0-9]+", "_"), F.lit(32))
    hashed = F.concat(slug, F.lit("."), F.left(F.sha2(column, 256), F.lit(16)))
    return F.when(
        F.col(column).rlike(r"\A[a-z0-9_-]{1,48}\z"), F.col(column)
    ).otherwise(hashed)


def append_by_day(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    time_column: str,
    *partition_columns: str,
) -> DataFrame:
    """Append rows with new ``keys`` and return the full table.

    The table is partitioned by ``partition_columns``, then by the UTC day of ``time_column``.
    """
    with_day = rows.withColumn("day", utc_day(time_column))
    return append_new_rows(with_day, path, keys, *partition_columns, "day").drop("day")


def store_by_day(
    rows: DataFrame, path: str, time_column: str, *partition_columns: str
) -> DataFrame:
    """Overwrite a table partitioned by the UTC day of ``time_column``, and read it back."""
    with_day = rows.withColumn("day", utc_day(time_column))
    return replace_table(with_day, path, *partition_columns, "day").drop("day")


def store_points(points: DataFrame, folder: str, *partition_columns: str) -> DataFrame:
    """Write the table ``<folder>/points``, partitioned by day, and read it back."""
    return store_by_day(points, f"{folder}/points", "point_time", *partition_columns)


def store_report(report: DataFrame, folder: str, *partition_columns: str) -> DataFrame:
    """Write a report to ``<folder>/points`` as columnar points, and read it back."""
    return from_columnar_points(
        store_points(to_columnar_points(report), folder, *partition_columns)
    )


def store_lines(
    lines: DataFrame, folder: str, time_column: str, gzip: bool = False
) -> DataFrame:
    """Write UTF-8 text files under ``<folder>/lines``, partitioned by day, and read them back."""
    with_day = lines.withColumn("day", utc_day(time_column))
    return replace_line_files(with_day, f"{folder}/lines", "day", gzip=gzip)


def write_run_summary(spark: SparkSession, folder: str, **stats: object) -> None:
    """Log a run's key figures and keep them in ``<folder>/summary.json``."""
    logger.info("%s: %s", folder, stats)
    write_marker(spark, f"{folder}/summary.json", stats)
