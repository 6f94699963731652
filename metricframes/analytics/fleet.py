"""Cluster metric names, process filters and helpers shared by the analytics modules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframes.functions.times import MINUTE, window_number
from metricframes.functions.values import is_finite
from metricframes.model import GAUGE
from metricframes.operators.observations import filter_by_name_suffix, filter_valid

# Suffixes of well-known metric names.
HEAP_USED = ".jvm.heap.used"
HEAP_MAX = ".jvm.heap.max"
CPU_LOAD = ".jvm.cpu.load"
GC_TIME = ".jvm.gc.time"
LIFECYCLE_STATE = ".lifecycle.state"
TASK_RUN_TIME = ".task.runTime"
FETCH_BYTES = ".fetch.blockBytes"

# Exit reasons of a process.
FINISHED = "finished"
OUT_OF_MEMORY = "out_of_memory"


def filter_executors(registries: DataFrame) -> DataFrame:
    """Return the registries of executor processes."""
    return registries.where("process_role = 'executor'")


def filter_app_registries(registries: DataFrame) -> DataFrame:
    """Return the registries that belong to an application run."""
    return registries.where("app_id is not null")


def select_samples(observations: DataFrame, kind: str) -> DataFrame:
    """Select valid histogram or timer rows, with the sample as ``value``. Duplicates are kept."""
    return filter_valid(observations, kind).selectExpr(
        "registry_id", "metric_name", "seq", "ts", "value_long as value"
    )


def select_cpu_readings(observations: DataFrame) -> DataFrame:
    """Return the finite CPU load readings."""
    return filter_by_name_suffix(observations, GAUGE, CPU_LOAD).where(
        is_finite(F.col("value_double"))
    )


def aggregate_cpu_load_by_minute(observations: DataFrame) -> DataFrame:
    """Compute the mean CPU ``load`` and the ``last_load`` per registry and ``minute`` index."""
    return (
        select_cpu_readings(observations)
        .select("registry_id", "seq", "ts", "value_double")
        .distinct()
        .groupBy("registry_id", window_number("ts", MINUTE).alias("minute"))
        .agg(
            F.avg("value_double").alias("load"),
            F.max_by("value_double", F.struct("ts", "seq")).alias("last_load"),
        )
    )
