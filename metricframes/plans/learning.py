"""Jobs that train a model, save it and return the scored rows.

Each run saves its model in a new folder. ``summary.json`` records the latest model's folder name
and evaluation metrics.
"""

from pyspark.sql import DataFrame, SparkSession

from metricframes.analytics import models
from metricframes.plans.outputs import resolve_output_folder, write_run_summary
from metricframes.sources.folders import unique_name
from metricframes.sources.tables import read_table


def cpu_load_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on all processes to forecast a process's CPU load one minute ahead."""
    result = models.train_load_forecast(read_table(spark, data_dir, "observations"))
    return _save(result, resolve_output_folder(spark, output_dir, "cpu_load_forecast"))


def executor_oom_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict out-of-memory failures from an executor's first two minutes."""
    result = models.train_memory_risk(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "registries"),
    )
    return _save(result, resolve_output_folder(spark, output_dir, "executor_oom_model"))


def executor_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster executors into four profiles by CPU load, heap usage and fetch size."""
    result = models.train_profiles(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "registries"),
    )
    return _save(result, resolve_output_folder(spark, output_dir, "executor_profiles"))


def _save(result: models.TrainingResult, folder: str) -> DataFrame:
    model_name = unique_name("model")
    result.model.save(f"{folder}/{model_name}")
    write_run_summary(
        result.scored.sparkSession, folder, model=model_name, **result.quality
    )
    return result.scored
