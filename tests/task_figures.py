"""Collect stage and task shuffle metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TaskStats:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_in_a_shuffle: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def task_figures(spark: SparkSession) -> Iterator[TaskStats]:
    """Yield shuffle metrics for the stages run in a ``with`` block, populated when it exits."""
    context = spark.sparkContext._jsc.sc()
    stats = TaskStats()
    first_job_id = int(str(context.dagScheduler().nextJobId()))
    yield stats
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, int(str(context.dagScheduler().nextJobId()))),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage, tasks = store.lastStageAttempt(stage_id), store.taskList(
            stage_id, 0, 10_000
        )
        n_written = stage.shuffleWriteRecords()
        stats.shuffled_rows += n_written
        stats.shuffled_bytes += stage.shuffleWriteBytes()
        stats.most_rows_in_a_shuffle = max(stats.most_rows_in_a_shuffle, n_written)
        for metrics in (tasks.apply(n).taskMetrics() for n in range(tasks.size())):
            if metrics.isDefined():
                n_read = metrics.get().shuffleReadMetrics().recordsRead()
                stats.most_rows_in_a_task = max(stats.most_rows_in_a_task, n_read)
