"""Executor utilisation computed from the task log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframes.analytics.fleet import filter_executors
from metricframes.functions.times import SECOND
from metricframes.operators.sequences import order_groups, previous_value, sum_before
from metricframes.operators.skew import join_skewed, split_by_size


def compute_executor_utilisation(tasks: DataFrame, registries: DataFrame) -> DataFrame:
    """Compute the fraction of each executor's lifetime spent on tasks, and its longest idle period.

    A lifetime with no recorded stop time ends at the executor's latest task event. Unfinished tasks
    run until the end of the lifetime, and all task intervals are clipped to the lifetime.

    A sweep line avoids comparing tasks pairwise: each task emits +1 at its start and -1 at its end,
    and the running sum gives the number of concurrent tasks between consecutive events.
    """
    tasks = tasks.select("task_id", "registry_id", "launched_at", "finished_at")
    lifetimes = _compute_executor_lifetimes(tasks, registries)
    task_events = (
        join_skewed(tasks.distinct(), lifetimes, ["registry_id"])
        .selectExpr(
            "registry_id",
            "greatest(unix_micros(launched_at), born) as began",
            "least(unix_micros(finished_at), died) as ended",
        )
        .where("began < ended")
        .selectExpr("registry_id", "stack(2, began, 1, ended, -1) as (time, change)")
        .groupBy("registry_id", "time")
        .agg(
            F.sum("change").alias("change"),
            F.expr("count_if(change > 0) as n_launched"),
        )
    )
    totals = (
        order_groups(
            split_by_size(task_events, ["registry_id"], measured_on=tasks), "time"
        )
        .scan(running=sum_before(F.col("change")), since=previous_value(F.col("time")))
        .rows()
        .groupBy("registry_id")
        .agg(
            F.expr("sum(n_launched) as n_tasks"),
            F.expr("max(running) as peak_tasks"),
            F.expr("sum(double(running) * (time - since)) as task_micros"),
            F.expr("sum(if(running > 0, time - since, 0)) as busy"),
            F.expr("max(if(running = 0, time - since, 0)) as longest_pause"),
            F.expr("min(time) as first_step"),
            F.expr("max(time) as last_step"),
        )
    )
    longest_idle_expr = (
        "greatest(coalesce(first_step, died) - born, longest_pause, died - last_step)"
    )
    return lifetimes.join(totals, "registry_id", "left").selectExpr(
        "registry_id",
        "app_id",
        "zeroifnull(n_tasks) as n_tasks",
        "zeroifnull(peak_tasks) as peak_tasks",
        f"zeroifnull(task_micros) / {SECOND} as task_seconds",
        f"(died - born) / {SECOND} as life_seconds",
        f"zeroifnull(busy) / {SECOND} as busy_seconds",
        f"{longest_idle_expr} / {SECOND} as longest_idle_seconds",
        "try_divide(zeroifnull(busy), died - born) as utilisation",
    )


def _compute_executor_lifetimes(tasks: DataFrame, registries: DataFrame) -> DataFrame:
    """Return each executor's start and end time in epoch microseconds, with ``born <= died``."""
    last_activity = tasks.groupBy("registry_id").agg(
        F.max(F.greatest("launched_at", "finished_at")).alias("last_heard")
    )
    return (
        filter_executors(registries)
        .join(last_activity, "registry_id", "left")
        .selectExpr(
            "registry_id",
            "app_id",
            "unix_micros(started_at) as born",
            "unix_micros(greatest(coalesce(stopped_at, last_heard), started_at)) as died",
        )
    )
