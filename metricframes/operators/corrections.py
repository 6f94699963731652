"""Find reported counts that were invalidated by late-arriving updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricframes.model import COUNTER
from metricframes.operators.observations import filter_valid
from metricframes.operators.schedules import PeriodicSchedule
from metricframes.operators.skew import split_by_size
from metricframes.operators.summaries import forward_fill_states


def late_counter_corrections(
    observations: DataFrame, schedule: PeriodicSchedule
) -> DataFrame:
    """Return the ticks at which a counter was misreported because of late-arriving updates.

    ``reported_count`` is the value known at the tick, ``count`` the true value and ``n_missing``
    the number of updates still in flight. Each update produces two events, one at its event-time
    tick and one at its arrival tick, so long delays add no extra cost.
    """
    series_keys = ["registry_id", "metric_name"]
    event_step = schedule.step_after(F.unix_micros("ts"))
    arrival_step = F.greatest(
        event_step, schedule.step_after(F.unix_micros("received_at"))
    )
    updates = filter_valid(observations, COUNTER).select(
        *series_keys,
        "seq",
        "value_long",
        event_step.alias("due"),
        arrival_step.alias("known")
    )
    events_expr = """inline(array(
        struct(due as step, value_long as count, 0L as reported_count, 1L as n_missing),
        struct(known as step, 0L as count, value_long as reported_count, -1L as n_missing)))"""
    sum_columns = ["reported_count", "count", "n_missing"]
    step_window = Window.partitionBy(*series_keys).orderBy("step")

    def find_misreported_states(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr(*series_keys, events_expr)
            .groupBy(*series_keys, "step")
            .agg(*(F.try_sum(name).alias(name) for name in sum_columns))
            .withColumns(
                {name: F.try_sum(name).over(step_window) for name in sum_columns}
                | {"next_step": F.lead("step").over(step_window)}
            )
            .where("reported_count != count")
        )

    states = (
        split_by_size(updates, series_keys)
        .without_copies()
        .transform(find_misreported_states)
        .rows()
    )
    reports = schedule.stamp(forward_fill_states(schedule.bound(states), F.col("step")))
    return reports.select(
        *series_keys, F.timestamp_micros("at").alias("report_time"), *sum_columns
    )
