"""Root cause analysis: rank the metrics that changed most just before an executor failed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricframes.analytics.fleet import FINISHED, filter_executors
from metricframes.functions.names import short_name
from metricframes.functions.times import MINUTE, SECOND, floor_div, window_number
from metricframes.functions.values import gauge_number
from metricframes.model import SERIES_KEYS
from metricframes.operators.observations import filter_valid
from metricframes.operators.skew import join_skewed, repartition_by_size, split_by_size
from metricframes.sources.folders import checkpoint

METRIC_KEYS = ("scope", "kind", "short_name")
EXIT_EVENT_KEYS = ("scope", "member_of", "exit_slot", "failed")
TIME_RANGE_KEYS = ("scope", "member_of", "stretch")

# Readings are aggregated into time slots of this length. The slot containing the exit is excluded.
SLOT_MICROS = 10 * SECOND

# Standard deviation floor, so a metric with near-zero variance across normal exits has a bounded score.
MIN_SPREAD = 0.25

_SCOPES_EXPR = """inline(filter(array(
    struct('executor' as scope, string(registry_id) as member_of),
    struct('application' as scope, app_id as member_of),
    struct('node' as scope, node_name as member_of)), s -> s.member_of is not null))"""


def rank_root_causes(
    observations: DataFrame,
    registries: DataFrame,
    top_n: int = 10,
    recent_seconds: Sequence[int] = (60, 120),
    history_minutes: int = 17,
    min_samples: int = 3,
) -> DataFrame:
    """Return the ``top_n`` metrics that best explain each executor failure.

    Metrics are evaluated in three scopes: the executor, its application and its node. ``shift`` is
    the difference between a metric's mean in the ``recent_seconds`` before the exit and its mean in
    the rest of the ``history_minutes``, in standard deviations of the samples. Data after the exit
    is ignored. Some metrics, such as monotonic counters, shift before every exit, so ``score``
    compares the shift with the same metric's ``usual_shift`` for executors that finished normally.
    Each metric is ranked by its highest score across the recent windows.

    Each scope is aggregated to moments per time slot and ranked once per slot in which any of its
    executors exited. Each failure then only merges three top-N lists, regardless of how many
    executors share its application or node.
    """
    exits = (
        filter_executors(registries)
        .where("stopped_at is not null and exit_reason is not null")
        .selectExpr(
            "registry_id",
            "app_id",
            "node_name",
            "exit_reason",
            "stopped_at as failed_at",
        )
    )
    scoped_exits = exits.selectExpr(
        "*", f"exit_reason != '{FINISHED}' as failed", _SCOPES_EXPR
    ).withColumn("exit_slot", window_number("failed_at", SLOT_MICROS))
    n_slots = history_minutes * MINUTE // SLOT_MICROS
    # Bin the range join by the lookback length, so each exit explodes into at most two rows.
    slots_per_bin = max(n_slots, 1)
    first_bin, last_bin = (
        floor_div(F.col("exit_slot") - age, slots_per_bin) for age in (n_slots, 1)
    )
    time_bins = F.explode(F.sequence(first_bin, last_bin))
    exit_bins = (
        scoped_exits.select(*EXIT_EVENT_KEYS)
        .distinct()
        .withColumn("stretch", time_bins)
    )
    # Force a shuffle join: Spark estimates the size of the exits from their source file and would
    # broadcast them regardless of the actual row count.
    lookback_moments = (
        _compute_slot_moments(observations, registries, slots_per_bin)
        .join(exit_bins.hint("shuffle_hash"), list(TIME_RANGE_KEYS))
        .withColumn("age", F.expr("exit_slot - slot"))
        .where(F.col("age").between(1, n_slots))
        .withColumn("recent_seconds", F.explode(F.lit(list(recent_seconds))))
        .withColumn(
            "recent", F.expr(f"age * {SLOT_MICROS // SECOND} <= recent_seconds")
        )
    )
    shifts = checkpoint(_compute_mean_shifts(lookback_moments, min_samples))
    metric_window_keys = [*METRIC_KEYS, "recent_seconds"]
    normal_exit_stats = (
        shifts.where("not failed")
        .groupBy(*metric_window_keys)
        .agg(
            F.avg("shift").alias("usual_shift"),
            F.stddev_samp("shift").alias("usual_spread"),
        )
    )
    spread_expr = f"greatest(coalesce(usual_spread, 1), {MIN_SPREAD})"
    evidence_cols = [
        "recent_seconds",
        "baseline_mean",
        "recent_mean",
        "shift",
        "usual_shift",
        "score",
    ]
    scored = (
        join_skewed(
            shifts.where("failed"), normal_exit_stats, metric_window_keys, "left"
        )
        .selectExpr(
            "*",
            f"round(abs(shift - zeroifnull(usual_shift)) / {spread_expr}, 9) as score",
        )
        .groupBy(*EXIT_EVENT_KEYS, "kind", "short_name")
        .agg(
            F.max_by(
                F.struct(*evidence_cols), F.struct("score", "recent_seconds")
            ).alias("evidence")
        )
        .select(*EXIT_EVENT_KEYS, "kind", "short_name", "evidence.*")
    )

    def select_top_n(df: DataFrame, *keys: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("score"), *METRIC_KEYS)
        )
        return df.withColumn("position", position).where(F.col("position") <= top_n)

    candidates = join_skewed(
        scoped_exits.hint("merge"),
        select_top_n(scored, *EXIT_EVENT_KEYS),
        EXIT_EVENT_KEYS,
    )
    return select_top_n(candidates, "registry_id").select(
        *exits.columns, "position", *METRIC_KEYS, *evidence_cols
    )


def _compute_slot_moments(
    observations: DataFrame, registries: DataFrame, slots_per_bin: int
) -> DataFrame:
    """Compute each metric's count, sum and sum of squares per scope and slot.

    The result is partitioned by ``TIME_RANGE_KEYS``.
    """
    readings = (
        filter_valid(observations)
        .select(
            "seq",
            "registry_id",
            "kind",
            "metric_name",
            window_number("ts", SLOT_MICROS).alias("slot"),
            gauge_number().alias("number"),
        )
        .where("number is not null")
    )

    def aggregate_series(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEYS, "slot").agg(
            F.expr("count(*) as n"),
            F.expr("sum(number) as total"),
            F.expr("sum(number * number) as squares"),
        )

    series = split_by_size(readings, SERIES_KEYS)
    scoped_moments = (
        series.without_copies()
        .transform(aggregate_series)
        .rows()
        .join(registries.select("registry_id", "app_id", "node_name"), "registry_id")
        .withColumn("short_name", short_name(F.col("metric_name")))
        .selectExpr("*", _SCOPES_EXPR)
        .withColumn("stretch", floor_div(F.col("slot"), slots_per_bin))
    )
    return (
        repartition_by_size(scoped_moments, series.estimated_rows, *TIME_RANGE_KEYS)
        .groupBy(*TIME_RANGE_KEYS, "kind", "short_name", "slot")
        .agg(*(F.sum(name).alias(name) for name in ("n", "total", "squares")))
    )


def _compute_mean_shifts(lookback_moments: DataFrame, min_samples: int) -> DataFrame:
    """Compute the standardised difference of recent and baseline means, with small-sample shrinkage."""
    return (
        lookback_moments.groupBy(
            *EXIT_EVENT_KEYS, "kind", "short_name", "recent_seconds"
        )
        .agg(
            F.expr("least(sum(if(recent, n, 0)), sum(if(recent, 0, n))) as n"),
            F.expr(
                "sum(if(recent, total, null)) / sum(if(recent, n, null)) as recent_mean"
            ),
            F.expr(
                "sum(if(recent, null, total)) / sum(if(recent, null, n)) as baseline_mean"
            ),
            F.expr("sum(total) / sum(n) as mean"),
            F.expr("sum(squares) / sum(n) as mean_square"),
        )
        .selectExpr("*", "mean_square - mean * mean as variance")
        .where(f"n >= {min_samples} and variance > 1e-12 * mean_square")
        .selectExpr(
            "* except (n, mean, mean_square, variance)",
            f"(recent_mean - baseline_mean) / sqrt(variance) * n / (n + {min_samples}) as shift",
        )
    )
