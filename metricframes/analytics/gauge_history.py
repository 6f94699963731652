"""Gauge time series: weighted means, state durations, alerts, correlation and change points."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframes.analytics.fleet import LIFECYCLE_STATE, aggregate_cpu_load_by_minute
from metricframes.functions.times import (
    MINUTE,
    SECOND,
    floor_div,
    seconds_between,
    window_number,
    window_time,
)
from metricframes.functions.values import gauge_number, zero_below
from metricframes.model import GAUGE
from metricframes.operators.observations import filter_by_name_suffix, filter_valid
from metricframes.operators.sequences import (
    explode_range,
    next_value,
    order_groups,
    previous_value,
    sum_before,
    group_total,
)
from metricframes.operators.skew import join_skewed, split_by_size
from metricframes.sources.folders import checkpoint

GAUGE_SERIES_KEYS = ("registry_id", "metric_name")

NEGLIGIBLE_CORRELATION = 1e-9

# The self-join is salted into several tiles when a registry has more gauges than this in a minute.
GAUGES_PER_TILE = 256


def compute_time_weighted_means(observations: DataFrame) -> DataFrame:
    """Compute each numeric gauge's time-weighted mean per minute.

    A reading is valid until the next one, so the last has zero duration. The interval of a
    non-numeric reading is excluded from the covered time.
    """
    readings = filter_valid(observations, GAUGE).select(
        *GAUGE_SERIES_KEYS,
        F.unix_micros("ts").alias("since"),
        "seq",
        gauge_number().alias("number"),
    )
    intervals = (
        order_groups(
            split_by_size(readings, GAUGE_SERIES_KEYS).without_copies(), "since", "seq"
        )
        .scan(until=next_value(F.col("since")))
        .rows()
        .where("number is not null and since < until")
    )
    first_minute = floor_div(F.col("since"), MINUTE)
    last_minute = floor_div(F.col("until") - 1, MINUTE)
    overlap_expr = (
        f"least(until, (minute + 1) * {MINUTE}) - greatest(since, minute * {MINUTE})"
    )
    return (
        explode_range(
            intervals, "minute", first_minute, last_minute, spread_by=GAUGE_SERIES_KEYS
        )
        .withColumn("micros", F.expr(overlap_expr))
        .groupBy(
            *GAUGE_SERIES_KEYS, window_time("minute", MINUTE).alias("minute_start")
        )
        .agg(
            F.expr(f"sum(micros) / {SECOND} as covered_seconds"),
            F.expr(
                f"sum(number * (micros / {MINUTE})) / (sum(micros) / {MINUTE}) as mean"
            ),
        )
    )


def compute_state_durations(
    observations: DataFrame, suffix: str = LIFECYCLE_STATE
) -> DataFrame:
    """Split each string gauge whose name ends with ``suffix`` into intervals of constant state."""
    readings = filter_by_name_suffix(observations, GAUGE, suffix).selectExpr(
        *GAUGE_SERIES_KEYS, "ts", "seq", "value_string as state"
    )
    one = F.lit(1)
    return (
        order_groups(
            split_by_size(readings, GAUGE_SERIES_KEYS).without_copies(), "ts", "seq"
        )
        .scan(
            before=previous_value(F.struct("state")),
            passed=sum_before(one),
            n_all=group_total(one),
        )
        .transform(lambda df: df.where("before is null or not before.state <=> state"))
        .scan(
            earlier_spells=sum_before(one), after=next_value(F.struct("ts", "passed"))
        )
        .rows()
        .withColumn("seconds", seconds_between("ts", "after.ts"))
        .selectExpr(
            *GAUGE_SERIES_KEYS,
            "earlier_spells + 1 as spell_no",
            "state",
            "ts as began_at",
            "after.ts as ended_at",
            "seconds",
            "coalesce(after.passed, n_all) - passed as n_readings",
        )
    )


def detect_threshold_alerts(
    readings: DataFrame, open_above: float, close_below: float
) -> DataFrame:
    """Detect alerts with hysteresis: open above ``open_above`` and close below ``close_below``.

    ``readings`` has the series keys, ``ts``, ``seq``, ``value`` and ``n_readings``, the number of
    readings the row represents. The alert state depends only on the latest reading outside the
    two thresholds, so no series has to be processed sequentially.
    """
    value = F.col("value")
    flagged = readings.withColumn(
        "high", F.when(value > open_above, True).when(value < close_below, False)
    )
    alert_start = F.expr("if(high and not was_high <=> true, struct(seq, ts), null)")
    closes_alert = F.expr("high <=> false")
    return (
        order_groups(
            split_by_size(flagged, GAUGE_SERIES_KEYS).without_copies(), "ts", "seq"
        )
        .scan(was_high=previous_value(F.col("high")))
        .transform(lambda df: df.where("high or was_high"))
        .scan(opened=previous_value(alert_start))
        .rows()
        .withColumn("opened", F.coalesce(alert_start, "opened"))
        .withColumns(
            {"opened_seq": F.col("opened.seq"), "opened_at": F.col("opened.ts")}
        )
        .groupBy(*GAUGE_SERIES_KEYS, "opened_seq", "opened_at")
        .agg(
            F.max(F.when(closes_alert, F.col("ts"))).alias("closed_at"),
            F.sum(F.when(~closes_alert, F.col("n_readings"))).alias("n_readings"),
            F.max(value).alias("peak"),
        )
    )


def compute_gauge_correlation(
    observations: DataFrame,
    min_minutes: int = 8,
    gauges_per_tile: int = GAUGES_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation between a process's numeric gauges over common minutes.

    Series are first downsampled to one value per minute and dropped if they are too short. They
    are then self-joined on registry and minute, salted into tiles for registries with many gauges.
    """
    minute_keys = ["registry_id", "minute"]
    minute_values = checkpoint(
        filter_valid(observations, GAUGE)
        .withColumn("number", gauge_number())
        .where("number is not null")
        .groupBy(*GAUGE_SERIES_KEYS, window_number("ts", MINUTE).alias("minute"))
        .agg(F.max_by("number", F.struct("ts", "seq")).alias("number"))
    )
    # Centre each series so that variation in large readings isn't lost to rounding error.
    centres = (
        minute_values.groupBy(*GAUGE_SERIES_KEYS)
        .agg(
            F.count("*").alias("n_minutes"),
            F.expr("percentile_approx(number, 0.5) as centre"),
        )
        .where(F.col("n_minutes") >= min_minutes)
    )
    centred = join_skewed(minute_values, centres, GAUGE_SERIES_KEYS).selectExpr(
        *GAUGE_SERIES_KEYS, "minute", "number - centre as number"
    )
    tile_counts = centred.groupBy(*minute_keys).agg(
        F.ceil(F.count("*") / gauges_per_tile).alias("tiles")
    )
    tiled = join_skewed(centred, tile_counts, minute_keys)
    left = tiled.selectExpr(
        *minute_keys,
        "pmod(hash(metric_name), tiles) as tile",
        "metric_name as name_a",
        "number as a",
    )
    right = tiled.selectExpr(
        *minute_keys,
        "explode(sequence(0L, tiles - 1)) as tile",
        "metric_name as name_b",
        "number as b",
    )
    pearson = F.when(
        F.expr("min(a) < max(a) and min(b) < max(b)"),
        F.expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"),
    )
    return (
        left.join(right, [*minute_keys, "tile"])
        .where("name_a < name_b")
        .groupBy("registry_id", "name_a", "name_b")
        .agg(
            F.count("*").alias("n_minutes"),
            zero_below(pearson, NEGLIGIBLE_CORRELATION).alias("correlation"),
        )
        .where(F.col("n_minutes") >= min_minutes)
    )


def detect_cpu_change_points(
    observations: DataFrame, min_gain: float = 0.1, min_length: int = 3
) -> DataFrame:
    """Split each process's per-minute mean CPU load into segments at its change points."""

    @F.arrow_udf("array<int>")
    def segment_bounds_udf(load_series: pa.Array) -> pa.Array:
        bounds = [
            find_segment_bounds(s.values.to_numpy(), min_gain, min_length)
            for s in load_series
        ]
        return pa.array(bounds, pa.list_(pa.int32()))

    segments_expr = """transform(sequence(1, size(bounds) - 1),
                    i -> slice(minutes, bounds[i - 1] + 1, bounds[i] - bounds[i - 1]))"""
    return (
        aggregate_cpu_load_by_minute(observations)
        .groupBy("registry_id")
        .agg(F.sort_array(F.collect_list(F.struct("minute", "load"))).alias("minutes"))
        .withColumn("bounds", segment_bounds_udf("minutes.load"))
        .selectExpr("registry_id", f"posexplode({segments_expr}) as (earlier, segment)")
        .select(
            "registry_id",
            F.expr("earlier + 1 as segment_no"),
            window_time(F.array_min("segment.minute"), MINUTE).alias("first_minute"),
            window_time(F.array_max("segment.minute"), MINUTE).alias("last_minute"),
            F.size("segment").cast("bigint").alias("n_minutes"),
            F.expr(
                "aggregate(segment.load, 0D, (a, b) -> a + b) / size(segment) as level"
            ),
        )
    )


def find_segment_bounds(
    values: np.ndarray, min_gain: float, min_length: int
) -> list[int]:
    """Find segment boundaries, including 0 and ``len(values)``, by binary segmentation.

    A segment is split where its squared error falls most, provided the gain exceeds ``min_gain``
    and both sides keep at least ``min_length`` values. Near ties resolve to the earliest position.
    """
    bounds = [0, len(values)]
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        length = end - start
        left_sizes = np.arange(min_length, length - min_length + 1)
        if not len(left_sizes):
            continue
        cusum = np.cumsum(values[start:end] - values[start:end].mean())[left_sizes - 1]
        gains = cusum**2 * length / (left_sizes * (length - left_sizes))
        if gains.max() > min_gain:
            split_index = start + int(
                left_sizes[np.argmax(gains >= gains.max() - 1e-9)]
            )
            bounds.append(split_index)
            pending += [(start, split_index), (split_index, end)]
    return sorted(bounds)
