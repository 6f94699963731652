"""Sketches and samples that use bounded memory regardless of series volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframes.analytics.fleet import select_samples
from metricframes.functions.names import short_name
from metricframes.functions.times import HOUR, SECOND, utc_day, window_start
from metricframes.functions.units import as_milliseconds
from metricframes.model import HISTOGRAM, QUANTILES, SAMPLED_KINDS, SERIES_KEYS, TIMER
from metricframes.operators.distributions import EXPONENTIAL_DECAY
from metricframes.operators.observations import filter_identified, filter_valid
from metricframes.operators.skew import split_by_size

RESERVOIR_SIZE = 1028

# Skewed series are sampled with a multi-stage top-N. These are the salt bucket counts per stage.
RESERVOIR_STAGE_BUCKETS = (4_096, 64)


def approx_timer_percentiles(
    observations: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate each timer's hourly percentiles in milliseconds, within ``rank_error`` of the true rank."""
    keys = ["registry_id", "metric_name", "hour_start"]
    probabilities = [per_mille / 1_000 for per_mille in QUANTILES.values()]
    return (
        select_samples(observations, TIMER)
        .withColumn("hour_start", window_start("ts", HOUR))
        .select(*keys, "seq", "value")
        .distinct()
        .groupBy(*keys)
        .agg(
            *_count_min_max_aggs(),
            F.percentile_approx("value", probabilities, round(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .select(*keys, "n_samples", *as_milliseconds("min", "max", *QUANTILES))
    )


def build_hourly_histogram_sketches(observations: DataFrame, k: int = 800) -> DataFrame:
    """Build one KLL sketch per short name and hour. Each is about 20 KB with the default ``k``."""
    return (
        select_samples(observations, HISTOGRAM)
        .select(
            short_name(F.col("metric_name")).alias("short_name"),
            window_start("ts", HOUR).alias("hour_start"),
            "seq",
            "value",
        )
        .distinct()
        .groupBy("short_name", "hour_start")
        .agg(
            *_count_min_max_aggs(), F.kll_sketch_agg_bigint("value", k).alias("sketch")
        )
        .withColumn("sample_day", utc_day("hour_start"))
    )


def compute_daily_percentiles(sketches: DataFrame) -> DataFrame:
    """Merge the output of ``build_hourly_histogram_sketches`` into daily percentiles per short name."""
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(QUANTILES[name] / 1_000))
        .cast("double")
        .alias(name)
        for name in ("p50", "p95", "p99")
    ]
    return (
        sketches.groupBy("short_name", "sample_day")
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("n_samples").alias("n_samples"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"),
        )
        .select("*", *quantiles)
        .drop("sketch")
    )


def approx_name_counts(observations: DataFrame, lg_buckets: int = 15) -> DataFrame:
    """Estimate hourly and cumulative distinct name counts per kind with HyperLogLog.

    The default sketch size gives a standard error of 0.6%.
    """
    # Hash the names first, because the sketch ignores empty strings.
    hourly_sketch = F.hll_sketch_agg(F.xxhash64("metric_name"), lg_buckets)
    cumulative_sketch = F.hll_union_agg("names").over(
        Window.partitionBy("kind").orderBy("hour_start")
    )
    return (
        filter_identified(observations)
        .groupBy("kind", window_start("ts", HOUR).alias("hour_start"))
        .agg(hourly_sketch.alias("names"))
        .select(
            "kind",
            "hour_start",
            F.hll_sketch_estimate("names").alias("names_in_hour"),
            F.hll_sketch_estimate(cumulative_sketch).alias("names_so_far"),
        )
    )


def heavy_metric_names(
    observations: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find the names whose fraction of all rows with a non-null name is at least ``min_support``.

    A Misra-Gries summary yields at most ``2 / min_support`` candidates, guaranteed to include every
    heavy hitter. A second pass counts only those candidates, so the counts are exact.
    """
    names = observations.select("metric_name").where("metric_name is not null")
    candidates = names.freqItems(["metric_name"], min_support / 2).selectExpr(
        "explode(metric_name_freqItems) as candidate"
    )
    counts = (
        names.join(F.broadcast(candidates), F.expr("metric_name = candidate"), "left")
        .groupBy(F.col("candidate").alias("metric_name"))
        .agg(F.count("*").alias("estimated_rows"))
    )
    return (
        counts.agg(
            F.collect_list(F.struct("metric_name", "estimated_rows")).alias("counts"),
            F.sum("estimated_rows").alias("total_rows"),
        )
        .select(F.inline("counts"), "total_rows")
        .where(
            f"metric_name is not null and estimated_rows >= {min_support}BD * total_rows"
        )
    )


def sample_decaying_reservoirs(
    observations: DataFrame, size: int = RESERVOIR_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from each histogram and timer, weighted towards recent rows.

    Uses the Gumbel top-k trick: keeping the rows with the highest log weight plus Gumbel noise is
    equivalent to weighted sampling without replacement. The noise comes from a hash of ``seq``, so
    the sample is deterministic.
    """
    uniform_expr = f"(shiftrightunsigned(xxhash64(seq, {seed}), 12) + 0.5D) / {2**52}"
    priority = F.expr(
        f"{EXPONENTIAL_DECAY.rate}D * (unix_micros(ts) / {SECOND}) - ln(-ln({uniform_expr}))"
    )

    def select_top_n(df: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*SERIES_KEYS, *salt_cols).orderBy(priority.desc(), "seq")
        )
        return df.withColumn("place", rank).where(F.col("place") <= size).drop("place")

    def select_top_n_salted(df: DataFrame) -> DataFrame:
        for n_buckets in RESERVOIR_STAGE_BUCKETS:
            df = select_top_n(df, F.pmod(F.hash("seq"), n_buckets))
        return select_top_n(df)

    samples = filter_valid(observations, *SAMPLED_KINDS).select(
        "seq", *SERIES_KEYS, "ts", "value_long"
    )
    reservoirs = (
        split_by_size(samples, SERIES_KEYS)
        .without_copies()
        .transform(select_top_n, select_top_n_salted)
    )
    return reservoirs.rows().select(*samples.columns)


def _count_min_max_aggs() -> list[Column]:
    return [
        F.count("*").alias("n_samples"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
