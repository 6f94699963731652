"""Exact distribution statistics: min, max, mean, population stddev and six quantiles.

Quantile ``q`` is the smallest value whose cumulative weight exceeds ``q`` times the total. With
equal weights that is the sample at ascending rank ``floor(q * n) + 1``.

A regular group is sorted in a single task. A skewed group is never sorted: its quantiles are found
by radix selection. The first pass counts the samples by their leading bits, which determines the
bit prefix of each quantile. Each later pass considers only the samples that share that prefix and
extends it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframes.functions.times import floor_div
from metricframes.functions.weighted import (
    ORDER_STATISTIC_FIELDS,
    SUMMARY_SCHEMA,
    summarise_groups,
)
from metricframes.model import DISTRIBUTION_FIELDS, QUANTILES
from metricframes.operators.sequences import explode_range
from metricframes.operators.skew import Groups, join_skewed, split_by_size
from metricframes.sources.folders import checkpoint, write_scratch_table

# Bits resolved by the first pass (64 buckets per power of two) and by each later pass.
FIRST_PASS_BITS = 7
LATER_PASS_BITS = 16

# Report steps per task for a skewed series without decay.
STEPS_PER_SEGMENT = 32


@dataclass(frozen=True)
class Decay:
    """Exponential decay of a sample's weight with its age in whole seconds (Cormode et al., 2009).

    Age is relative to the newest sample included in a report. Weights are integers so that
    quantiles don't depend on the order of summation.
    """

    newest_weight: int
    rate: float
    horizon: int

    def weights(self) -> np.ndarray:
        """Return the weight at each age from 0 through the horizon."""
        ages = np.arange(self.horizon + 1)
        return np.rint(self.newest_weight * np.exp(-self.rate * ages)).astype(np.int64)

    def weight(self, age_expr: str) -> Column:
        """Look up the weight at the age given by the SQL expression ``age_expr``."""
        return F.expr(
            f"array({', '.join(f'{weight}L' for weight in self.weights())})[int({age_expr})]"
        )


EXPONENTIAL_DECAY = Decay(newest_weight=1_000_000, rate=0.015, horizon=900)

# Uniform weights. All samples must have the same constant ``second``.
NO_DECAY = Decay(newest_weight=1, rate=0.0, horizon=0)


def describe(samples: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return one row per group with ``n_samples`` and the distribution fields of ``value``.

    Identical rows are deduplicated, so ``samples`` needs a column that identifies each sample.
    ``extra_aggs`` are additional aggregates to compute for each group.
    """
    groups = split_by_size(samples, keys).without_copies()
    return describe_groups(groups.settled(), keys, *extra_aggs)


def describe_groups(
    groups: Groups, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Like ``describe``, for a ``Groups.settled()`` result split by ``keys`` or a subset of them."""

    def describe_by_selection(samples: DataFrame) -> DataFrame:
        aliases = [f"key_{index}" for index in range(len(keys))]
        single_step_samples = (
            samples.select(*keys, "value")
            .toDF(*aliases, "value")
            .selectExpr("*", "0L as step", "0L as second", "true as due")
        )
        summaries = (
            _describe_by_radix_select(single_step_samples, aliases, NO_DECAY)
            .select(*aliases, "weight", *DISTRIBUTION_FIELDS)
            .toDF(*keys, "n_samples", *DISTRIBUTION_FIELDS)
        )
        if not extra_aggs:
            return summaries
        return summaries.join(samples.groupBy(*keys).agg(*extra_aggs), list(keys))

    def split_and_describe(samples: DataFrame) -> DataFrame:
        return describe_groups(split_by_size(samples, keys), keys, *extra_aggs)

    skewed_plan = (
        describe_by_selection if set(keys) == set(groups.keys) else split_and_describe
    )
    return groups.transform(
        lambda samples: _describe_by_sorting(samples, keys, extra_aggs), skewed_plan
    ).rows()


def describe_steps(groups: Groups, decay: Decay) -> DataFrame:
    """Compute each group's running distribution at every step that has a ``due`` sample.

    ``groups`` is a ``Groups.settled()`` result with ``step``, ``second``, ``value`` and ``due``.
    Output rows are keyed by the group keys, ``step`` and ``newest``, the reference second for sample
    ages. A step that spans a long time can also yield rows for some of its earlier seconds.
    """
    keys = list(groups.keys)

    def describe_locally(samples: DataFrame, partition_keys: list[str]) -> DataFrame:
        return _select_summary_fields(
            _summarise(samples, partition_keys, decay), partition_keys
        )

    def describe_in_blocks(samples: DataFrame) -> DataFrame:
        block_keys = [*keys, "block"]
        summaries = split_by_size(
            _split_into_blocks(samples, decay), block_keys
        ).transform(
            lambda df: describe_locally(df.repartition(*block_keys), block_keys),
            lambda df: _describe_by_radix_select(df, block_keys, decay),
        )
        return summaries.rows().drop("block")

    def describe_in_segments(samples: DataFrame) -> DataFrame:
        return _describe_by_radix_select(samples, keys, decay, in_eras=True)

    skewed_plan = describe_in_blocks if decay.horizon else describe_in_segments
    return groups.transform(
        lambda samples: describe_locally(samples, keys), skewed_plan
    ).rows()


def _describe_by_sorting(
    samples: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column]
) -> DataFrame:
    return (
        samples.groupBy(*keys)
        .agg(
            F.count("*").alias("n_samples"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("stddev"),
            F.sort_array(F.collect_list("value")).alias("sorted"),
            *extra_aggs,
        )
        .selectExpr(
            "* except (sorted)",
            *(
                f"sorted[int(n_samples * {q} div 1000)] as {name}"
                for name, q in QUANTILES.items()
            ),
        )
        .withColumns(_clamp_moments(*map(F.col, ("mean", "stddev", "min", "max"))))
    )


def _split_into_blocks(samples: DataFrame, decay: Decay) -> DataFrame:
    """Split samples into time blocks, replicating into each the older samples within the horizon."""
    block_seconds = 2 * decay.horizon
    source_block = floor_div(F.col("second"), block_seconds)
    last_block = floor_div(F.col("second") + decay.horizon, block_seconds)
    return samples.withColumn(
        "block", F.explode(F.sequence(source_block, last_block))
    ).withColumn("due", F.col("due") & (F.col("block") == source_block))


def _summarise(samples: DataFrame, keys: list[str], decay: Decay) -> DataFrame:
    """Compute weighted summaries. Each group must be of bounded size and in a single partition."""
    return samples.sortWithinPartitions(*keys).mapInArrow(
        partial(summarise_groups, keys=keys, weights=decay.weights()),
        ", ".join(
            [*(f"{k} {t}" for k, t in samples.select(*keys).dtypes), SUMMARY_SCHEMA]
        ),
    )


def summary_fields(summary: Column) -> list[Column]:
    """Extract the distribution fields from a struct of ``mean``, ``stddev`` and ``picks``."""
    fields = {
        name: summary["picks"][index]
        for index, name in enumerate(ORDER_STATISTIC_FIELDS)
    }
    fields |= _clamp_moments(
        summary["mean"], summary["stddev"], fields["min"], fields["max"]
    )
    return [fields[name].alias(name) for name in DISTRIBUTION_FIELDS]


def _select_summary_fields(summaries: DataFrame, keys: list[str]) -> DataFrame:
    fields = summary_fields(F.struct("mean", "stddev", "picks"))
    return summaries.select(*keys, "step", "newest", "weight", *fields)


def _clamp_moments(
    mean: Column, stddev: Column, low: Column, high: Column
) -> dict[str, Column]:
    """Clamp the mean to ``[low, high]``, and set stddev to exactly 0 if all samples are equal."""
    return {
        "mean": F.least(F.greatest(mean, low.cast("double")), high.cast("double")),
        "stddev": F.when(low == high, 0.0).otherwise(stddev),
    }


def _describe_by_radix_select(
    samples: DataFrame, keys: list[str], decay: Decay, in_eras: bool = False
) -> DataFrame:
    group_keys = [*keys, "step", "second", "due"]
    samples = samples.withColumn(
        "prefix", F.expr(_truncate_to_leading_bits("value", FIRST_PASS_BITS))
    )
    buckets = _aggregate_buckets(samples, group_keys)
    partition_keys = keys
    if in_eras:
        buckets = _split_into_segments(buckets, keys)
        partition_keys = [*keys, "era"]
    summaries = write_scratch_table(
        _summarise(buckets.repartition(*partition_keys), partition_keys, decay).drop(
            "era"
        )
    )

    targets = summaries.selectExpr(
        *keys,
        "step as report",
        "newest",
        "posexplode(picks) as (field, prefix)",
        "ranks",
    ).selectExpr(*keys, "report", "newest", "field", "prefix", "ranks[field] as rank")
    max_bits = targets.agg(F.max(F.expr(_bit_width("prefix")))).first()[0] or 0
    bucket_keys = [*keys, "prefix"]
    target_buckets = targets.select(*bucket_keys).distinct()
    candidates = join_skewed(samples, target_buckets, bucket_keys)
    counts = checkpoint(candidates.groupBy(*group_keys, "value").count())
    for prefix_bits in range(FIRST_PASS_BITS, max_bits, LATER_PASS_BITS):
        targets = _refine_prefixes(counts, targets, keys, decay, prefix_bits)

    order_statistics = targets.groupBy(
        *keys, F.col("report").alias("step"), "newest"
    ).agg(F.expr("sort_array(collect_list(struct(field, prefix))).prefix as picks"))
    return _select_summary_fields(
        summaries.drop("picks").join(order_statistics, [*keys, "step", "newest"]), keys
    )


def _aggregate_buckets(samples: DataFrame, group_keys: list[str]) -> DataFrame:
    """Aggregate samples into buckets by bit prefix, with the count, mean and variance of each."""
    return (
        samples.groupBy(*group_keys, "prefix")
        .agg(
            F.count("*").alias("count"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
        )
        .withColumnRenamed("prefix", "value")
    )


def _split_into_segments(buckets: DataFrame, keys: list[str]) -> DataFrame:
    """Split steps into segments (``era``), seeding each with per-bucket totals of all earlier ones."""
    buckets = buckets.withColumn("era", floor_div(F.col("step"), STEPS_PER_SEGMENT))
    totals = buckets.groupBy(*keys, "value", "era").agg(
        F.expr("sum(count) as count"),
        F.expr("sum(count * (mean - value)) as excess"),
        F.expr("sum(count * (variance + pow(mean - value, 2))) as squares"),
    )
    segment_window = Window.partitionBy(*keys, "value").orderBy("era")
    running_totals = totals.withColumns(
        {
            name: F.sum(name).over(segment_window)
            for name in ("count", "excess", "squares")
        }
    ).withColumn("next_era", F.lead("era").over(segment_window))
    last_segments = buckets.groupBy(*keys).agg(F.max("era").alias("last_era"))
    first = F.col("era") + 1
    last = F.coalesce("next_era", "last_era")
    seed_rows = explode_range(
        join_skewed(running_totals, last_segments, keys),
        "era",
        first,
        last,
        [*keys, "value"],
    )
    return buckets.unionByName(
        seed_rows.selectExpr(
            *keys,
            "era",
            f"era * {STEPS_PER_SEGMENT} as step",
            "0L as second",
            "false as due",
            "value",
            "count",
            "value + excess / count as mean",
            "greatest(squares / count - pow(excess / count, 2), 0) as variance",
        )
    )


def _refine_prefixes(
    counts: DataFrame,
    targets: DataFrame,
    keys: list[str],
    decay: Decay,
    prefix_bits: int,
) -> DataFrame:
    """Extend each target's ``prefix``. ``rank`` is the weight to skip among values with that prefix."""
    candidates = counts.selectExpr(
        *keys,
        "step",
        "second",
        "count",
        f"{_truncate_to_leading_bits('value', prefix_bits)} as prefix",
        f"{_truncate_to_leading_bits('value', prefix_bits + LATER_PASS_BITS)} as longer",
    )
    target_keys = [*keys, "report", "newest", "field"]
    prefix_window = Window.partitionBy(*target_keys).orderBy("longer")
    return (
        join_skewed(candidates, targets, [*keys, "prefix"])
        .where(f"step <= report and newest - second between 0 and {decay.horizon}")
        .groupBy(*target_keys, "rank", "longer")
        .agg(F.sum(F.col("count") * decay.weight("newest - second")).alias("weight"))
        .withColumn("below", F.sum("weight").over(prefix_window) - F.col("weight"))
        .where("below <= rank and rank < below + weight")
        .selectExpr(*target_keys, "longer as prefix", "rank - below as rank")
    )


def _bit_width(value: str) -> str:
    return f"length(bin(if({value} < 0, ~{value}, {value})))"


def _truncate_to_leading_bits(value: str, bits: int) -> str:
    """Return SQL that rounds ``value`` down to its leading ``bits``, preserving sort order."""
    shift = f"greatest({_bit_width(value)} - {bits}, 0)"
    return f"shiftleft(shiftright({value}, {shift}), {shift})"
