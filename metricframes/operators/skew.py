"""Data skew handling: route groups by size so that no single task has to hold a huge group.

Nearly all series are small, and their cheapest plan is a single shuffle by key. A few may account
for a large share of the table. ``split_by_size`` separates the two, and operators use a plan that
distributes the skewed groups across many tasks. Both plans read every row and give the same
result.

The shuffle partition count for non-skewed groups scales with the row count. Spark sizes partitions
by compressed bytes, but rows with repeated names are tens of times larger in task memory.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.session import changed_settings, shuffle_partitions
from metricframes.sources.folders import checkpoint

MAX_GROUP_ROWS = "spark.metricframes.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

ROWS_PER_TASK = "spark.metricframes.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Approximate compressed size of an observation in a shuffle.
SHUFFLED_ROW_BYTES = 32

# Group sizes are estimated from a sample that includes about this many rows of a group at the
# limit. The probability of missing a group of twice the limit is then below 1e-14.
SAMPLED_ROWS_AT_LIMIT = 100

# Above this many skewed keys, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_KEYS = 10_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """A DataFrame split into non-skewed (``ordinary``) and, if any, skewed (``crowded``) groups."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    crowded: DataFrame | None = None
    estimated_crowded_rows: float = 0
    crowded_keys: DataFrame | None = None
    estimated_rows: float = 0

    def extended_by(self, other_df: DataFrame) -> "Groups":
        """Union with ``other_df``, routing each row to the skewed or non-skewed part by key."""
        if self.crowded is None:
            return self.transform(
                lambda df: df.unionByName(other_df, allowMissingColumns=True)
            )

        def make_union(how: str) -> Transform:
            subset_df = other_df.join(self.crowded_keys, self.crowded_keys.columns, how)
            return lambda df: df.unionByName(subset_df, allowMissingColumns=True)

        return self.transform(make_union("left_anti"), make_union("left_semi"))

    def transform(
        self, func: Transform, skewed_func: Transform | None = None
    ) -> "Groups":
        """Apply ``func`` to both parts, using ``skewed_func`` for the skewed part if given."""
        skewed_df = (
            None if self.crowded is None else (skewed_func or func)(self.crowded)
        )
        return replace(self, ordinary=func(self.ordinary), crowded=skewed_df)

    def subdivided_by(self, *extra_keys: str) -> "Groups":
        """Add grouping keys without splitting again, since subgroups of small groups stay small."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def gathered(self, weight: float = 1) -> "Groups":
        """Repartition non-skewed groups by key, counting each row as ``weight`` rows for sizing."""
        n_rows = (self.estimated_rows - self.estimated_crowded_rows) * weight
        return replace(
            self, ordinary=repartition_by_size(self.ordinary, n_rows, *self.keys)
        )

    def without_copies(self) -> "Groups":
        """Remove exact duplicate rows.

        Non-skewed groups are partitioned by key, which later aggregates and windows reuse.
        Skewed groups are combined on the map side and shuffled by all columns.
        """
        return self.gathered().transform(lambda df: df.distinct())

    def settled(self) -> "Groups":
        """Checkpoint the skewed part, for plans that read it several times."""
        with limit_task_size(self.ordinary.sparkSession, self.estimated_crowded_rows):
            return self.transform(lambda df: df, checkpoint)

    def rows(self) -> DataFrame:
        """Return the union of the skewed and non-skewed parts."""
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as skewed."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the limit on average rows per task for a shuffle of known size."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def required_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the minimum task count that keeps ``n_rows`` within the per-task row limit."""
    return math.ceil(n_rows / rows_per_task(spark))


def repartition_by_size(df: DataFrame, n_rows: float, *keys: Column | str) -> DataFrame:
    """Repartition about ``n_rows`` rows into bounded-size partitions, an equal number per core."""
    n_tasks = required_task_count(df.sparkSession, n_rows)
    if n_tasks <= 1:
        return df.repartition(*keys)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(math.ceil(n_tasks / n_cores) * n_cores, *keys)


def limit_task_size(spark: SparkSession, n_rows: float) -> AbstractContextManager[None]:
    """Return a context manager that keeps automatically sized partitions small for ``n_rows``.

    This covers scans, skewed joins and map-side aggregates, which ``repartition_by_size`` cannot.
    """
    target_bytes = rows_per_task(spark) * SHUFFLED_ROW_BYTES
    n_partitions = max(shuffle_partitions(spark), required_task_count(spark, n_rows))
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": math.ceil(
            target_bytes / 64
        ),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4 * target_bytes,
        "spark.sql.files.maxPartitionBytes": 2 * target_bytes,
    }
    return changed_settings(spark, settings)


def split_by_size(
    df: DataFrame, keys: Sequence[str], measured_on: DataFrame | None = None
) -> Groups:
    """Split ``df`` into skewed and non-skewed groups by estimated size. Keys must not be null.

    This runs one lightweight job that reads only the key columns of ``df``. Pass ``measured_on``
    to estimate the sizes from another DataFrame that is cheaper to scan.
    """
    keys, threshold = list(keys), max_group_rows(df.sparkSession)
    fraction = min(
        1.0, SAMPLED_ROWS_AT_LIMIT / min(threshold, rows_per_task(df.sparkSession))
    )
    keys_df = (df if measured_on is None else measured_on).select(*keys)
    sizes_df = (
        keys_df.sample(fraction, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(F.count("*").alias("count"), (F.grouping_id() > 0).alias("is_total"))
    )
    skewed_keys_df, n_skewed, n_total = _materialise_keys(
        sizes_df.where(f"is_total or count > {threshold * fraction}")
    )
    if not n_skewed:
        return Groups(tuple(keys), df, estimated_rows=n_total / fraction)
    parts = (df.join(skewed_keys_df, keys, how) for how in ("left_anti", "left_semi"))
    return Groups(
        tuple(keys), *parts, n_skewed / fraction, skewed_keys_df, n_total / fraction
    )


def join_skewed(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``summary_df``, which has few rows per key, to ``df``, whose join keys may be skewed.

    AQE splits only the skewed partitions into multiple tasks, replicating the matching summary
    partition to each. It skips this optimisation if the join shares its partitioning with an
    upstream or downstream aggregate, so a derived join key is added to prevent that.
    """
    derived_key = (
        F.hash(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys)) < 0
    )
    left_df, right_df = (
        side.withColumn("route", derived_key) for side in (df, summary_df)
    )
    return left_df.join(right_df, [*keys, "route"], how).drop("route")


def _materialise_keys(sizes_df: DataFrame) -> tuple[DataFrame | None, int, int]:
    """Return materialised skewed keys (broadcast if few) and sampled skewed and total row counts."""
    arrow_table = sizes_df.limit(MAX_BROADCAST_KEYS + 2).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_KEYS + 1:
        sizes_df = checkpoint(sizes_df)
        counts = dict(sizes_df.groupBy("is_total").sum("count").collect())
        return (
            sizes_df.where("not is_total").drop("count", "is_total"),
            counts[False],
            counts[True],
        )
    n_total = sum(arrow_table["count"].filter(arrow_table["is_total"]).to_pylist())
    if arrow_table.num_rows <= 1:
        return None, 0, n_total
    keys_df = sizes_df.sparkSession.createDataFrame(arrow_table, sizes_df.schema).where(
        "not is_total"
    )
    n_skewed = sum(arrow_table["count"].to_pylist()) - n_total
    return F.broadcast(keys_df.drop("count", "is_total")), n_skewed, n_total
